"""Provider settings: configured channels, accumulated channels and quantiles."""

from __future__ import annotations

# Channels the global model (GFS) archive carries, as spelled in file names.
GFS_CHANNELS = ("dlwrf", "dswrf", "hcc", "lcc", "mcc", "prate", "r", "t", "tcc",
                "u10", "u100", "v10", "v100", "vis")

# Channels the regional model (DWD ICON-EU) archive carries, as spelled in file names.
ICON_EU_CHANNELS = ("T_2M", "CLCT", "CLCL", "CLCM", "CLCH", "ASWDIR_S", "ASWDIFD_S",
                    "ALB_RAD", "U_10M", "V_10M", "RELHUM_2M", "TOT_PREC")

# Regional channels that are accumulated over the lead time.
ICON_EU_ACCUMULATED = ("ASWDIR_S", "ASWDIFD_S")

CONFIGURED_CHANNELS = {"gfs": GFS_CHANNELS, "icon_eu": ICON_EU_CHANNELS}

PROVIDERS = ("gfs", "icon_eu")

# Path prefixes of the two providers in the landing area.
PATH_PREFIX = {"gfs": "gfs-global-0p25/", "icon_eu": "icon-eu/"}

# File-name prefix of a regional model file, followed by the run stamp yyyyMMddHH.
ICON_EU_FILE_PREFIX = "icon-eu_europe_regular-lat-lon_single-level_"

# Quantile levels of the generation forecasts.
QUANTILES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)

# Forecast runs are issued at these hours (UTC).
RUN_HOURS = (0, 6, 12, 18)


def configured(provider: str) -> tuple[str, ...]:
    try:
        return CONFIGURED_CHANNELS[provider]
    except KeyError:
        raise ValueError(f"unknown provider {provider!r}; expected one of {PROVIDERS}") from None
