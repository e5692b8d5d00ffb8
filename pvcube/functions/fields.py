"""Field metadata of the decoded channels: level type, level and step type.

Decoded files describe each field by the kind of vertical level it lies on
(surface, a height above ground, a cloud layer, the whole atmosphere), the
level value where there is one, and how the value relates to the lead time:
``instant`` (at the valid time), ``avg`` (mean over the preceding interval) or
``accum`` (total since the run started).  The names follow the GRIB2
conventions that decoders report.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvcube.functions.channels import CHANNEL_TABLE

# provider, channel, level type, level (metres above ground, None when the level type has no value), step type
FIELD_TABLE = [
    ("gfs", "dlwrf", "surface", None, "avg"),
    ("gfs", "dswrf", "surface", None, "avg"),
    ("gfs", "hcc", "highCloudLayer", None, "avg"),
    ("gfs", "lcc", "lowCloudLayer", None, "avg"),
    ("gfs", "mcc", "middleCloudLayer", None, "avg"),
    ("gfs", "prate", "surface", None, "avg"),
    ("gfs", "r", "heightAboveGround", 2.0, "instant"),
    ("gfs", "t", "heightAboveGround", 2.0, "instant"),
    ("gfs", "tcc", "entireAtmosphere", None, "avg"),
    ("gfs", "u10", "heightAboveGround", 10.0, "instant"),
    ("gfs", "u100", "heightAboveGround", 100.0, "instant"),
    ("gfs", "v10", "heightAboveGround", 10.0, "instant"),
    ("gfs", "v100", "heightAboveGround", 100.0, "instant"),
    ("gfs", "vis", "surface", None, "instant"),
    ("icon_eu", "T_2M", "heightAboveGround", 2.0, "instant"),
    ("icon_eu", "CLCT", "entireAtmosphere", None, "instant"),
    ("icon_eu", "CLCL", "lowCloudLayer", None, "instant"),
    ("icon_eu", "CLCM", "middleCloudLayer", None, "instant"),
    ("icon_eu", "CLCH", "highCloudLayer", None, "instant"),
    ("icon_eu", "ASWDIR_S", "surface", None, "accum"),
    ("icon_eu", "ASWDIFD_S", "surface", None, "accum"),
    ("icon_eu", "ALB_RAD", "surface", None, "avg"),
    ("icon_eu", "U_10M", "heightAboveGround", 10.0, "instant"),
    ("icon_eu", "V_10M", "heightAboveGround", 10.0, "instant"),
    ("icon_eu", "RELHUM_2M", "heightAboveGround", 2.0, "instant"),
    ("icon_eu", "TOT_PREC", "surface", None, "accum"),
]

# Accepted spellings of the step types.
STEP_TYPES = {"instant": "instant", "instantaneous": "instant", "avg": "avg", "average": "avg",
              "accum": "accum", "accumulated": "accum"}

_COMMON = {(p, c): name for p, c, name, *_ in CHANNEL_TABLE}


def step_type_name(step_type: str) -> str:
    try:
        return STEP_TYPES[step_type.strip().lower()]
    except KeyError:
        raise ValueError(f"unknown step type {step_type!r}; expected instant, avg or accum") from None


def matching_fields(level_type: str | None = None, step_type: str | None = None,
                    name_contains: str | None = None) -> list[tuple[str, str]]:
    """(provider, channel) pairs whose metadata meets every given condition.

    ``name_contains`` matches the channel name or its common (CF) name,
    ignoring case.
    """
    want_step = step_type_name(step_type) if step_type is not None else None
    needle = name_contains.lower() if name_contains is not None else None
    out = []
    for provider, channel, level, _, step in FIELD_TABLE:
        if level_type is not None and level.lower() != level_type.lower():
            continue
        if want_step is not None and step != want_step:
            continue
        if needle is not None and needle not in channel.lower() and needle not in _COMMON.get((provider, channel), "").lower():
            continue
        out.append((provider, channel))
    return out


def field_metadata() -> Column:
    """A literal map from ``provider/channel`` to (level_type, level, step_type)."""
    entries = chain.from_iterable(
        (
            F.lit(f"{p}/{c}"),
            F.struct(F.lit(level).alias("level_type"), F.lit(value).cast("double").alias("level"),
                     F.lit(step).alias("step_type")),
        )
        for p, c, level, value, step in FIELD_TABLE
    )
    return F.create_map(*entries)
