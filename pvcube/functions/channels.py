"""Common names and units for provider channels.

The mapping is a literal ``MAP`` expression (a few dozen entries), so applying
it needs no join.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# provider, channel, common name (CF standard name), unit after conversion, divisor, offset:
# converted value = stored value / divisor + offset.
CHANNEL_TABLE = [
    ("gfs", "dlwrf", "surface_downwelling_longwave_flux_in_air", "W m-2", 1.0, 0.0),
    ("gfs", "dswrf", "surface_downwelling_shortwave_flux_in_air", "W m-2", 1.0, 0.0),
    ("gfs", "hcc", "high_type_cloud_area_fraction", "1", 100.0, 0.0),
    ("gfs", "lcc", "low_type_cloud_area_fraction", "1", 100.0, 0.0),
    ("gfs", "mcc", "medium_type_cloud_area_fraction", "1", 100.0, 0.0),
    ("gfs", "prate", "precipitation_flux", "kg m-2 s-1", 1.0, 0.0),
    ("gfs", "r", "relative_humidity", "1", 100.0, 0.0),
    ("gfs", "t", "air_temperature", "degC", 1.0, -273.15),
    ("gfs", "tcc", "cloud_area_fraction", "1", 100.0, 0.0),
    ("gfs", "u10", "eastward_wind_10m", "m s-1", 1.0, 0.0),
    ("gfs", "u100", "eastward_wind_100m", "m s-1", 1.0, 0.0),
    ("gfs", "v10", "northward_wind_10m", "m s-1", 1.0, 0.0),
    ("gfs", "v100", "northward_wind_100m", "m s-1", 1.0, 0.0),
    ("gfs", "vis", "visibility_in_air", "m", 1.0, 0.0),
    ("icon_eu", "T_2M", "air_temperature", "degC", 1.0, -273.15),
    ("icon_eu", "CLCT", "cloud_area_fraction", "1", 100.0, 0.0),
    ("icon_eu", "CLCL", "low_type_cloud_area_fraction", "1", 100.0, 0.0),
    ("icon_eu", "CLCM", "medium_type_cloud_area_fraction", "1", 100.0, 0.0),
    ("icon_eu", "CLCH", "high_type_cloud_area_fraction", "1", 100.0, 0.0),
    ("icon_eu", "ASWDIR_S", "surface_direct_downwelling_shortwave_flux_in_air", "W m-2", 1.0, 0.0),
    ("icon_eu", "ASWDIFD_S", "surface_diffuse_downwelling_shortwave_flux_in_air", "W m-2", 1.0, 0.0),
    ("icon_eu", "ALB_RAD", "surface_albedo", "%", 1.0, 0.0),
    ("icon_eu", "U_10M", "eastward_wind_10m", "m s-1", 1.0, 0.0),
    ("icon_eu", "V_10M", "northward_wind_10m", "m s-1", 1.0, 0.0),
    ("icon_eu", "RELHUM_2M", "relative_humidity", "1", 100.0, 0.0),
    ("icon_eu", "TOT_PREC", "precipitation_amount", "kg m-2", 1.0, 0.0),
]


def _lookup():
    entries = chain.from_iterable(
        (
            F.lit(f"{p}/{c}"),
            F.struct(F.lit(name).alias("name"), F.lit(unit).alias("unit"),
                     F.lit(divisor).alias("divisor"), F.lit(offset).alias("offset")),
        )
        for p, c, name, unit, divisor, offset in CHANNEL_TABLE
    )
    return F.create_map(*entries)


def harmonise(cells: DataFrame) -> DataFrame:
    """Add ``common_name`` and ``unit`` and convert ``value``; unknown channels pass through."""
    entry = _lookup()[F.concat_ws("/", "provider", "channel")]
    value = F.when(entry.isNull(), F.col("value")).otherwise(F.col("value") / entry["divisor"] + entry["offset"])
    return cells.select(
        "provider", "init_time", "step_minutes", "channel", "latitude", "longitude",
        F.coalesce(entry["name"], F.col("channel")).alias("common_name"),
        F.coalesce(entry["unit"], F.lit("unknown")).alias("unit"),
        value.alias("value"),
    )
