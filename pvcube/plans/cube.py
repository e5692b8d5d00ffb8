"""Jobs over the decoded forecast cube (``grid_fields``).

Most jobs first reduce the landed rows to cells - one per field from its
earliest-landed delivery, copies removed (:mod:`pvcube.operators.cells`) - and
then apply one operator.  Filters on provider, channel and run time are
applied to the scan first, so they reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.functions import channels as channel_names
from pvcube.functions.times import add_minutes, as_timestamp_ntz
from pvcube.operators import grid as ops
from pvcube.operators import profile
from pvcube.operators.cells import forecast_cells
from pvcube.session import saved, scratch_folder
from pvcube.settings import GFS_CHANNELS, ICON_EU_ACCUMULATED, ICON_EU_CHANNELS
from pvcube.sources.tables import read_table

CELL_COLUMNS = ["provider", "init_time", "step_minutes", "channel", "latitude", "longitude", "value"]


def _cells(spark: SparkSession, folder: str, where=None, **kw) -> DataFrame:
    grid = read_table(spark, folder, "grid_fields")
    if where is not None:
        grid = grid.where(where)
    return forecast_cells(grid, read_table(spark, folder, "landed_files"), **kw)


def mean_dswrf_timeline(spark: SparkSession, folder: str, month: int = 1) -> DataFrame:
    """Mean shortwave radiation (``dswrf``) over the global grid per run and lead time
    for runs in one calendar month, ordered by forecast valid time."""
    where = (F.col("provider") == "gfs") & (F.col("channel") == "dswrf") & (F.month("init_time") == int(month))
    return profile.timeline(_cells(spark, folder, where), "mean_dswrf")


def area_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted grid mean, value count and cell count of every channel per run and step."""
    return profile.area_mean(_cells(spark, folder))


def wide_global_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Global-model cells as one row per (run, step, cell) with a column per channel."""
    keys = ["init_time", "step_minutes", "latitude", "longitude"]
    return ops.pivot_channels(_cells(spark, folder, F.col("provider") == "gfs", by=keys), keys, GFS_CHANNELS)


def fill_missing(spark: SparkSession, folder: str, method: str = "fill", fill_value: float = 0.0,
                 channels=None) -> DataFrame:
    """Cells with NULL or NaN values of the chosen channels replaced by ``fill_value``."""
    return ops.fill_missing(_cells(spark, folder, nan_as_null=False), method, fill_value, channels)


def select_runs(spark: SparkSession, folder: str, channels=None, start=None, end=None,
                month: int | None = 1) -> DataFrame:
    """Landed rows of chosen channels whose run lies in [start, end] or a calendar month."""
    grid = read_table(spark, folder, "grid_fields")
    if start is not None or end is not None:
        month = None
    return ops.select_runs(grid, channels, start, end, month).select(*ops.GRID_COLUMNS)


def subset_region(spark: SparkSession, folder: str, lat_min: float = 58.0, lat_max: float = 74.5,
                  lon_min: float = -14.8, lon_max: float = -8.0) -> DataFrame:
    """Landed rows inside a latitude/longitude box (bounds inclusive, -180..180 degrees)."""
    grid = read_table(spark, folder, "grid_fields")
    return ops.subset_region(grid, lat_min, lat_max, lon_min, lon_max).select(*ops.GRID_COLUMNS)


def wrap_longitude(spark: SparkSession, folder: str, direction: str = "to_180") -> DataFrame:
    """Every landed row with its longitude converted to the other convention."""
    grid = read_table(spark, folder, "grid_fields")
    return ops.wrap_longitude(grid, direction).select(*ops.GRID_COLUMNS)


def slice_steps(spark: SparkSession, folder: str, provider: str = "gfs", t0=None, interval_start: int = 0,
                interval_end: int = 1080, resolution: int = 180) -> DataFrame:
    """One run's cells cut to the sampler's lead-time window.

    ``t0`` must be a run of the provider; by default the provider's first run.
    Fails when the run is unknown or no cell remains.
    """
    grid = read_table(spark, folder, "grid_fields").where(F.col("provider") == provider)
    if t0 is None:
        t0 = grid.agg(F.min("init_time")).first()[0]
        if t0 is None:
            raise ValueError(f"provider {provider!r} has no runs")
    run = grid.where(F.col("init_time") == as_timestamp_ntz(t0))
    if run.isEmpty():
        raise ValueError(f"t0 {t0} is not a run of provider {provider!r}")
    cells = forecast_cells(run, read_table(spark, folder, "landed_files"))
    out = ops.slice_steps(cells, interval_start, interval_end, resolution).select(
        "channel", "step_minutes", "latitude", "longitude", "value"
    )
    if out.isEmpty():
        raise ValueError("no lead time of the run lies in the window")
    return out


def override_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every field taken whole from its first delivery (holes included), with that file id."""
    return _cells(spark, folder).select(*CELL_COLUMNS, "file_id")


def normalise_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Cells scaled by the published per-channel mean and standard deviation."""
    return ops.normalise(_cells(spark, folder), read_table(spark, folder, "channel_stats"))


def drop_empty_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cells without the grid latitudes, then longitudes, that hold no value anywhere."""
    return ops.drop_empty_lines(saved(_cells(spark, folder), "cells"))


def merge_regional_run(spark: SparkSession, folder: str, quarantine_path: str | None = None,
                       output_path: str | None = None) -> DataFrame:
    """Regional per-variable deliveries merged into one wide row per (run, step, cell).

    Runs whose repeated values disagree are left out and written to
    ``quarantine_path`` with their count of disagreeing cells.  Clean runs are
    written to ``output_path``, partitioned by the run's date; a date's rows are
    gathered first, and split only where they are too many for one task.  Both
    default to new folders on shared storage.
    """
    rows = read_table(spark, folder, "grid_fields").where(F.col("provider") == "icon_eu")
    wide, conflicts = ops.merge_strict(rows, ["init_time", "step_minutes", "latitude", "longitude"], ICON_EU_CHANNELS)
    conflicts.write.mode("overwrite").parquet(quarantine_path or scratch_folder(spark, "conflicting-runs"))
    output_path = output_path or scratch_folder(spark, "regional-runs")
    dated = wide.withColumn("run_date", F.to_date("init_time")).hint("rebalance", "run_date")
    dated.write.mode("overwrite").partitionBy("run_date").parquet(output_path)
    return spark.read.schema(dated.schema).parquet(output_path).select(wide.columns)


def delivery_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Field tiles delivered more than once and their count of disagreeing cells."""
    return ops.delivery_conflicts(read_table(spark, folder, "grid_fields"), read_table(spark, folder, "landed_files"))


def interpolate_time(spark: SparkSession, folder: str, channels=None) -> DataFrame:
    """Cells with interior gaps of each lead-time series filled linearly by elapsed time."""
    where = None if channels is None else F.col("channel").isin(*list(channels))
    return ops.interpolate_time(_cells(spark, folder, where, by=["provider", "channel", "init_time"]))


def deaccumulate(spark: SparkSession, folder: str, channels=ICON_EU_ACCUMULATED) -> DataFrame:
    """Step-to-step increments of the regional accumulated radiation channels."""
    where = (F.col("provider") == "icon_eu") & F.col("channel").isin(*list(channels))
    return ops.deaccumulate(_cells(spark, folder, where))


def global_horizontal_irradiance(spark: SparkSession, folder: str) -> DataFrame:
    """Regional direct plus diffuse shortwave radiation per cell."""
    where = (F.col("provider") == "icon_eu") & F.col("channel").isin("ASWDIR_S", "ASWDIFD_S")
    return ops.global_horizontal_irradiance(_cells(spark, folder, where))


def harmonise_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Cells mapped to common quantity names and units so both models compare."""
    return channel_names.harmonise(_cells(spark, folder))


def cube_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Axis sizes, channels, run range and valid-time count of each provider's cube."""
    return profile.cube_summary(read_table(spark, folder, "grid_fields"))


def field_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: value count, value range, spatial extent and distinct cells."""
    return profile.field_summary(read_table(spark, folder, "grid_fields"))


def axis_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Point count, extent, spacing and regularity of each spatial axis."""
    return profile.axis_profile(read_table(spark, folder, "grid_fields"))


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs loaded per provider and calendar day, with complete days per month."""
    return profile.coverage_report(read_table(spark, folder, "grid_fields"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per channel, NaN holes counted apart from NULLs."""
    return profile.quality_report(_cells(spark, folder, nan_as_null=False))


def fit_channel_stats(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Mean and population standard deviation per channel over runs in [start, end)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("init_time") >= as_timestamp_ntz(start))
    if end is not None:
        cond = cond & (F.col("init_time") < as_timestamp_ntz(end))
    return profile.fit_channel_stats(_cells(spark, folder, cond))


def reconcile_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channels in the data against channels with constants, and which are usable."""
    return profile.reconcile_channels(read_table(spark, folder, "grid_fields"), read_table(spark, folder, "channel_stats"))


def approx_channel_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each channel's values."""
    return profile.approx_percentiles(read_table(spark, folder, "grid_fields"))


def valid_time_column() -> "F.Column":
    return add_minutes("init_time", "step_minutes").alias("valid_time")


def select_fields(spark: SparkSession, folder: str, level_type: str | None = "surface", step_type: str | None = "avg",
                  name_contains: str | None = None) -> DataFrame:
    """Decoded rows of the fields on a level type, of a step type and/or with a name substring.

    The defaults keep the surface fields averaged over the lead interval (the
    radiation, precipitation-rate and albedo fields); ``None`` lifts a condition.
    """
    return ops.select_fields(read_table(spark, folder, "grid_fields"), level_type, step_type, name_contains).select(
        *ops.GRID_COLUMNS, "level_type", "level", "step_type"
    )


def restructure_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with standard axes: initialization_time, step (an interval), valid_time, latitude, longitude."""
    return ops.restructure(_cells(spark, folder)).select(
        "provider", "initialization_time", "step", "valid_time", "channel", "latitude", "longitude", "value", "file_id"
    )


def stack_channels(spark: SparkSession, folder: str) -> DataFrame:
    """The global-model cube with its channels turned back into a ``channel`` axis.

    Rows come in the axis order run, lead time, channel, latitude, longitude;
    a channel missing at a cell gives a NULL value.
    """
    wide = wide_global_cube(spark, folder)
    keys = ["init_time", "step_minutes", "latitude", "longitude"]
    return ops.stack_channels(wide, keys, GFS_CHANNELS).select(
        "init_time", "step_minutes", "channel", "latitude", "longitude", "value"
    )
