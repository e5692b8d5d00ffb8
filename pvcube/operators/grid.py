"""Operators on forecast cells: selection, reshaping, merging, cleaning and scaling.

Inputs are either raw ``grid_fields`` rows or the deduplicated cells of
:func:`pvcube.operators.cells.forecast_cells`.  Every operator is a plain
DataFrame transformation, so Catalyst pushes the filters of a caller's
selection down to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvcube.functions.fields import field_metadata, matching_fields
from pvcube.functions.times import as_timestamp_ntz, is_date_only
from pvcube.operators.cells import landed_tile, nan_to_null
from pvcube.operators.joins import broadcast_bounded
from pvcube.session import saved

GRID_COLUMNS = ["file_id", "provider", "init_time", "step_minutes", "latitude", "longitude", "channel", "value"]
CELL_OUT = ["provider", "init_time", "step_minutes", "channel", "latitude", "longitude", "value"]


def standard_longitude(lon: Column | str) -> Column:
    """Longitude in (-180, 180]: values above 180 lose 360, so 180 stays 180."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.when(lon > 180, lon - 360).otherwise(lon)


def wrap_longitude(grid: DataFrame, direction: str = "to_180") -> DataFrame:
    """Convert longitudes between the 0..360 and -180..180 conventions."""
    lon = F.col("longitude")
    if direction == "to_180":
        new = standard_longitude(lon)
    elif direction == "to_360":
        new = F.when(lon < 0, lon + 360).otherwise(lon)
    else:
        raise ValueError(f"direction must be 'to_180' or 'to_360', not {direction!r}")
    return grid.withColumn("longitude", new)


def run_time_filter(start=None, end=None, month: int | None = None, column: str = "init_time",
                    date_end_whole_day: bool = True) -> Column:
    """Predicate on run time: inclusive [start, end], or a calendar month of any year.

    With ``date_end_whole_day`` an end bound given as a date only includes that
    whole day (time before the next midnight); otherwise it means midnight.
    """
    t = F.col(column)
    cond = F.lit(True)
    if month is not None:
        if not 1 <= int(month) <= 12:
            raise ValueError("month must be 1 to 12")
        cond = cond & (F.month(t) == int(month))
    if start is not None:
        cond = cond & (t >= as_timestamp_ntz(start))
    if end is not None:
        if date_end_whole_day and is_date_only(end):
            end_day = _dt.date.fromisoformat(str(end).strip()) if isinstance(end, str) else end
            cond = cond & (t < as_timestamp_ntz(end_day + _dt.timedelta(days=1)))
        else:
            cond = cond & (t <= as_timestamp_ntz(end))
    return cond


def select_runs(grid: DataFrame, channels=None, start=None, end=None, month: int | None = None) -> DataFrame:
    """Rows of chosen channels whose run lies in [start, end] or in a calendar month."""
    cond = run_time_filter(start, end, month)
    if channels is not None:
        cond = cond & F.col("channel").isin(*list(channels))
    return grid.where(cond)


def subset_region(grid: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> DataFrame:
    """Rows inside a latitude/longitude box, all bounds inclusive.

    Longitudes are compared in the -180..180 convention whatever the storage;
    ``lon_min > lon_max`` means the box crosses the 180 meridian.  Rows keep
    their stored longitude.
    """
    if lat_min > lat_max:
        raise ValueError("lat_min must not exceed lat_max")
    lon = standard_longitude("longitude")
    if lon_min <= lon_max:
        lon_ok = lon.between(lon_min, lon_max)
    else:
        lon_ok = (lon >= lon_min) | (lon <= lon_max)
    return grid.where(F.col("latitude").between(lat_min, lat_max) & lon_ok)


def fill_missing(cells: DataFrame, method: str = "fill", fill_value: float = 0.0, channels=None) -> DataFrame:
    """Replace NULL or NaN values of chosen channels by ``fill_value``.

    ``cells`` must carry the stored value (NaN kept).  Other channels keep
    their NULLs, with NaN shown as NULL.
    """
    if method != "fill":
        raise ValueError(f"unknown method {method!r}; only 'fill' is supported")
    v = F.col("value").cast("double")
    missing = v.isNull() | F.isnan(v)
    chosen = F.lit(True) if channels is None else F.col("channel").isin(*list(channels))
    value = F.when(chosen & missing, F.lit(float(fill_value))).otherwise(nan_to_null(v))
    return cells.select(*CELL_OUT[:-1], value.alias("value"))


def slice_steps(cells: DataFrame, interval_start: int = 0, interval_end: int = 1080, resolution: int = 180) -> DataFrame:
    """Keep steps in [interval_start, interval_end] on the resolution grid from interval_start."""
    if resolution <= 0:
        raise ValueError("resolution must be positive")
    s = F.col("step_minutes")
    return cells.where(s.between(interval_start, interval_end) & (F.pmod(s - interval_start, F.lit(resolution)) == 0))


def pivot_channels(cells: DataFrame, keys: list[str], channels: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per key with a column per channel (NULL when absent).

    The channel list is explicit, so the pivot is one aggregation with no
    extra pass to discover the values.  Cells already dealt out by ``keys`` are
    not shuffled again.
    """
    return cells.groupBy(*keys).pivot("channel", list(channels)).agg(F.max("value"))


def stack_channels(wide: DataFrame, keys: list[str], channels: list[str] | tuple[str, ...]) -> DataFrame:
    """Inverse of :func:`pivot_channels`: one row per key and channel, NULLs kept."""
    return wide.unpivot(keys, list(channels), "channel", "value")


def normalise(cells: DataFrame, stats: DataFrame) -> DataFrame:
    """``(value - mean) / std`` per (provider, channel).

    Channels without a constants row, or with a NULL mean or std, are dropped;
    a zero std gives NULL.  ``stats`` is the fixed-size constants table, so it
    is broadcast.
    """
    consts = (
        stats.where(F.col("mean").isNotNull() & F.col("std").isNotNull())
        .dropDuplicates(["provider", "channel"])
        .select("provider", "channel", "mean", "std")
    )
    joined = cells.join(broadcast_bounded(consts, stats.count()), ["provider", "channel"], "inner")
    value = F.try_divide(F.col("value") - F.col("mean"), F.col("std"))
    return joined.select(*CELL_OUT[:-1], value.alias("value"))


def drop_empty_lines(cells: DataFrame) -> DataFrame:
    """Drop latitudes, then longitudes, with no non-null value anywhere (per provider).

    A line stays when a grid point on it has a value, and such a point keeps both
    of its lines; so the lines are taken from the points, not from the cells.
    """
    filled = saved(cells.where("value is not null").select("provider", "latitude", "longitude").distinct(), "filled-points")
    n_points = filled.count()
    for axis in ("latitude", "longitude"):
        lines = filled.select("provider", axis).distinct()
        cells = cells.join(broadcast_bounded(lines, n_points), ["provider", axis], "left_semi")
    return cells.select(*CELL_OUT)


def merge_strict(rows: DataFrame, keys: list[str], channels) -> tuple[DataFrame, DataFrame]:
    """Outer-align per-variable rows; repeated values must agree.

    Returns ``(wide, conflicts)``.  ``conflicts`` holds one row per run
    (``init_time``) with ``n_cells_disagree``; such runs are left out of
    ``wide``.  The rows are clustered once on the cell key, which serves both
    the per-cell agreement check and the pivot.
    """
    cell_key = keys
    v = nan_to_null("value")
    clustered = rows.select(*cell_key, "channel", v.alias("value")).repartition(*cell_key)
    per_cell = clustered.groupBy(*cell_key, "channel").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    disagree = per_cell.where(F.col("lo") != F.col("hi"))
    conflicts = disagree.groupBy("init_time").agg(
        F.countDistinct(*[c for c in cell_key if c != "init_time"]).alias("n_cells_disagree")
    )
    wide = (
        per_cell.groupBy(*cell_key).pivot("channel", list(channels)).agg(F.first("lo"))
        .join(conflicts.select("init_time"), "init_time", "left_anti")
    )
    return wide.select(*cell_key, *channels), conflicts


def delivery_conflicts(grid: DataFrame, landed: DataFrame) -> DataFrame:
    """Field tiles delivered more than once, with the count of cells whose deliveries disagree.

    A field arrives as one file per tile, so several tiles of one field are not
    repeated deliveries.  Files are counted first: only cells of repeated
    deliveries are compared.
    """
    field = ["provider", "init_time", "step_minutes", "channel", "tile"]
    tiles = landed.select("file_id", landed_tile("path").alias("tile"))
    files = grid.select("file_id", *field[:-1]).distinct().join(tiles, "file_id", "left")
    repeated = files.groupBy(*field).agg(F.count(F.lit(1)).alias("n_deliveries"), F.collect_set("file_id").alias("files")).where("n_deliveries >= 2")
    cells = grid.select("file_id", "latitude", "longitude", nan_to_null("value").alias("v")).join(
        repeated.select(*field, "n_deliveries", F.explode("files").alias("file_id")), "file_id")
    per_cell = cells.groupBy(*field, "n_deliveries", "latitude", "longitude").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    return per_cell.groupBy(*field, "n_deliveries").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if(F.col("lo") != F.col("hi")).alias("n_cells_differ"))


def interpolate_time(cells: DataFrame) -> DataFrame:
    """Linear interpolation of interior NULLs along each cell's lead-time series.

    A series is (provider, channel, init_time, latitude, longitude): at most one
    value per step, so each window partition is small and bounded.
    """
    series = Window.partitionBy("provider", "channel", "init_time", "latitude", "longitude").orderBy("step_minutes")
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("step_minutes").alias("s"), F.col("value").alias("v")))
    prev = F.last(known, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.first(known, ignorenulls=True).over(series.rowsBetween(0, Window.unboundedFollowing))
    out = cells.withColumn("_p", prev).withColumn("_n", nxt)
    filled = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * (F.col("step_minutes") - F.col("_p.s")) / (
        F.col("_n.s") - F.col("_p.s")
    )
    value = F.when(F.col("value").isNotNull(), F.col("value")).when(
        F.col("_p").isNotNull() & F.col("_n").isNotNull(), filled
    )
    return out.select(*CELL_OUT[:-1], value.alias("value"))


def deaccumulate(cells: DataFrame) -> DataFrame:
    """Step-to-step increments of accumulated channels, labelled with the earlier step."""
    series = Window.partitionBy("channel", "init_time", "latitude", "longitude").orderBy("step_minutes")
    inc = F.lead("value").over(series) - F.col("value")
    return cells.select("channel", "init_time", "step_minutes", "latitude", "longitude", inc.alias("increment"))


def global_horizontal_irradiance(cells: DataFrame, direct: str = "ASWDIR_S", diffuse: str = "ASWDIFD_S") -> DataFrame:
    """Direct plus diffuse shortwave radiation per cell; NULL if either part is missing."""
    keys = ["init_time", "step_minutes", "latitude", "longitude"]
    parts = cells.where(F.col("channel").isin(direct, diffuse)).groupBy(*keys).agg(
        F.max(F.when(F.col("channel") == direct, F.col("value"))).alias("_dir"),
        F.max(F.when(F.col("channel") == diffuse, F.col("value"))).alias("_dif"),
    )
    return parts.select(*keys, (F.col("_dir") + F.col("_dif")).alias("ghi"))


def select_fields(grid: DataFrame, level_type: str | None = None, step_type: str | None = None,
                  name_contains: str | None = None) -> DataFrame:
    """Rows of the fields whose level type, step type and name meet every given condition.

    The conditions are resolved against the fixed field-metadata table into a
    list of (provider, channel) pairs, so the filter is a plain ``IN`` on the
    scanned columns and reaches the Parquet reader.  Adds ``level_type``,
    ``level`` and ``step_type``.
    """
    pairs = matching_fields(level_type, step_type, name_contains)
    if not pairs:
        keep = F.lit(False)
    else:
        keep = F.lit(False)
        for provider in sorted({p for p, _ in pairs}):
            chans = sorted(c for p, c in pairs if p == provider)
            keep = keep | ((F.col("provider") == provider) & F.col("channel").isin(*chans))
    meta = field_metadata()[F.concat_ws("/", "provider", "channel")]
    return grid.where(keep).select(
        "*", meta["level_type"].alias("level_type"), meta["level"].alias("level"), meta["step_type"].alias("step_type")
    )


def restructure(frame: DataFrame) -> DataFrame:
    """Give a decoded forecast table the standard axes.

    Source time coordinates get standard names (``forecast_reference_time``
    or ``init_time`` becomes ``initialization_time``; ``forecast_period`` or
    ``step_minutes`` becomes ``step``); lead time becomes an axis of interval
    type with ``valid_time`` derived from it; a ``height`` coordinate and every
    bounds column (named ``bnds`` or ending ``_bnds``) are dropped.
    """
    cols = frame.columns
    renames = {}
    for source in ("forecast_reference_time", "init_time"):
        if source in cols and "initialization_time" not in cols:
            renames[source] = "initialization_time"
            break
    out = frame.withColumnsRenamed(renames)
    if "step" not in cols:
        if "forecast_period" in cols:
            step = F.col("forecast_period")
            step = step if dict(frame.dtypes)["forecast_period"].startswith("interval") else F.make_dt_interval(
                F.lit(0), F.lit(0), step.cast("int"))
            out = out.withColumn("step", step).drop("forecast_period")
        elif "step_minutes" in cols:
            out = out.withColumn("step", F.make_dt_interval(F.lit(0), F.lit(0), F.col("step_minutes").cast("int"))).drop("step_minutes")
    drop = [c for c in out.columns if c == "height" or c == "bnds" or c.endswith("_bnds")]
    out = out.drop(*drop)
    if "initialization_time" in out.columns and "step" in out.columns and "valid_time" not in out.columns:
        out = out.withColumn("valid_time", F.col("initialization_time") + F.col("step"))
    return out
