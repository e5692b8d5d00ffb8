"""Summaries of forecast cubes: grid means, axis and field profiles, coverage, quality.

All run as Spark partial + final aggregates.  Where several distinct counts are
needed, they are taken from small pre-aggregated tables (one row per field or
per grid line) rather than from the cells, so no step multiplies the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvcube.functions.times import add_minutes
from pvcube.operators.cells import nan_to_null


def area_mean(cells: DataFrame) -> DataFrame:
    """Unweighted mean over the grid per (provider, channel, run, step)."""
    return cells.groupBy("provider", "channel", "init_time", "step_minutes").agg(
        F.avg("value").alias("mean_value"),
        F.count("value").alias("n_values"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def timeline(cells: DataFrame, value_name: str = "mean_value") -> DataFrame:
    """Grid mean per (run, step) with its valid time, ordered by valid time then run.

    Overlapping runs keep their repeated valid times.
    """
    means = cells.groupBy("init_time", "step_minutes").agg(F.avg("value").alias(value_name))
    return means.select(
        "init_time", "step_minutes", add_minutes("init_time", "step_minutes").alias("valid_time"), value_name
    ).orderBy("valid_time", "init_time")


def cube_summary(grid: DataFrame) -> DataFrame:
    """Axis sizes, channels, run range and number of valid times per provider."""
    fields = grid.select("provider", "init_time", "step_minutes", "channel").distinct()
    points = grid.select("provider", "latitude", "longitude").distinct()
    by_field = fields.groupBy("provider").agg(
        F.countDistinct("init_time").alias("n_runs"),
        F.countDistinct("step_minutes").alias("n_steps"),
        F.array_sort(F.collect_set("channel")).alias("channels"),
        F.min("init_time").alias("first_init"),
        F.max("init_time").alias("last_init"),
        F.countDistinct(add_minutes("init_time", "step_minutes")).alias("n_valid_times"),
    )
    by_point = points.groupBy("provider").agg(
        F.countDistinct("latitude").alias("n_latitudes"),
        F.countDistinct("longitude").alias("n_longitudes"),
    )
    return by_field.join(by_point, "provider").select(
        "provider", "n_runs", "n_steps", "n_latitudes", "n_longitudes", "channels",
        "first_init", "last_init", "n_valid_times",
    )


def field_summary(grid: DataFrame) -> DataFrame:
    """Per (provider, channel): value count and range, spatial extent and distinct cells."""
    v = nan_to_null("value")
    per_point = grid.select("provider", "channel", "latitude", "longitude", v.alias("v")).groupBy(
        "provider", "channel", "latitude", "longitude"
    ).agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    return per_point.groupBy("provider", "channel").agg(
        F.sum("n").cast("long").alias("n_values"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def axis_profile(grid: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Point count, extent, spacing and regularity of each spatial axis per provider.

    The window runs over the distinct axis values only (one row per grid line).
    """
    lat = grid.select("provider", F.lit("latitude").alias("axis"), F.col("latitude").alias("x"))
    lon = grid.select("provider", F.lit("longitude").alias("axis"), F.col("longitude").alias("x"))
    values = lat.union(lon).distinct()
    w = Window.partitionBy("provider", "axis").orderBy("x")
    diffs = values.withColumn("d", F.col("x") - F.lag("x").over(w))
    prof = diffs.groupBy("provider", "axis").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        F.min("d").alias("spacing"),
        F.max("d").alias("_dmax"),
    )
    regular = F.when(F.col("spacing").isNotNull(), (F.col("_dmax") - F.col("spacing")) <= F.lit(tolerance))
    return prof.select("provider", "axis", "n_points", "min_value", "max_value", "spacing", regular.alias("regular"))


def coverage_report(grid: DataFrame, runs_expected: int = 4) -> DataFrame:
    """Runs loaded per provider and calendar day, against the expected runs per day.

    The calendar spans the earliest to the latest run date over all providers;
    the windows run over the run table (one row per run), not the cells.
    """
    runs = grid.select("provider", "init_time").distinct()
    per_day = runs.groupBy("provider", F.to_date("init_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs_loaded")
    )
    d0, d1 = per_day.agg(F.min("day"), F.max("day")).first()
    providers = per_day.select("provider").distinct()
    calendar = providers.select("provider", F.explode(F.sequence(F.lit(d0), F.lit(d1))).alias("day"))
    report = calendar.join(per_day, ["provider", "day"], "left").select(
        "provider", "day", F.lit(runs_expected).alias("runs_expected"),
        F.coalesce("runs_loaded", F.lit(0)).cast("long").alias("runs_loaded"),
    )
    report = report.withColumn("complete", F.col("runs_loaded") == F.col("runs_expected"))
    month = Window.partitionBy("provider", F.trunc("day", "month"))
    return report.withColumn(
        "days_complete_in_month", F.count_if("complete").over(month).cast("long")
    )


def quality_report(cells_raw: DataFrame) -> DataFrame:
    """Missing values per (provider, channel), NaN holes told apart from NULLs.

    ``cells_raw`` must keep NaN in ``value``.
    """
    v = F.col("value").cast("double")
    agg = cells_raw.groupBy("provider", "channel").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(F.isnan(v)).alias("n_nan"),
    )
    return agg.withColumn(
        "share_missing", (F.col("n_null") + F.col("n_nan")) / F.col("n_cells")
    )


def fit_channel_stats(cells: DataFrame) -> DataFrame:
    """Mean and population standard deviation per (provider, channel)."""
    agg = cells.groupBy("provider", "channel").agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.count("value").alias("n"),
    )
    return agg.select("provider", "channel", "mean", "std", "n")


def reconcile_channels(grid: DataFrame, stats: DataFrame) -> DataFrame:
    """Channels present in the data against those with normalisation constants."""
    data = grid.select("provider", "channel").distinct().withColumn("in_data", F.lit(True))
    consts = stats.groupBy("provider", "channel").agg(
        F.max(F.col("mean").isNotNull()).alias("has_mean"),
        F.max(F.col("std").isNotNull()).alias("has_std"),
    )
    both = data.join(consts, ["provider", "channel"], "full_outer").select(
        "provider", "channel",
        F.coalesce("in_data", F.lit(False)).alias("in_data"),
        F.coalesce("has_mean", F.lit(False)).alias("has_mean"),
        F.coalesce("has_std", F.lit(False)).alias("has_std"),
    )
    usable = F.col("in_data") & F.col("has_mean") & F.col("has_std")
    status = (
        F.when(F.col("in_data") & ~F.col("has_mean"), F.lit("data_only"))
        .when(F.col("has_mean") & ~F.col("in_data"), F.lit("stats_only"))
        .otherwise(F.lit("both"))
    )
    return both.select("provider", "channel", "in_data", "has_mean", "has_std", usable.alias("usable"), status.alias("status"))


def approx_percentiles(grid: DataFrame, levels=(0.01, 0.5, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each channel's values (sketch-based, mergeable).

    The rank error is at most ``n / accuracy``; the default keeps it under 1%.
    """
    v = nan_to_null("value")
    agg = grid.select("provider", "channel", v.alias("v")).groupBy("provider", "channel").agg(
        F.count("v").alias("n_values"),
        F.percentile_approx("v", list(levels), accuracy).alias("_p"),
    )
    names = ["p" + f"{int(round(p * 100)):02d}" for p in levels]
    return agg.select(
        "provider", "channel", "n_values", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
    )
