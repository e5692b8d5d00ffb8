"""Operators on half-hourly solar generation readings per grid supply point (GSP).

Readings arrive with revisions: a (gsp_id, datetime_gmt) may repeat with a
later publication time.  :func:`latest_revision` keeps one reading per key
with a single hash aggregate (``max`` of an ordering struct), which combines
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvcube.functions.times import add_minutes, as_timestamp_ntz, ceil_to_minutes, parse_iso_utc

READING_COLUMNS = ["gsp_id", "datetime_gmt", "generation_mw", "capacity_mwp", "installedcapacity_mwp", "updated_gmt"]


def _earliest() -> Column:
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def _revision_order(updated_utc: Column) -> Column:
    """Sort key: later publication first; then larger generation, NULLs lowest."""
    gen = F.col("generation_mw")
    return F.struct(
        F.coalesce(updated_utc, _earliest()).alias("u"),
        gen.isNotNull().alias("g_known"),
        F.coalesce(gen, F.lit(0.0)).alias("g"),
        F.col("capacity_mwp").alias("c"),
        F.col("installedcapacity_mwp").alias("ic"),
    )


def latest_revision(readings: DataFrame, keys=("gsp_id", "datetime_gmt")) -> DataFrame:
    """One reading per key: the latest published revision.

    ``updated_gmt`` in the output is the publication time in UTC without zone.
    """
    updated = F.col("_updated")
    best = readings.withColumn("_updated", parse_iso_utc("updated_gmt")).groupBy(*keys).agg(
        F.max(F.struct(_revision_order(updated).alias("k"), updated.alias("updated"))).alias("b")
    )
    return best.select(
        *keys,
        F.when(F.col("b.k.g_known"), F.col("b.k.g")).alias("generation_mw"),
        F.col("b.k.c").alias("capacity_mwp"),
        F.col("b.k.ic").alias("installedcapacity_mwp"),
        F.col("b.updated").alias("updated_gmt"),
    )


def known_at(requests: DataFrame, readings: DataFrame, known_by: str = "t0") -> DataFrame:
    """Each requested period's reading as it was known at a given time.

    A request names a period (``gsp_id``, ``datetime_gmt``) and a time
    ``known_by``; it takes the latest revision published up to then, so later
    revisions never change it.  Readings without a readable publication time
    count as unpublished.  Distinct requests with a published reading come back
    with ``generation_mw`` and ``capacity_mwp``; the rest give no row.  A period's
    few revisions are gathered first, so requests are not grouped again.
    """
    published = readings.withColumn("_updated", parse_iso_utc("updated_gmt")).where("_updated is not null")
    revisions = published.groupBy("gsp_id", "datetime_gmt").agg(F.collect_list(_revision_order(F.col("_updated"))).alias("_revisions"))
    usable = F.filter("_revisions", lambda r: r["u"] <= F.col(known_by))
    known = requests.join(revisions, ["gsp_id", "datetime_gmt"]).withColumn("b", F.array_max(usable)).where("b is not null")
    return known.select(*requests.columns, F.when(F.col("b.g_known"), F.col("b.g")).alias("generation_mw"),
                        F.col("b.c").alias("capacity_mwp")).distinct()


def newest_reading(readings: DataFrame) -> DataFrame:
    """Per GSP, the reading of the newest period (its latest revision)."""
    upd = parse_iso_utc("updated_gmt")
    best = readings.groupBy("gsp_id").agg(
        F.max(F.struct(F.col("datetime_gmt").alias("t"), _revision_order(upd).alias("k"))).alias("b")
    )
    return best.select(
        "gsp_id",
        F.col("b.t").alias("datetime_gmt"),
        F.when(F.col("b.k.g_known"), F.col("b.k.g")).alias("generation_mw"),
        F.col("b.k.c").alias("capacity_mwp"),
    )


def between(readings: DataFrame, start=None, end=None, column: str = "datetime_gmt") -> DataFrame:
    """Readings with ``column`` in [start, end]; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= as_timestamp_ntz(start))
    if end is not None:
        cond = cond & (F.col(column) <= as_timestamp_ntz(end))
    return readings.where(cond)


def at_times(clean: DataFrame, requested: DataFrame) -> DataFrame:
    """Readings for the half-hour periods that contain each requested time.

    A requested time is rounded up to the period end (a multiple of 30
    minutes since midnight stays).  Times without a reading give no row.
    """
    req = requested.select(F.col("requested_time").cast("timestamp_ntz").alias("requested_time")).distinct()
    req = req.withColumn("datetime_gmt", ceil_to_minutes("requested_time", 30))
    return req.join(clean, "datetime_gmt", "inner").select(
        "requested_time", "datetime_gmt", "generation_mw", "capacity_mwp"
    )


def capacity_factor(clean: DataFrame) -> DataFrame:
    """Daily energy and capacity factor per GSP; a period counts on the day it starts."""
    gen = F.col("generation_mw")
    day = F.to_date(add_minutes("datetime_gmt", -30)).alias("day")
    agg = clean.groupBy("gsp_id", day).agg(
        F.count(gen).alias("n_periods"),
        F.sum(gen * 0.5).alias("energy_mwh"),
        F.sum(gen).alias("_g"),
        F.sum(F.when(gen.isNotNull(), F.col("capacity_mwp"))).alias("_c"),
    )
    return agg.select("gsp_id", "day", "n_periods", "energy_mwh", F.try_divide("_g", "_c").alias("capacity_factor"))


def national_regional_gap(clean: DataFrame, national_id: int = 0) -> DataFrame:
    """National total against the sum of regional readings per half hour (one aggregate)."""
    is_nat = F.col("gsp_id") == national_id
    gen = F.col("generation_mw")
    agg = clean.groupBy("datetime_gmt").agg(
        F.max(is_nat).alias("_has_nat"),
        F.max(F.when(is_nat, gen)).alias("national_mw"),
        F.sum(F.when(~is_nat, gen)).alias("regional_mw"),
        F.count(F.when(~is_nat, gen)).alias("n_regions"),
    )
    return agg.where("_has_nat").select(
        "datetime_gmt", "national_mw", "regional_mw", "n_regions",
        (F.col("national_mw") - F.col("regional_mw")).alias("gap_mw"),
    )


def densify(clean: DataFrame, ids: DataFrame) -> DataFrame:
    """Every id x every observed time, with NULLs where no reading exists.

    ``ids`` is the supply-point registry (a few hundred rows); its ids travel
    as one scalar-subquery array that each time row explodes, so no join
    enumerates pairs.
    """
    with_rows = ids.select("gsp_id").distinct().join(clean.select("gsp_id").distinct(), "gsp_id", "left_semi")
    id_list = with_rows.agg(F.sort_array(F.collect_list("gsp_id")).alias("ids")).scalar()
    times = clean.join(with_rows, "gsp_id", "left_semi").select("datetime_gmt").distinct()
    grid = times.select(F.explode(id_list).alias("gsp_id"), "datetime_gmt")
    return grid.join(clean, ["gsp_id", "datetime_gmt"], "left").select(
        "gsp_id", "datetime_gmt", "generation_mw", "capacity_mwp", "installedcapacity_mwp"
    )


def present_stretches(clean: DataFrame, resolution: int = 30) -> DataFrame:
    """Maximal gap-free stretches [s, e] of non-null readings per GSP.

    A stretch starts where the previous period has no value and ends where the
    next has none; both are found with anti joins on (gsp_id, time), which
    spread evenly however long a series is.  Only the boundary rows - two per
    stretch - are then numbered per GSP and paired.
    """
    present = clean.where(F.col("generation_mw").isNotNull()).select("gsp_id", "datetime_gmt")
    prev = present.select("gsp_id", add_minutes("datetime_gmt", resolution).alias("datetime_gmt"))
    nxt = present.select("gsp_id", add_minutes("datetime_gmt", -resolution).alias("datetime_gmt"))
    starts = present.join(prev, ["gsp_id", "datetime_gmt"], "left_anti")
    ends = present.join(nxt, ["gsp_id", "datetime_gmt"], "left_anti")
    w = Window.partitionBy("gsp_id").orderBy("datetime_gmt")
    s = starts.select("gsp_id", F.col("datetime_gmt").alias("s"), F.row_number().over(w).alias("k"))
    e = ends.select("gsp_id", F.col("datetime_gmt").alias("e"), F.row_number().over(w).alias("k"))
    return s.join(e, ["gsp_id", "k"]).select("gsp_id", "s", "e")


def window_offsets(interval_start: int, interval_end: int, resolution: int) -> Column:
    """Array of offsets in minutes from interval_start to interval_end every resolution."""
    return F.sequence(F.lit(interval_start), F.lit(interval_end), F.lit(resolution))


def generation_window(samples: DataFrame, clean: DataFrame, interval_start: int = -60,
                      interval_end: int = 480, resolution: int = 30) -> DataFrame:
    """History and target readings around each (gsp_id, t0); offsets <= 0 are history."""
    pts = samples.select("gsp_id", "t0", F.explode(window_offsets(interval_start, interval_end, resolution)).alias("offset_minutes"))
    pts = pts.withColumn("time", add_minutes("t0", "offset_minutes"))
    joined = pts.join(
        clean.select("gsp_id", F.col("datetime_gmt").alias("time"), "generation_mw"), ["gsp_id", "time"], "left"
    )
    return joined.select(
        "gsp_id", "t0", F.col("offset_minutes").cast("int").alias("offset_minutes"), "time", "generation_mw",
        (F.col("offset_minutes") <= 0).alias("is_history"),
    )
