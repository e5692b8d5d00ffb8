"""Estimating a supply point's generation from the solar sites around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvcube.functions.times import add_minutes, ceil_to_minutes
from pvcube.operators.joins import broadcast_bounded
from pvcube.session import saved, scratch_folder
from pvcube.sources.tables import read_table

BLOCKS = 64


def _located(frame: DataFrame, *columns: str) -> DataFrame:
    return frame.where("latitude is not null and longitude is not null").select(
        *columns, F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))


def nearest_sites(locations: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Each supply point's ``k`` nearest sites by great-circle distance (ties: the smaller id), with their capacity.

    The registry of supply points is small and travels to the sites as one
    array.  Of each block of sites only a supply point's nearest go on, so no
    task ranks them all.
    """
    points = _located(locations, "gsp_id").agg(F.collect_list(F.struct("gsp_id", "lat", "lon"))).scalar()
    pairs = _located(sites, "site_id", "capacity_kwp").withColumn("block", F.pmod(F.hash("site_id"), F.lit(BLOCKS))).withColumn("p", F.explode(points))
    north, east = F.sin((F.col("lat") - F.col("p.lat")) / 2), F.sin((F.col("lon") - F.col("p.lon")) / 2)
    # The haversine grows with the distance.
    near = pairs.select(F.col("p.gsp_id").alias("gsp_id"), "site_id", "capacity_kwp", "block",
                        (north * north + F.cos("lat") * F.cos("p.lat") * east * east).alias("distance"))
    for keys in (["gsp_id", "block"], ["gsp_id"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("distance", "site_id"))
        near = near.withColumn("place", place).where(F.col("place") <= int(k))
    return near.select("gsp_id", "site_id", "capacity_kwp")


def half_hours(readings: DataFrame) -> DataFrame:
    """Mean output of each site over the half hours for which both of its quarter hours have a value."""
    known = readings.where("generation_kw is not null").groupBy("site_id", "datetime_gmt").agg(F.first("generation_kw").alias("kw"))
    ended = known.withColumn("time", ceil_to_minutes("datetime_gmt", 30))
    parts = ended.where(F.col("datetime_gmt").isin(F.col("time"), add_minutes("time", -15)))
    return parts.groupBy("site_id", "time").agg(F.avg("kw").alias("kw"), F.count(F.lit(1)).alias("parts")).where("parts = 2").drop("parts")


def capacity_periods(readings: DataFrame) -> DataFrame:
    """When each supply point's capacity changed: ``capacity_mwp`` holds from ``since`` until before ``until`` (open: null)."""
    series = Window.partitionBy("gsp_id").orderBy("since")
    each = readings.groupBy("gsp_id", F.col("datetime_gmt").alias("since")).agg(F.max("capacity_mwp").alias("capacity_mwp"))
    changes = each.withColumn("before", F.lag("capacity_mwp").over(series)).where(~F.col("capacity_mwp").eqNullSafe(F.col("before")))
    return changes.select("gsp_id", "capacity_mwp", "since", F.lead("since").over(series).alias("until"))


def estimate_target_from_sites(spark: SparkSession, folder: str, k: int = 5, output_path: str | None = None) -> DataFrame:
    """Half-hourly generation of every supply point, estimated from its ``k`` nearest solar sites and saved.

    The sites' output relative to their capacity is applied to the supply
    point's own capacity at the time; its official generation is never used.
    Saved at ``output_path`` (default: a new folder on shared storage).
    """
    near = saved(nearest_sites(read_table(spark, folder, "gsp_locations"), read_table(spark, folder, "sites"), k), "nearest-sites")
    output = half_hours(read_table(spark, folder, "site_readings")).join(broadcast_bounded(near, near.count()), "site_id")
    total = output.groupBy("gsp_id", "time").agg(
        F.count(F.lit(1)).cast("int").alias("n_sites"), F.sum("kw").alias("kw"), F.sum("capacity_kwp").alias("kwp"))
    periods = capacity_periods(read_table(spark, folder, "pv_readings")).where("capacity_mwp is not null")
    dated = total.join(periods, "gsp_id").where("time >= since and (until is null or time < until)")
    path = output_path or scratch_folder(spark, "estimated-generation")
    dated.select("gsp_id", "time", "n_sites", "capacity_mwp", (F.col("capacity_mwp") * F.try_divide("kw", "kwp")).alias("estimated_mw")).write.parquet(path)
    return spark.read.parquet(path)
