"""Jobs over half-hourly solar generation readings (``pv_readings``).

Every job that reads values first keeps the latest published revision per
(gsp_id, datetime_gmt); filters on id and time are applied before that, so
they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.functions.times import parse_iso_utc
from pvcube.operators import generation as gen
from pvcube.session import scratch_folder
from pvcube.sources.tables import read_table

NATIONAL_ID = 0


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pv_readings")


def latest_revision_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per supply point and half hour: its latest published revision."""
    return gen.latest_revision(_readings(spark, folder))


def parse_update_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct publication time stamp with its UTC time (NULL when unreadable)."""
    texts = _readings(spark, folder).where(F.col("updated_gmt").isNotNull()).select("updated_gmt").distinct()
    return texts.select("updated_gmt", parse_iso_utc("updated_gmt").alias("updated_utc"))


def pv_between(spark: SparkSession, folder: str, gsp_id: int = NATIONAL_ID, start=None, end=None) -> DataFrame:
    """Generation of one supply point over [start, end] (open when a bound is missing)."""
    rows = gen.between(_readings(spark, folder).where(F.col("gsp_id") == gsp_id), start, end)
    return gen.latest_revision(rows).drop("updated_gmt")


def collect_national_target(spark: SparkSession, folder: str, start=None, end=None,
                            output_path: str | None = None) -> DataFrame:
    """The national generation series with capacity over [start, end], written as a table.

    The series is written to ``output_path`` (by default a new folder below the
    session's checkpoint folder) and returned as read back from there.
    """
    rows = gen.between(_readings(spark, folder).where(F.col("gsp_id") == NATIONAL_ID), start, end)
    series = gen.latest_revision(rows).select("datetime_gmt", "generation_mw", "capacity_mwp", "installedcapacity_mwp")
    path = output_path or scratch_folder(spark, "national-target")
    series.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pv_at_time(spark: SparkSession, folder: str, times: DataFrame | list | None = None) -> DataFrame:
    """National generation for the half-hour period containing each requested time.

    ``times`` is a list of timestamps or a DataFrame with ``requested_time``;
    by default the publication times of the national readings are requested.
    """
    readings = _readings(spark, folder)
    if times is None:
        requested = readings.where(F.col("gsp_id") == NATIONAL_ID).select(
            parse_iso_utc("updated_gmt").alias("requested_time")
        ).where(F.col("requested_time").isNotNull())
    elif isinstance(times, DataFrame):
        requested = times
    else:
        requested = spark.createDataFrame([(t,) for t in times], "requested_time timestamp_ntz")
    national = gen.latest_revision(readings.where(F.col("gsp_id") == NATIONAL_ID))
    return gen.at_times(national, requested)


def pv_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest reading of every supply point."""
    return gen.newest_reading(_readings(spark, folder))


def build_regional_generation(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Dense table of every supply point with readings by every observed half hour, written out.

    Nothing is written when no supply point has readings; the result is then empty.
    """
    readings = _readings(spark, folder)
    registry = read_table(spark, folder, "gsp_locations")
    dense = gen.densify(gen.latest_revision(readings), registry)
    # The dense table is empty exactly when no registered id has a reading;
    # the raw rows answer that without computing the table twice.
    if readings.select("gsp_id").join(registry.select("gsp_id"), "gsp_id", "left_semi").isEmpty():
        return dense
    path = output_path or scratch_folder(spark, "regional-generation")
    dense.repartition("gsp_id").sortWithinPartitions("gsp_id", "datetime_gmt").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def capacity_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy and capacity factor per supply point."""
    return gen.capacity_factor(gen.latest_revision(_readings(spark, folder)))


def national_regional_gap(spark: SparkSession, folder: str) -> DataFrame:
    """National total against the sum of regional readings per half hour.

    Readings are clustered on the half hour once; the revision choice and the
    per-period sums then both run on that partitioning.
    """
    clustered = _readings(spark, folder).repartition("datetime_gmt")
    return gen.national_regional_gap(gen.latest_revision(clustered), NATIONAL_ID)
