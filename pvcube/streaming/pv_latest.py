"""Newest generation reading per supply point, kept up to date from a stream of readings.

The state is one row per supply point (a bounded registry): the maximum of an
ordering struct (period, publication time, value), so late rows for older
periods can never replace a newer one, and repeated rows change nothing.
The result table is rewritten whole on each micro-batch; progress and state
live in the checkpoint, so a restart resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.functions.times import parse_iso_utc
from pvcube.session import scratch_folder
from pvcube.sources.tables import stream_source

READINGS_SCHEMA = (
    "gsp_id bigint, datetime_gmt timestamp_ntz, generation_mw double, capacity_mwp double, "
    "installedcapacity_mwp double, updated_gmt string"
)


def newest_from_stream(readings: DataFrame) -> DataFrame:
    """Streaming aggregate: per gsp_id the newest period's latest revision."""
    upd = F.coalesce(parse_iso_utc("updated_gmt"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    gen = F.col("generation_mw")
    key = F.struct(
        F.col("datetime_gmt").alias("t"), upd.alias("u"), gen.isNotNull().alias("g_known"),
        F.coalesce(gen, F.lit(0.0)).alias("g"), F.col("capacity_mwp").alias("c"),
    )
    return readings.groupBy("gsp_id").agg(F.max(key).alias("b"))


def _flatten(state: DataFrame) -> DataFrame:
    return state.select(
        "gsp_id", F.col("b.t").alias("datetime_gmt"),
        F.when(F.col("b.g_known"), F.col("b.g")).alias("generation_mw"),
        F.col("b.c").alias("capacity_mwp"),
    )


def run(spark: SparkSession, source: str, output_path: str, checkpoint: str, file_glob: str = "*.parquet",
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every reading file available under ``source`` and return the result table."""
    reader = spark.readStream.schema(READINGS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = newest_from_stream(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _flatten(batch).write.mode("overwrite").parquet(output_path)

    query = (
        stream.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(output_path)


def streaming_pv_latest(spark: SparkSession, folder: str, output_path: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream the readings of ``folder`` and return the newest reading of every supply point."""
    base = scratch_folder(spark, "pv-latest")
    source, pattern = stream_source(spark, folder, "pv_readings")
    return run(
        spark, source, output_path or f"{base}/latest", checkpoint or f"{base}/checkpoint",
        file_glob=pattern,
    )
