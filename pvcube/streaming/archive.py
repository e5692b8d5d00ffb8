"""Incremental archiving of forecast runs as landed-file records arrive.

Each micro-batch of new landed-file rows is recorded by batch and date of the
run, so a replayed batch overwrites rather than duplicates.  Then every run it
touches is rebuilt from all of that run's deliveries seen so far, each
(channel, step) from its earliest-landed delivery.  Only the records and the
decoded cells of those runs are read.  Rebuilding a run replaces
its archive partition (dynamic overwrite), so late and re-delivered files
are folded in and a replay changes nothing.  Progress lives in the
streaming checkpoint; stopping and restarting gives the same archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.functions.paths import path_columns
from pvcube.plans.archive import archive_deliveries, run_report
from pvcube.session import scratch_folder
from pvcube.sources import archive as arc
from pvcube.sources.tables import read_table, stream_source

LANDED_SCHEMA = "file_id bigint, path string, size_bytes bigint, etag string, landed_at timestamp_ntz"


def of_runs(runs: list) -> F.Column:
    """Whether a row belongs to one of ``runs`` (provider, init_time); both columns are compared with plain values, which reach the scan."""
    found = F.lit(False)
    for provider in sorted({r.provider for r in runs}):
        times = sorted(r.init_time for r in runs if r.provider == provider)
        found = found | ((F.col("provider") == provider) & F.col("init_time").isin(*[F.lit(t).cast("timestamp_ntz") for t in times]))
    return found


def run(spark: SparkSession, landing: str, grid: DataFrame, root: str, checkpoint: str,
        file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive every landed-file record available under ``landing``; return the per-run report."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed_stream = reader.parquet(landing)
    seen_path = arc.tier_path(root, "_landed_seen")

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        run = path_columns("path")
        named = batch.select("*", run["provider"].alias("provider"), run["init_time"].alias("init_time")).where("provider is not null")
        (
            named.withColumn("batch_id", F.lit(batch_id)).withColumn("run_date", F.to_date("init_time"))
            .repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "run_date").parquet(seen_path)
        )
        # One row per run, four a day for each provider, so the list is short.
        touched = named.select("provider", "init_time").distinct().collect()
        if not touched:
            return
        in_runs = of_runs(touched)
        dates = F.col("run_date").isin(*{r.init_time.date() for r in touched})
        seen = spark.read.parquet(seen_path).where(dates & in_runs).select(*batch.columns).dropDuplicates(["file_id"])
        archive_deliveries(spark, seen, grid.where(in_runs), spark.createDataFrame([], "file_id bigint"), root,
                           overwrite=True, attempt=f"batch-{batch_id}")

    query = (
        landed_stream.writeStream.foreachBatch(rebuild)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    cells = arc.read_tier(spark, root, "cells")
    if cells is None:
        return spark.createDataFrame([], "provider string, init_time timestamp_ntz, n_files bigint, "
                                         "n_channels int, n_steps int, n_values bigint")
    return run_report(cells).select("provider", "init_time", "n_files", "n_channels", "n_steps", "n_values")


def incremental_archive(spark: SparkSession, folder: str, archive_root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream the landed-file records of ``folder`` into an archive and report every archived run."""
    base = scratch_folder(spark, "incremental-archive")
    source, pattern = stream_source(spark, folder, "landed_files")
    return run(
        spark, source, read_table(spark, folder, "grid_fields"), archive_root or f"{base}/archive",
        checkpoint or f"{base}/checkpoint", file_glob=pattern,
    )
