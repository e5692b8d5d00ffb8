"""Publishing decoded forecast files to the archive and loading runs from there alone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.functions.times import add_minutes
from pvcube.operators.cells import first_deliveries, nan_to_null, rows_of_files
from pvcube.session import scratch_folder
from pvcube.settings import RUN_HOURS
from pvcube.sources import archive as arc
from pvcube.sources.tables import read_table


def publish_finished(grid: DataFrame, landed: DataFrame, log: DataFrame, root: str) -> None:
    """Write the cells of successfully ingested files to the archive, one partition per run.

    Of repeated deliveries of a file, the first that was ingested and has decoded rows counts.
    """
    done = log.where(F.col("status") == "ok").select("file_id").distinct()
    finished = grid.join(done, "file_id", "left_semi")
    chosen = first_deliveries(finished, landed.join(done, "file_id", "left_semi"))
    rows = grid.count()
    arc.write_runs(rows_of_files(grid, chosen, rows=rows).withColumn("value", F.col("value").cast("double")), root, rows)


def load_range(spark: SparkSession, root: str, provider: str | None = None, first_day: _dt.date | None = None,
               last_day: _dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Archived cells of the runs from ``first_day`` to ``last_day``, and the six-hourly runs that the archive lacks there.

    Days are folders of the archive, so no other day is read.  Missing runs are
    looked for between the given days, or else the first and last archived ones.
    Fails when the archive has no run in the range.
    """
    cells = arc.read_tier(spark, root, "cells")
    if cells is None:
        raise FileNotFoundError(f"no archive under {root}")
    day = F.make_date("year", "month", "day")
    found = cells
    for condition, given in ((F.col("provider") == provider, provider), (day >= first_day, first_day), (day <= last_day, last_day)):
        if given is not None:
            found = found.where(condition)
    # Only partition columns are asked for, so this lists folders and reads no cells.
    runs = found.select("provider", day.alias("day"), "hour").distinct()
    spans = runs.groupBy("provider").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    if spans.isEmpty():
        raise ValueError(f"no published run of {provider or 'any provider'} from {first_day or 'the start'} to {last_day or 'the end'}")
    days = F.sequence(F.lit(first_day) if first_day else F.col("first"), F.lit(last_day) if last_day else F.col("last"))
    hours = F.explode(F.array(*[F.lit(h) for h in RUN_HOURS])).alias("hour")
    expected = spans.select("provider", F.explode(days).alias("day")).select("provider", "day", hours)
    missing = expected.join(runs, ["provider", "day", "hour"], "left_anti").select(
        "provider", F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz")).alias("init_time"))
    return found.select("provider", "init_time", "step_minutes", add_minutes("init_time", "step_minutes").alias("valid_time"),
                        "channel", "latitude", "longitude", nan_to_null("value").alias("value")), missing


def load_published(spark: SparkSession, folder: str, provider: str | None = None, first_day: _dt.date | None = None,
                   last_day: _dt.date | None = None, archive_root: str | None = None, report_path: str | None = None) -> DataFrame:
    """A provider's forecast cells over a range of days, from the published archive alone.

    Without ``archive_root`` the finished files of ``folder`` are published to a
    new archive first; otherwise nothing but that archive is read.  The runs that
    it lacks are written to ``report_path`` (default: a new folder on shared storage).
    """
    if archive_root is None:
        archive_root = scratch_folder(spark, "published")
        publish_finished(*[read_table(spark, folder, t) for t in ("grid_fields", "landed_files", "ingest_log")], archive_root)
    cells, missing = load_range(spark, archive_root, provider, first_day, last_day)
    missing.write.parquet(report_path or scratch_folder(spark, "missing-runs"))
    return cells
