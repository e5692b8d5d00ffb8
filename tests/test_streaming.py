"""Streaming jobs: the result after a stop and restart equals one uninterrupted run and the batch job."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pvcube.plans.generation import pv_latest
from pvcube.sources.tables import read_table
from pvcube.streaming import pv_latest as stream_latest


def _days(df, column):
    return sorted(r[0] for r in df.select(F.to_date(column)).distinct().collect())


def _land(df, column, days, target):
    """Write one file per day into the landing folder, as files would land over time."""
    for d in days:
        df.where(F.to_date(column) == F.lit(d)).coalesce(1).write.parquet(os.path.join(target, f"day={d.isoformat()}"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pv_latest_restart_equals_batch(spark, small_folder, scratch_dir):
    readings = read_table(spark, small_folder, "pv_readings")
    days = _days(readings, "datetime_gmt")
    landing = os.path.join(scratch_dir, "landing")
    half = len(days) // 2
    _land(readings, "datetime_gmt", days[:half], landing)
    out = os.path.join(scratch_dir, "latest")
    ck = os.path.join(scratch_dir, "ck")
    stream_latest.run(spark, landing, out, ck, file_glob="*.parquet", max_files_per_trigger=2)
    _land(readings, "datetime_gmt", days[half:], landing)
    resumed = stream_latest.run(spark, landing, out, ck, file_glob="*.parquet", max_files_per_trigger=2)
    assert _rows(resumed) == _rows(pv_latest(spark, small_folder))
