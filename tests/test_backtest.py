"""The weekly backtest: better than yesterday's output, and blind to what came later."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pvcube.plans.backtest import backtest_national_forecast


def test_unseen_weeks_beat_yesterday(spark, data_root_folder):
    weeks = sorted(backtest_national_forecast(spark, data_root_folder).collect())
    assert [(b.week_start - a.week_start).days for a, b in zip(weeks, weeks[1:])] == [7] * 3
    total = sum(r.n for r in weeks)
    assert sum(r.n * r.mae_forecast for r in weeks) / total < 0.95 * sum(r.n * r.mae_baseline for r in weeks) / total


def test_later_data_change_no_earlier_forecast(spark, data_root_folder, scratch_dir):
    """Everything after a cut, and all revisions published after it, made up anew."""
    cut = dt.datetime(2024, 1, 18)
    late = F.col("datetime_gmt") > F.lit(cut).cast("timestamp_ntz")
    readings = spark.read.parquet(f"{data_root_folder}/pv_readings.parquet")
    revised = readings.where(~late).withColumn("generation_mw", F.lit(1.0)).withColumn("updated_gmt", F.lit("2031-01-01T00:00:00Z"))
    changed = readings.withColumn("generation_mw", F.when(late, F.col("generation_mw") * 5 + 1).otherwise(F.col("generation_mw")))
    changed.unionByName(revised).write.parquet(f"{scratch_dir}/pv_readings.parquet")
    cube = spark.read.parquet(f"{data_root_folder}/uk_cube.parquet")
    cube.withColumn("dswrf", F.when(F.col("init_time") >= F.lit(cut).cast("timestamp_ntz"), F.lit(9e4)).otherwise(F.col("dswrf")).cast("float")).write.parquet(
        f"{scratch_dir}/uk_cube.parquet")
    found = []
    for k, folder in enumerate((data_root_folder, scratch_dir)):
        path = os.path.join(scratch_dir, f"forecasts{k}")
        backtest_national_forecast(spark, folder, output_path=path)
        early = spark.read.parquet(path).where(F.col("t0") < F.lit(cut).cast("timestamp_ntz"))
        found.append({(r.t0, r.time): (round(r.forecast or 0, 6), r.baseline) for r in early.collect()})
    assert found[0] == found[1] and len(found[0]) == 14 * 17
