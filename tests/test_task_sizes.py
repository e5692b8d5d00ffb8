"""Tasks that hold cells in memory get a bounded number of them, however well the cells compress."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pvcube.operators import joins
from pvcube.plans import cube, published


@pytest.fixture()
def folder(spark, scratch_dir):
    """One global-model field per run and lead time on a 20 x 20 grid, with copies of every cell."""
    grid = spark.range(6 * 400).select(
        F.floor(F.col("id") / 400).alias("file_id"), F.lit("gfs").alias("provider"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 6 * int(id / 400))").alias("init_time"),
        F.lit(0).alias("step_minutes"), (F.col("id") % 20).cast("double").alias("latitude"),
        (F.floor(F.col("id") / 20) % 20).cast("double").alias("longitude"), F.lit("t").alias("channel"), F.lit(1.5).cast("float").alias("value"))
    grid.union(grid).write.parquet(f"{scratch_dir}/grid_fields.parquet")
    spark.createDataFrame([("gfs", "t", 1.0, 2.0)], "provider string, channel string, mean double, std double").write.parquet(f"{scratch_dir}/channel_stats.parquet")
    spark.range(6).select(F.col("id").alias("file_id"), F.lit("gfs-global-0p25/tile-00/x.nc").alias("path"),
                          F.expr("timestamp_ntz'2024-01-02 00:00:00'").alias("landed_at")).write.parquet(f"{scratch_dir}/landed_files.parquet")
    return scratch_dir


JOBS = [
    "wide_global_cube",
    "stack_channels",
    "fill_missing",
    "restructure_dataset",
    "fit_channel_stats",
    "quality_report",
    "harmonise_channels",
    "interpolate_time",
    "override_deliveries",
    "area_mean",
    "normalise_channels",
]


@pytest.mark.parametrize("job", JOBS)
def test_more_cells_make_more_tasks(folder, spark, monkeypatch, job):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    plan = getattr(cube, job)(spark, folder)._jdf.queryExecution().toString()
    assert re.search(rf"hashpartitioning\(.*, {6 * 400 * 2 // 200}\), REPARTITION_BY_NUM", plan)


def test_cells_are_whole_whatever_the_task_size(folder, spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    out = cube.wide_global_cube(spark, folder)
    assert out.count() == out.where("t = 1.5").count() == 6 * 400


def test_empty_lines_are_found_in_cells_prepared_once(folder, spark):
    out = cube.drop_empty_lines(spark, folder)
    assert out.count() == 6 * 400
    assert "hashpartitioning(file_id" not in out._jdf.queryExecution().toString()


@pytest.fixture()
def one_run(folder, spark, scratch_dir):
    """The same fields as lead times of a single run, all ingested."""
    target = f"{scratch_dir}/one-run"
    grid = spark.read.parquet(f"{folder}/grid_fields.parquet")
    grid.withColumn("step_minutes", (F.col("file_id") * 180).cast("int")).withColumn(
        "init_time", F.expr("timestamp_ntz'2024-01-01 00:00:00'")).write.parquet(f"{target}/grid_fields.parquet")
    path = F.format_string("gfs-global-0p25/tile-00/20240101T0000Z/20240101T0000Z-PT%04dH00M-t.nc", F.col("file_id") * 3)
    spark.read.parquet(f"{folder}/landed_files.parquet").withColumn("path", path).write.parquet(f"{target}/landed_files.parquet")
    spark.range(6).select("id", F.col("id").alias("file_id"), F.lit("ok").alias("status")).write.parquet(f"{target}/ingest_log.parquet")
    return target


def rows_per_file(spark, root):
    files = spark.read.parquet(f"{root}/cells").groupBy(F.input_file_name()).count().collect()
    return [r["count"] for r in files]


@pytest.mark.parametrize("most, files", [(400, 12), (500_000, 1)])
def test_a_large_published_run_is_sorted_in_many_tasks(one_run, spark, scratch_dir, monkeypatch, most, files):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", most)
    tables = [spark.read.parquet(f"{one_run}/{name}.parquet") for name in ("grid_fields", "landed_files", "ingest_log")]
    published.publish_finished(*tables, f"{scratch_dir}/published")
    found = rows_per_file(spark, f"{scratch_dir}/published")
    assert (len(found), sum(found)) == (files, 6 * 400) and max(found) <= max(most, 6 * 400 // files)
