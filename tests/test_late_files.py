"""Late and finished forecast files: refreshed datasets and the published archive."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pvcube.plans.published import load_published, load_range, publish_finished

GRID = "file_id long, provider string, init_time timestamp_ntz, step_minutes int, latitude double, longitude double, channel string, value float"
LANDED = "file_id long, path string, landed_at timestamp_ntz"
LOG = "file_id long, status string"


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


def made_up(spark, files):
    """Made-up files (id, path, run, landing time), each with two cells, one of them NaN and one row repeated."""
    grid = [(i, "gfs", run, 0, 50.0, lon, "t", value) for i, _, run, _ in files for lon, value in ((1.0, float(i)), (2.0, float("nan")), (2.0, float("nan")))]
    return spark.createDataFrame(grid, GRID), spark.createDataFrame([(i, path, at) for i, path, _, at in files], LANDED)


FILES = [(1, "/tile-01/a", day(1), day(2)), (2, "/tile-01/b", day(1, 6), day(2)), (3, "/tile-01/c", day(2), day(3)), (4, "/tile-01/d", dt.datetime(2024, 2, 1), day(3))]


def folders(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(os.path.join(root, "data")) for f in names if f.endswith(".parquet")}


@pytest.fixture()
def published(spark, scratch_dir):
    root = os.path.join(scratch_dir, "archive")
    grid, landed = made_up(spark, FILES + [(5, "/tile-01/f", day(3), day(4))])
    log = spark.createDataFrame([(1, "failed"), (1, "ok"), (2, "ok"), (3, "ok"), (5, "failed")], LOG)
    publish_finished(grid, landed, log, root)
    return root


def test_days_add_up_to_the_range(spark, published):
    whole, missing = load_range(spark, published, "gfs", dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert {r.file for r in whole.select(F.col("value").cast("int").alias("file")).where("file is not null").collect()} == {1, 2, 3}
    assert whole.where("value is null").count() == 3
    days = [load_range(spark, published, "gfs", dt.date(2024, 1, n), dt.date(2024, 1, n))[0] for n in (1, 2)]
    assert sorted(map(tuple, whole.collect()), key=str) == sorted((tuple(r) for d in days for r in d.collect()), key=str)
    gaps = sorted(r.init_time for r in missing.collect())
    assert len(gaps) == 12 - 3 and gaps[0] == day(1, 12) and gaps[-1] == day(3, 18)


def test_other_days_are_not_read(spark, published):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    one, _ = load_range(spark, published, "gfs", dt.date(2024, 1, 2), dt.date(2024, 1, 2))
    plan = one._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "make_date" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_an_empty_range_fails(spark, published, small_folder):
    with pytest.raises(ValueError, match="no published run"):
        load_range(spark, published, "gfs", dt.date(2024, 1, 3), dt.date(2024, 1, 9))
    with pytest.raises(ValueError, match="no published run"):
        load_published(spark, small_folder, archive_root=published, provider="icon_eu")
