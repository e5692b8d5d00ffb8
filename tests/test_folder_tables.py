"""Streams and jobs with written side tables, on tables that are folders of part files."""

import os

import pytest

from pvcube.plans.cube import merge_regional_run
from pvcube.sources.tables import read_table
from pvcube.streaming.archive import incremental_archive
from pvcube.streaming.pv_latest import streaming_pv_latest


@pytest.mark.parametrize("job", [incremental_archive, streaming_pv_latest])
def test_streams_read_folder_tables(spark, small_folder, scratch_dir, job):
    for name in ("landed_files", "grid_fields", "pv_readings"):
        read_table(spark, small_folder, name).repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    found = sorted(map(tuple, job(spark, scratch_dir).collect()))
    assert found and found == sorted(map(tuple, job(spark, small_folder).collect()))


def test_conflicting_runs_are_quarantined(spark, odd_folder, scratch_dir):
    merged = merge_regional_run(spark, odd_folder, scratch_dir + "/conflicts", scratch_dir + "/runs")
    runs = {r.init_time for r in merged.select("init_time").distinct().collect()}
    conflicts = {r.init_time for r in spark.read.parquet(scratch_dir + "/conflicts").collect()}
    assert runs and conflicts and not runs & conflicts
    assert spark.read.parquet(scratch_dir + "/runs").count() == merged.count()
