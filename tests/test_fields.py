"""Field selection by metadata and restructuring of source coordinate names."""

from __future__ import annotations

import datetime as dt

import pytest

from pvcube.functions.fields import matching_fields
from pvcube.operators.grid import restructure
from pvcube.plans.cube import select_fields


def test_matching_fields_conditions():
    assert set(matching_fields(step_type="accumulated")) == {("icon_eu", "ASWDIR_S"), ("icon_eu", "ASWDIFD_S"), ("icon_eu", "TOT_PREC")}
    assert ("gfs", "dswrf") in matching_fields(name_contains="SHORTWAVE")
    assert matching_fields(level_type="heightAboveGround", step_type="avg") == []
    with pytest.raises(ValueError):
        matching_fields(step_type="hourly")


def test_select_fields_filters_rows(spark, small_folder):
    rows = select_fields(spark, small_folder, level_type=None, step_type="instant", name_contains="wind").toPandas()
    assert set(rows.channel) <= {"u10", "u100", "v10", "v100", "U_10M", "V_10M"} and len(rows) > 0
    assert set(rows.step_type) == {"instant"} and set(rows.level) <= {10.0, 100.0}
    none = select_fields(spark, small_folder, level_type="surface", step_type="instant", name_contains="cloud")
    assert none.count() == 0


def test_restructure_renames_and_drops(spark):
    frame = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 6), 180, 2.0, 1.5, 1.0, 2.0, 50.0, -1.0, 3.0)],
        "forecast_reference_time timestamp_ntz, forecast_period int, height double, time_bnds double, bnds double, "
        "latitude_bnds double, latitude double, longitude double, value double",
    )
    out = restructure(frame)
    assert out.columns == ["initialization_time", "latitude", "longitude", "value", "step", "valid_time"]
    row = out.first()
    assert row.step == dt.timedelta(minutes=180)
    assert row.valid_time == dt.datetime(2024, 1, 1, 9)


def test_stack_channels_inverts_the_pivot(spark, small_folder):
    from pyspark.sql import functions as F

    from pvcube.plans.cube import override_deliveries, stack_channels
    from pvcube.settings import GFS_CHANNELS

    stacked = stack_channels(spark, small_folder)
    cells = override_deliveries(spark, small_folder).where(F.col("provider") == "gfs")
    keys = ["init_time", "step_minutes", "latitude", "longitude"]
    assert stacked.count() == cells.select(*keys).distinct().count() * len(GFS_CHANNELS)
    cols = ["init_time", "step_minutes", "channel", "latitude", "longitude", "value"]
    present = stacked.where(F.col("value").isNotNull()).select(*cols)
    want = cells.where(F.col("value").isNotNull()).select(*cols)
    assert present.exceptAll(want).count() == 0 and want.exceptAll(present).count() == 0
