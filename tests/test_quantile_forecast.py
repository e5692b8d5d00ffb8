"""Held-out accuracy of the quantile forecast against a climatology baseline."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd

from pvcube.operators.generation import known_at
from pvcube.plans.generation import latest_revision_readings
from pvcube.settings import QUANTILES


def _pinball(y, q):
    levels = np.array(QUANTILES)
    d = y[:, None] - q
    return np.maximum(levels * d, (levels - 1) * d).mean()


def test_values_are_those_known_at_the_time(spark):
    schema = "gsp_id long, datetime_gmt timestamp_ntz, generation_mw double, capacity_mwp double, installedcapacity_mwp double, updated_gmt string"
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    rows = [(1, at(9), 5.0, 9.0, 9.0, "2024-05-01T10:00:00+01:00"), (1, at(9), 6.0, 9.0, 9.0, "2024-05-01 11:00:00"),
            (1, at(9), 7.0, 9.0, 9.0, None), (1, at(9), None, 9.0, 9.0, "2024-05-01 11:00:00"), (2, at(9), 1.0, 9.0, 9.0, "soon")]
    asked = spark.createDataFrame([(g, at(9), at(h)) for g in (1, 2) for h in (8, 9, 10, 11)], "gsp_id long, datetime_gmt timestamp_ntz, t0 timestamp_ntz")
    found = known_at(asked, spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.gsp_id, r.t0.hour, r.generation_mw) for r in found) == [(1, 9, 5.0), (1, 10, 5.0), (1, 11, 6.0)]
    # Revisions are gathered per period, so requests are not sorted to choose among them.
    assert "SortAggregate" not in known_at(asked, spark.createDataFrame(rows, schema))._jdf.queryExecution().executedPlan().toString()
