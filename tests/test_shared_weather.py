"""Weather that supply points share is prepared once and only where it is used."""

from __future__ import annotations
from pvcube.plans.comparison import compare_providers


def test_providers_are_compared_per_grid_point(spark, small_folder):
    plan = compare_providers(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "gsp_id" not in plan
