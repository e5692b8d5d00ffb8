"""Retraining a national generation forecast week by week and scoring weeks that it has not seen."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.functions.times import add_minutes
from pvcube.operators import cube as cb
from pvcube.operators import forecast as fc
from pvcube.operators import generation as gen
from pvcube.operators import quantile_model as qm
from pvcube.operators.grid import standard_longitude
from pvcube.operators.joins import broadcast_bounded
from pvcube.plans.generation import NATIONAL_ID
from pvcube.session import saved, scratch_folder
from pvcube.sources.tables import read_table

#: Weights before any training: mostly the last days' output for the height of the sun, and some of yesterday's.
PRIOR = [{"persistence": 0.7, "yesterday": 0.3}.get(name, 0.0) for name in qm.FEATURES]
#: How strongly weights are held to these, in units of squared shares of capacity.
HOLD = 2.0
#: Weeks of earlier forecast times that a week's model learns from.
TRAINING_WEEKS = 8


def fit_week(rows: pd.DataFrame) -> pd.DataFrame:
    """Least squares with the weights held to :data:`PRIOR`; one week has a few hundred rows."""
    x, y, prior = np.array(rows["inputs"].tolist()), rows["share"].to_numpy(), np.array(PRIOR)
    weights = prior + np.linalg.solve(x.T @ x + HOLD * np.eye(len(prior)), x.T @ (y - x @ prior))
    return pd.DataFrame({"week": [rows["week"].iloc[0]], "weights": [weights.tolist()]})


def weekly_weights(rows: DataFrame, readings: DataFrame, weeks: DataFrame) -> DataFrame:
    """``weights`` for each ``week``, from earlier forecast times and the readings published before the week began."""
    starts = weeks.select("week", F.col("week").cast("timestamp_ntz").alias("midnight"))
    earlier = (F.col("time") < F.col("midnight")) & (F.col("t0") >= add_minutes("midnight", -TRAINING_WEEKS * 7 * 1440))
    # A year has 52 weeks, and each forecast time serves those that follow it closely.
    used = rows.join(broadcast_bounded(starts, starts.count()), earlier)
    labels = gen.known_at(used.select("gsp_id", F.col("time").alias("datetime_gmt"), F.col("midnight")).distinct(), readings, "midnight")
    labelled = used.join(labels.select("gsp_id", F.col("datetime_gmt").alias("time"), "midnight", F.try_divide("generation_mw", "capacity_mwp").alias("share")),
                         ["gsp_id", "time", "midnight"]).where("share is not null and clear_sky > 0")
    return labelled.select("week", "inputs", "share").groupBy("week").applyInPandas(fit_week, "week date, weights array<double>")


def backtest_national_forecast(spark: SparkSession, folder: str, issue_hour: int = 6, output_path: str | None = None) -> DataFrame:
    """Errors of a national forecast in weeks that its model has not seen, against yesterday's generation.

    Forecasts are issued daily at ``issue_hour`` from the fourth day on, 0 to 480
    minutes ahead.  Each week has a model of its own, fitted on weather and
    generation that were known when the week began; a forecast uses what was
    known when it was issued.  Every forecast is saved at ``output_path``
    (default: a new folder on shared storage).
    """
    readings = read_table(spark, folder, "pv_readings").where(F.col("gsp_id") == NATIONAL_ID)
    cube = read_table(spark, folder, "uk_cube")
    first, last = readings.agg(F.min("datetime_gmt"), F.max("datetime_gmt")).first()
    if first is None:
        raise ValueError("no national readings")
    weather = cb.cube_cells(cube).groupBy(*cb.STEP).agg(*[F.avg(c).alias(c) for c in qm.WEATHER])
    weather = saved(weather.withColumn("gsp_id", F.lit(NATIONAL_ID).cast("long")), "national-weather")
    # The sun is that of the middle of the grid.
    east = standard_longitude("longitude")
    middle = cube.agg(((F.min("latitude") + F.max("latitude")) / 2).alias("latitude"), ((F.min(east) + F.max(east)) / 2).alias("longitude"))
    place = middle.withColumn("gsp_id", F.lit(NATIONAL_ID).cast("long"))
    t0s = qm.daily_t0s(readings, place, first, last, issue_hour)
    known = qm.with_weather(qm.targets(t0s), cube.select("init_time").distinct(), weather)
    rows = saved(qm.features(qm.with_recent_generation(known, readings)).withColumn("inputs", vector_to_array("features")).drop("features"), "backtest-features")

    start = F.lit(first.date() + dt.timedelta(days=3))
    week = F.date_add(start, (F.floor(F.date_diff(F.to_date("t0"), start) / 7) * 7).cast("int"))
    unseen = rows.where(F.to_date("t0") >= start).withColumn("week", week)
    weights = saved(weekly_weights(rows, readings, unseen.select("week").distinct()), "weekly-weights")
    share = F.aggregate(F.zip_with("inputs", F.coalesce("weights", F.array(*map(F.lit, PRIOR))), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    forecasts = unseen.join(broadcast_bounded(weights, weights.count()), "week", "left").select(
        F.col("week").alias("week_start"), "gsp_id", "t0", "time", "horizon_minutes", (F.greatest(share, F.lit(0.0)) * F.col("capacity_mwp")).alias("forecast"))
    path = output_path or scratch_folder(spark, "backtest")
    fc.with_truth_and_yesterday(forecasts, readings).write.parquet(path)
    return fc.skill(spark.read.parquet(path), ["week_start"]).drop("skill")
