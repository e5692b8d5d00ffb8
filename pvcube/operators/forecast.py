"""Scoring and validating quantile generation forecasts.

Forecast rows carry ``quantile_mw``, an array of values for the levels in
:data:`pvcube.settings.QUANTILES`.  Element-wise work uses Spark's
higher-order array functions, so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvcube.functions.times import add_minutes
from pvcube.operators.generation import known_at, latest_revision
from pvcube.settings import QUANTILES


def _levels() -> Column:
    return F.array(*[F.lit(float(q)) for q in QUANTILES])


def pinball_parts(quantiles: Column, truth: Column) -> tuple[Column, Column]:
    """Sum of pinball losses over a row's non-null elements, and how many there were.

    Elements beyond the configured levels have no level and are skipped.
    """
    losses = F.zip_with(
        _levels(), quantiles,
        lambda q, f: F.when(
            q.isNotNull() & f.isNotNull(), F.greatest(q * (truth - f), (q - 1) * (truth - f))
        ),
    )
    known = F.filter(losses, lambda x: x.isNotNull())
    return F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x), F.size(known)


def score(forecasts: DataFrame, clean: DataFrame, median_index: int = 3) -> DataFrame:
    """MAE, RMSE, R squared, bias and pinball loss per horizon.

    ``clean`` holds one reading per (gsp_id, datetime_gmt).  A pair counts when
    the truth and the median element are both non-null.
    """
    fc = forecasts.dropDuplicates(["gsp_id", "t0", "horizon_minutes", "quantile_mw"]).withColumn(
        "datetime_gmt", add_minutes("t0", "horizon_minutes")
    ).withColumn("quantile_mw", F.col("quantile_mw").cast("array<double>"))
    truth = clean.select("gsp_id", "datetime_gmt", F.col("generation_mw").alias("y"))
    pairs = fc.join(truth, ["gsp_id", "datetime_gmt"]).withColumn(
        "f", F.get(F.col("quantile_mw"), median_index)
    ).where(F.col("y").isNotNull() & F.col("f").isNotNull())
    loss_sum, loss_n = pinball_parts(F.col("quantile_mw"), F.col("y"))
    err = F.col("f") - F.col("y")
    agg = pairs.groupBy("horizon_minutes").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("_sst"),
        F.sum(loss_sum).alias("_pl"),
        F.sum(loss_n).alias("_pn"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))
    return agg.select(
        "horizon_minutes", "n", "mae", "rmse", "bias", r2.alias("r2"),
        F.try_divide(F.col("_pl"), F.col("_pn")).alias("pinball"),
    )


def skill(errors: DataFrame, keys: list[str]) -> DataFrame:
    """Mean absolute errors of ``forecast`` and ``baseline`` against ``truth`` over the same rows, and the forecast's skill."""
    known = errors.where("forecast is not null and baseline is not null and truth is not null")
    scored = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("forecast") - F.col("truth"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("baseline") - F.col("truth"))).alias("mae_baseline"))
    return scored.withColumn("skill", 1 - F.try_divide("mae_forecast", "mae_baseline"))


def with_truth_and_yesterday(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Adds ``truth``, generation at ``time`` by its latest revision, and ``baseline``, that of 24 hours earlier as known at ``t0``."""
    truth = latest_revision(readings).select("gsp_id", F.col("datetime_gmt").alias("time"), F.col("generation_mw").alias("truth"))
    asked = forecasts.select("gsp_id", "t0", add_minutes("time", -1440).alias("datetime_gmt")).distinct()
    yesterday = known_at(asked, readings).select(
        "gsp_id", "t0", add_minutes("datetime_gmt", 1440).alias("time"), F.col("generation_mw").alias("baseline"))
    return forecasts.join(truth, ["gsp_id", "time"], "left").join(yesterday, ["gsp_id", "t0", "time"], "left")


def against_yesterday(forecasts: DataFrame, readings: DataFrame, median_index: int = 3) -> DataFrame:
    """Errors of the median forecasts and of yesterday's generation per horizon.

    Equal forecast rows count once.  What was published after a forecast's
    ``t0`` never enters its baseline.
    """
    rows = forecasts.select("gsp_id", "t0", "horizon_minutes", "quantile_mw").distinct().select(
        "gsp_id", "t0", "horizon_minutes", add_minutes("t0", "horizon_minutes").alias("time"),
        F.get("quantile_mw", F.lit(median_index)).cast("double").alias("forecast"))
    return skill(with_truth_and_yesterday(rows, readings), ["horizon_minutes"])


def validate_quantiles(forecasts: DataFrame, expected_length: int = len(QUANTILES)) -> DataFrame:
    """Per (gsp_id, t0, horizon): repeated rows and lists that are incomplete, negative or out of order.

    Only keys with more than one row or some flag raised are returned.
    """
    q = F.col("quantile_mw")
    known = F.filter(q, lambda x: x.isNotNull())
    flags = forecasts.select(
        "gsp_id", "t0", "horizon_minutes", "quantile_mw",
        F.exists(q, lambda x: x.isNull()).alias("has_null"),
        (F.size(q) != expected_length).alias("wrong_length"),
        (known != F.array_sort(known)).alias("crossing"),
        F.exists(q, lambda x: F.coalesce(x < 0, F.lit(False))).alias("negative"),
    )
    per_key = flags.groupBy("gsp_id", "t0", "horizon_minutes").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("quantile_mw").alias("n_distinct"),
        F.max("has_null").alias("has_null"),
        F.max("wrong_length").alias("wrong_length"),
        F.max("crossing").alias("crossing"),
        F.max("negative").alias("negative"),
    )
    return per_key.where(
        (F.col("n_rows") > 1) | F.col("has_null") | F.col("wrong_length") | F.col("crossing") | F.col("negative")
    )
