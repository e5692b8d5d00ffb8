"""Publication times in mixed ISO forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pvcube.functions.times import parse_iso_utc

READ = {
    "2024-01-01T00:00:00Z": dt.datetime(2024, 1, 1),
    "2024-01-01 00:00:00": dt.datetime(2024, 1, 1),
    "2024-01-01T00:00:00.5+05:30": dt.datetime(2023, 12, 31, 18, 30, 0, 500_000),
    "2024-01-01 23:59:59.123456-05:30": dt.datetime(2024, 1, 2, 5, 29, 59, 123_456),
}
UNREADABLE = ["2024-02-30 00:00:00", "2024-01-01T00:00:00.1234567Z", "2024-01-01", "2024-01-01  00:00:00", "soon", "", None]


def test_mixed_forms(spark):
    rows = spark.createDataFrame([(t,) for t in [*READ, *UNREADABLE]], "text string").select("text", parse_iso_utc("text").alias("time"))
    assert {r.text: r.time for r in rows.collect()} == {**READ, **dict.fromkeys(UNREADABLE)}


def test_text_is_matched_once(spark):
    """Matching every part anew took most of the time of jobs on readings."""
    plan = spark.range(1).select(F.col("id").cast("string").alias("text")).select(parse_iso_utc("text").alias("time"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("rlike") == 1 and "regexp_extract" not in plan
