"""In-order numbering and bounded broadcasts checked against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pvcube.operators.joins import MAX_BROADCAST_ROWS, broadcast_bounded, number_rows


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["train", "val", "test"]), rng.randrange(10_000), i) for i in range(3000)]
    rows += [("lonely", 5, 99_999)]
    frame = spark.createDataFrame(rows, "split string, t int, id int").repartition(13)
    got = {(r.split, r.t, r.id): r.n for r in number_rows(frame, ["t", "id"], by=["split"], name="n").collect()}
    want = {}
    for split in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == split), key=lambda r: (r[1], r[2]))):
            want[r] = i
    assert got == want


def test_number_rows_without_groups(spark):
    frame = spark.range(0, 500, 1, 7).select((F.col("id") * 7 % 500).alias("t"))
    out = sorted((r.t, r.row_no) for r in number_rows(frame, ["t"]).collect())
    assert out == [(t, t) for t in range(500)]


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    hinted = spark.range(100).join(broadcast_bounded(small, 10), "id")
    unhinted = spark.range(100).join(broadcast_bounded(small, MAX_BROADCAST_ROWS + 1), "id")
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in unhinted._jdf.queryExecution().analyzed().toString().lower()
