"""Mixing sources to target weights with the cube method of balanced sampling.

A source that should give ``r`` times its own words takes every document
``floor(r)`` times and each once more with probability ``r - floor(r)``.  The
cube method draws these extra copies: it moves the vector of probabilities
along directions that change neither the words nor the number of documents
taken, until nearly every probability is 0 or 1.  This flight runs in blocks
of documents; the two or so left open in each block meet in the next round's
blocks.  A flight changes a large document's chance least, so the open ones tend
to be large.  The last block of a source therefore also gets some documents
that have not flown yet, and its landing rounds the open ones and then changes
the choice of a few others, large before small, until the total is as near as
these documents allow.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvcube.llm.tables import doc_id_of, doc_key, map_groups, map_rows, saved, small_side, text_bytes

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_ROWS = 5_000
#: Documents of a source with several blocks that wait for its landing, about.
LANDING_ROWS = 200
NEAR = 1e-9


def fly(sizes: list[float], chances: list[float], draws: np.random.Generator) -> list[float]:
    """Move ``chances`` towards 0 and 1, keeping their sum and their sum weighted by ``sizes``; at most two stay open."""
    chances, active = list(chances), []
    for new in range(len(chances)):
        if NEAR < chances[new] < 1 - NEAR:
            active.append(new)
        while len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            move = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
            steps = [(((1 - chances[i]) if m > 0 else -chances[i]) / m, (chances[i] if m > 0 else chances[i] - 1) / m)
                     for i, m in zip(active, move) if m]
            up, down = min(s[0] for s in steps), min(s[1] for s in steps)
            step = up if draws.random() * (up + down) < down else -down
            for i, m in zip(active, move):
                chances[i] = min(1.0, max(0.0, chances[i] + step * m))
            active = [i for i in active if NEAR < chances[i] < 1 - NEAR]
    return [float(round(p)) if min(p, 1 - p) <= NEAR else p for p in chances]


def land(sizes: list[float], chances: list[float]) -> list[float]:
    """Round open chances, then change choices, in the given order, that bring the size taken nearer to the expected one."""
    taken = [float(p >= 0.5) for p in chances]
    gap = sum(size * (p - t) for size, p, t in zip(sizes, chances, taken))
    for i, size in enumerate(sizes):
        change = size * (1 - 2 * taken[i])
        if abs(gap - change) < abs(gap):
            gap -= change
            taken[i] = 1 - taken[i]
    return taken


def _flight(last: bool, seed: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("turn", "ascending"), ("row", "ascending")])
        sizes = [float(x) for x in block["size"].to_pylist()]
        draws = np.random.default_rng([seed, block["turn"][0].as_py() & 0xFFFFFFFF])
        chances = fly(sizes, block["chance"].to_pylist(), draws)
        if last:
            chances = land(sizes, chances)
        return block.select(["row", "source", "turn", "size"]).append_column("chance", pa.array(chances, pa.float64()))

    return run


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)``: the total size shared by weight, up to ``max_repeats`` times a source's own.

    Sources take the weights in turn by code point, null last.  What a full
    source cannot take is shared by weight among the others: all of them then
    get ``level`` times their weight, and the level follows from running sums
    over the sources in the order in which they fill up.
    """
    every = Window.partitionBy()
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    full = totals.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * float(max_repeats))
    full = full.withColumn("fills_at", F.col("most") / F.col("weight"))
    before = every.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    full = full.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(every)
    return full.select("source", "source_size", "n_docs", F.least(F.col("most"), level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_rows: int = BLOCK_ROWS, seed: int = 7) -> DataFrame:
    """How often to take each document so that the sources' words come to their targets.

    One row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words; null
    texts have none), ``source_size``, ``target`` of the source, ``copies`` (0
    to ``max_repeats``) and ``taken`` (copies times size).  The same rows give
    the same mix in every run.  Null is a source of its own, and an empty table
    gives no rows.
    """
    counted = map_rows(docs.select(doc_key(), F.col("source").cast("string"), F.col("text").cast("string")), "doc_id long, source string, size long, mark long", lambda b: {
        "doc_id": b.column(0), "source": b.column(1), "size": [len(t.split()) for t in text_bytes(b.column(2))],
        "mark": [zlib.crc32(t) for t in text_bytes(b.column(2))]})
    # Rows that repeat an id are told apart by a number of their own, which the saved table fixes.
    sizes = saved(counted.withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    sources = saved(source_targets(sizes, weights, max_repeats), "source-targets")
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    known = small_side(sources.withColumn("ratio", ratio).withColumnRenamed("source", "name"))
    planned = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    open_rows = planned.select("row", "source", F.xxhash64(F.lit(seed), "doc_id", "size", "mark").alias("turn"), "size",
                               (F.col("ratio") - F.floor("ratio")).alias("chance"), "n_docs")
    open_rows, done = open_rows.where(f"chance > {NEAR} and chance < 1 - {NEAR}"), []
    largest = sources.agg(F.max("n_docs")).first()[0] or 0
    waits = (F.col("n_docs") > block_rows) & (F.pmod("turn", "n_docs") < LANDING_ROWS)
    waiting, open_rows = open_rows.where(waits).drop("n_docs"), open_rows.where(~waits).drop("n_docs")
    while True:
        blocks = -(-largest // block_rows)
        if blocks <= 1:
            open_rows = open_rows.unionByName(waiting)
        spread = open_rows.withColumn("block", F.pmod(F.hash("turn"), F.lit(max(1, blocks))))
        flown = saved(map_groups(spread, ["source", "block"], _flight(blocks <= 1, seed),
                                 "row long, source string, turn long, size long, chance double"), "mix-flight")
        done.append(flown.where("chance = 1").select(F.col("row").alias("picked")))
        if blocks <= 1:
            break
        open_rows, largest = flown.where("chance > 0 and chance < 1"), 2 * blocks
    picked = done[0]
    for more in done[1:]:
        picked = picked.unionByName(more)
    out = planned.join(picked, F.col("row") == F.col("picked"), "left")
    copies = (F.floor(F.col("ratio") + NEAR) + F.col("picked").isNotNull().cast("long")).cast("long")
    return out.select(doc_id_of(), "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
