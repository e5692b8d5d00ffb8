import random
from statistics import median

import numpy as np

from pvcube.llm import mixing
from pvcube.llm.mixing import fly, land, mix_sources
from rows import SCHEMA, documents, made_up_texts


def plain_targets(totals, weights=(5, 2, 1), most=3):
    """Share all words by weight; whoever would exceed its limit gets that, and the others share the rest."""
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, rest, left = {}, float(sum(totals.values())), set(names)
    while left:
        level = rest / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] > most * totals[s]}
        if not full:
            return targets | {s: level * weight[s] for s in left}
        targets |= {s: float(most * totals[s]) for s in full}
        rest -= sum(most * totals[s] for s in full)
        left -= full
    return targets


def check(spark, rows, **settings):
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), **settings).collect()
    assert len(found) == len(rows)
    own = {}
    for r in found:
        own.setdefault(r.source, []).append(r)
    targets = plain_targets({s: sum(r["size"] for r in rs) for s, rs in own.items()})
    for source, rs in own.items():
        target = targets[source]
        assert all(abs(r.target - target) < 1e-6 * max(1, target) and r.source_size == sum(x["size"] for x in rs) for r in rs)
        assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 3 for r in rs)
        assert abs(sum(r.taken for r in rs) - target) <= max(1, median(r["size"] for r in rs)) / 2, source
    return sorted((r.doc_id is None, r.doc_id or 0, r["size"], r.taken) for r in found)


def made_up_rows(count, seed):
    """Texts of very uneven length, some without id or source, some repeated."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = draw.choice((1, 3, 10, 30, 30, 30, 100, 4000 if i % 97 == 0 else 20))
        rows.append((None if i % 50 == 0 else i, "wort " * words, None, draw.choice(("a", "a", "a", "b", "c", None)), 0, "k", i))
    return rows + rows[:20]


def test_sources_come_to_their_targets(spark):
    rows = made_up_rows(900, 1)
    assert check(spark, rows) == check(spark, rows[::-1])


def test_several_blocks_and_rounds(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LANDING_ROWS", 30)
    check(spark, made_up_rows(1500, 2), block_rows=60)


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    blank = mix_sources(documents(spark, [None, "", " \n"])).collect()
    assert [(r["size"], r.taken) for r in blank] == [(0, 0)] * 3
    assert len(mix_sources(documents(spark, made_up_texts(40))).collect()) == 40


def test_flight_keeps_both_totals():
    draws = np.random.default_rng(3)
    sizes, chances = sorted(draws.integers(1, 500, 400).astype(float), reverse=True), draws.random(400).tolist()
    flown = fly(sizes, chances, draws)
    assert sum(0 < p < 1 for p in flown) <= 2 and abs(sum(flown) - sum(chances)) < 1e-6
    assert abs(np.dot(sizes, flown) - np.dot(sizes, chances)) < 1e-4
    landed = land(sizes, flown)
    assert set(landed) <= {0.0, 1.0} and abs(np.dot(sizes, landed) - np.dot(sizes, chances)) <= median(sizes) / 2
