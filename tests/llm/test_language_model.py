import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvcube.llm.language_model import OVERLAP, SIZE, WINDOW, AttentionModel, AttentionScorer, score_texts, training_windows
from pvcube.llm.packing import default_vocabulary
from rows import SCHEMA, documents, made_up_texts


def plain_score(model, ids):
    """One id after the other, each with the context its window gives it."""
    w, total = model.weights, 0.0
    before = [1, *ids[:-1]]
    for i, goal in enumerate(ids):
        step = WINDOW - OVERLAP
        start = 0 if i < WINDOW else (i - OVERLAP) // step * step
        x = w["words"][before[start : i + 1]]
        a = (x[-1] @ w["query"]) @ (x @ w["key"]).T / SIZE**0.5 + w["distance"][np.arange(len(x))[::-1]]
        a = np.exp(a) / np.exp(a).sum()
        h, group = np.tanh(a @ (x @ w["value"]) + x[-1] @ w["own"]), model.group[goal]
        for z, right in ((h @ w["out"] + w["bias"], group), (h @ w["inner"][group] + w["inner_bias"][group], model.part[goal])):
            total += z[right] - np.log(np.exp(z).sum())
        total += model.within[goal]
    return total / math.log(10)


def test_windows_score_each_id_once():
    draws = np.random.default_rng(0)
    model = AttentionModel(draws.integers(0, 50, 300).astype(float))
    for name in ("distance", "inner"):
        model.weights[name] = draws.normal(0, 1, model.weights[name].shape).astype("f4")
    texts = [draws.integers(0, 300, n) for n in (1, 0, WINDOW - 1, WINDOW, WINDOW + 1, 333)]
    assert AttentionScorer(model).score(texts) == pytest.approx([plain_score(model, t.tolist()) if len(t) else 0 for t in texts], rel=1e-4)


def test_each_id_is_scored_after_half_a_window_or_more():
    draws = np.random.default_rng(1)
    scorer, ids = AttentionScorer(AttentionModel(np.ones(300))), draws.integers(2, 300, 120)
    last = lambda text: np.subtract(*scorer.score([text, text[:-1]]))
    for n in range(WINDOW // 2 + 1, len(ids) + 1):
        other = ids[:n].copy()
        other[n - 1 - WINDOW // 2] = 1
        assert abs(last(other) - last(ids[:n])) > 1e-5


def test_probabilities_add_up_and_training_finds_a_pattern():
    model = AttentionModel(np.ones(300))
    scorer = AttentionScorer(model)
    assert sum(10 ** scorer.score([np.array([i])])[0] for i in range(300)) == pytest.approx(1, abs=1e-3)
    cycle = np.arange(5000) % 300
    windows = np.array([cycle[i : i + WINDOW + 1] for i in range(0, 4900, 3)])
    losses = model.fit(windows, passes=6)
    assert losses[-1] < losses[0] / 2


def test_training_windows_predict_each_id_once():
    texts = [np.arange(n) + 2 for n in (1, 0, WINDOW - 1, WINDOW, WINDOW + 1, 333)]
    windows = training_windows(texts)
    assert windows[:, 1:][windows[:, 1:] >= 0].tolist() == np.concatenate(texts).tolist()
    before = np.concatenate([[1, *t[:-1]] for t in texts if len(t)])
    assert windows[:, :-1][windows[:, 1:] >= 0].tolist() == before.tolist()


def test_short_texts_are_learned_from(spark):
    # Made-up texts in which each word names the next.
    cycle = ["red", "house", "seven", "river", "stone", "music"]
    texts = [" ".join(cycle[(i + k) % 6] for k in range(8)) for i in range(3000)]
    rows = documents(spark, texts)
    untaught, taught = (score_texts(rows, F.lit(True), default_vocabulary(), passes=n).agg(F.sum("score")).first()[0] for n in (0, 2))
    assert taught > untaught / 2


@pytest.mark.parametrize("frequent_words", [5, 100_000])
def test_word_counts_match_a_plain_count(spark, frequent_words):
    texts = made_up_texts(50)
    found = score_texts(documents(spark, texts), F.expr("doc_id % 4 > 0"), default_vocabulary(), frequent_words=frequent_words).collect()
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in words.items() if i % 4 for w in own)
    total = sum(counts.values())
    assert len(found) == len(texts)
    for r in found:
        own = words[r.doc_id]
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(want) and r.score < 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert score_texts(none, F.lit(True), default_vocabulary()).collect() == []
    row = score_texts(spark.createDataFrame([(None, None)], "doc_id long, text string"), F.lit(False), default_vocabulary()).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (None, 1, 0, 0) and row.base_score == pytest.approx(0)
