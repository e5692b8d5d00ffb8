import random

import numpy as np

from pvcube.llm.toxicity import (ToxicityModel, ToxicityScorer, calibrate, draw_sample, fit, in_sample, judge_toxicity,
                                     language_thresholds, score_texts)


def made_up_rows(count, seed):
    """Made-up texts of harmless syllables; toxic ones hold one form of a made-up insult of their language."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(draw.choice(("ba", "lo", "mi", "tu", "re", "é")) for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(3, 60))]
        lang, toxic = draw.choice("xy"), int(draw.random() < 0.4)
        if toxic:
            words.insert(draw.randint(0, len(words)), {"x": "zwok", "y": "Grüf"}[lang] + draw.choice(("", "a", "en!", "ish")))
        rows.append((i, " ".join(words), lang, toxic))
    return rows


DOCS, LABELS = "doc_id long, text string, lang string, toxic int", "doc_id long, toxic int"


def test_unseen_texts_are_told_apart(spark):
    known, fresh = made_up_rows(900, 1), [(i + 2000, *rest) for i, *rest in made_up_rows(300, 2)]
    odd = [(1000, None, None, None), (1001, "", "x", None), (None, "zwok " * 5000, "x", 1), (2005, fresh[5][1], "y", None)]
    labels = spark.createDataFrame([(i, toxic) for i, _, _, toxic in known] + [(7, None), (8, 2), (None, 1), (99_999, 1)], LABELS)
    found = judge_toxicity(spark.createDataFrame(known + fresh + odd, DOCS), labels).collect()
    assert len(found) == len(known) + len(fresh) + len(odd)
    by_id = {r.doc_id: r for r in found}
    assert sum((by_id[i].score >= 0.5) == bool(toxic) for i, _, _, toxic in fresh) >= 285
    assert by_id[1000].score == by_id[1001].score < 0.5 < by_id[None].score and by_id[None].toxic
    assert judge_toxicity(spark.createDataFrame([], DOCS), labels).collect() == []


def test_blocks_do_not_change_a_score(monkeypatch):
    text = " ".join(row[1] for row in made_up_rows(40, 3)).encode()
    model = ToxicityModel()
    whole = ToxicityScorer(model).score(text)
    monkeypatch.setattr("pvcube.llm.toxicity.BLOCK", 50)
    assert np.isclose(ToxicityScorer(model).score(text), whole)


def test_thresholds_need_enough_toxic_texts():
    scores = [0.1, 0.2, 0.3, 0.4, 0.9]
    assert language_thresholds(["a"] * 5, scores, [0, 0, 1, 1, 1], least=3) == {"a": 0.25}
    assert language_thresholds(["a"] * 5, scores, [0, 0, 1, 1, 1], least=4) == {}


def test_equal_scores_stay_on_one_side():
    assert language_thresholds(["a"] * 4, [0.8, 0.5, 0.5, 0.1], [1, 1, 0, 0], [30, 10, 90, 50]) == {"a": 0.65}


def test_texts_outside_the_fitting_sample_set_the_thresholds(spark):
    rows = spark.createDataFrame(made_up_rows(900, 4), DOCS)
    labels = rows.select("doc_id", "toxic")
    counts, chances = draw_sample(labels, rows_per_class=60)
    scored = score_texts(rows, fit(rows, labels, chances))
    assert set(calibrate(scored, labels, counts, chances)) == {"x", "y"}


def test_copies_of_a_text_keep_the_sample_size(spark):
    copies = spark.range(5000).selectExpr("id as doc_id", "'one text' as text", "0 as toxic")
    assert 400 < copies.where(in_sample({0: 0.1})).count() < 600


def test_long_texts_are_learned_from_whole(spark):
    """Made-up insults that stand only at the very end of long texts."""
    rows = [(i, f"{text} {'balo ' * 12_000}" + ("zwokish" if toxic else "tu"), "x", toxic) for i, text, _, toxic in made_up_rows(60, 5)]
    rows = [(i, text.replace("Grüf", "ba").replace("zwok", "ba", text.count("zwok") - toxic), lang, toxic) for i, text, lang, toxic in rows]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.score for r in judge_toxicity(docs, docs.select("doc_id", "toxic")).collect()}
    assert sum((found[i] >= 0.5) == bool(toxic) for i, _, _, toxic in rows) >= 55
