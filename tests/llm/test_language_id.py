import random

from pyspark.sql import functions as F

from pvcube.llm.language_id import BLOCK, identify_languages, learn_languages, verdict
from rows import SCHEMA

#: Made-up languages: each has syllables of its own and some that both share.
SYLLABLES = {"x": ["ba", "lor", "mik", "tun", "é"], "y": ["ska", "rel", "owi", "tun", "ü"]}


def made_up_rows(count, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        lang = draw.choice("xxy")
        words = ["".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(2, 4))) for _ in range(draw.randint(12, 90))]
        rows.append((i, " ".join(words), lang))
    return rows


def test_unseen_texts_are_told_apart(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(None, None, "x"), (-1, "ba", None), (-2, "12 !", "z")]
    dictionaries = learn_languages(spark.createDataFrame(made_up_rows(300, 1) + odd, schema), dictionary_bytes=20_000)
    assert list(dictionaries) == ["x", "y"]
    fresh = made_up_rows(200, 2)
    rows = [(i, t, None, None, None, "k", 1) for i, t, _ in fresh]
    rows += [(i, t, "x", None, 0, None, None) for i, t in ((500, None), (501, ""), (502, " 12, 3!\n"), (503, fresh[0][1] * 2000), (None, fresh[1][1]))]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA), dictionaries).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].lang_pred == lang for i, _, lang in fresh) >= 198
    assert all(tuple(found[i])[1:] == ("und", 0.0, False) for i in (500, 501, 502))
    assert found[503].lang_pred == fresh[0][2] and found[None].lang_pred == fresh[1][2]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_without_rows_or_languages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert learn_languages(empty) == {}
    assert identify_languages(empty, {"x": b"ba"}).collect() == []
    one = spark.createDataFrame([(1, "ba", None, None, None, None, None)], SCHEMA)
    assert identify_languages(one, {}).first().lang_pred == "und"


def test_narrow_margins_are_rejected():
    assert verdict({"x": 100, "y": 101}, 0.02)[::2] == ("x", False)
    assert verdict({"x": 102, "y": 100}, 0.02)[::2] == ("y", True)
    best, score, accepted = verdict({"x": 15, "y": 15}, 0.02)
    assert (best, score, accepted) == ("x", 0.5, False)


def test_held_out_documents(spark, data_root_folder):
    docs = spark.read.parquet(f"{data_root_folder}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    found = identify_languages(docs.where(held_out), learn_languages(docs.where(~held_out)))
    right, accepted, accepted_right, n = found.join(docs.select("doc_id", "lang"), "doc_id").agg(
        F.count_if(F.expr("lang_pred = lang")), F.count_if("accepted"), F.count_if(F.expr("accepted and lang_pred = lang")), F.count("*")).first()
    assert right >= 0.98 * n and accepted >= 0.9 * n and accepted_right >= 0.995 * accepted


def test_blocks_cover_whole_texts(spark):
    """A language that only shows beyond the first block still decides."""
    dictionaries = learn_languages(spark.createDataFrame(made_up_rows(300, 1), "doc_id long, text string, lang string"), dictionary_bytes=20_000)
    y = " ".join(t for _, t, lang in made_up_rows(200, 3) if lang == "y")
    text = "qqqq " * BLOCK + y
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert identify_languages(frame, dictionaries).first().lang_pred == "y"
