from pvcube.llm.line_dedup import LineRuns, drop_repeated_lines
from rows import SCHEMA, documents, made_up_texts

WHITE = " \t\n\v\f\r"


def plain(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    first, out = {}, {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.strip(WHITE).translate(lower) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 10 or first.setdefault(key, i) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_stay_in_their_first_document_only(spark):
    texts = made_up_texts(80)
    rows = drop_repeated_lines(documents(spark, texts), batches=5, runs_per_level=2).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows} == plain(texts)
    assert sum(r.n_dropped for r in rows) > 20


def test_runs_are_merged_level_by_level(spark):
    runs = LineRuns(spark, runs_per_level=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(i, b"same"), (i, b"own%d" % i)], "doc_id long, key binary"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    seen = {bytes(r.key): r.first_id for r in runs.close().collect()}
    assert seen == {b"same": 0} | {b"own%d" % i: i for i in range(5)}


def test_empty_table_and_rows_without_id(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    line = "a line of text"
    docs = spark.createDataFrame([(None, line), (7, line), (None, line), (7, line)], "doc_id long, text string")
    assert sorted(r.n_dropped for r in drop_repeated_lines(docs).collect()) == [0, 0, 1, 1]
