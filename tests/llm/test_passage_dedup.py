import numpy as np
import pytest

from pvcube.llm.passage_dedup import anchors, drop_repeated_passages, repeats
from rows import SCHEMA, documents, made_up_texts


def plain(texts, length):
    texts, seen = [(t or "").encode() for t in texts], {}
    for i, text in enumerate(texts):
        for s in range(len(text) - length + 1):
            seen.setdefault(text[s : s + length], []).append((i, s))
    gone = [np.zeros(len(t) + 1, bool) for t in texts]
    for places in seen.values():
        for i, s in places if len(places) > 1 else ():
            gone[i][s : s + length] = True
    return {i: (len(t), int(g.sum()), int((np.diff(g.astype(int), prepend=0) == 1).sum()), bytes(b for b, x in zip(t, g) if not x))
            for i, (t, g) in enumerate(zip(texts, gone))}


@pytest.mark.parametrize("most_contexts", [1, 1000])
@pytest.mark.parametrize("length,size", [(200, 100), (30, 12)])
def test_same_bytes_go_as_by_comparing_every_string(spark, length, size, most_contexts):
    texts = made_up_texts(60, seed=length)
    found = drop_repeated_passages(documents(spark, texts), length, size, most_contexts).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == plain(texts, length)
    assert len(found) == len(texts) and sum(r.n_removed for r in found) > 1000


def test_every_passage_holds_an_anchor(monkeypatch):
    text = np.frombuffer(" ".join(filter(None, made_up_texts(40))).encode(), np.uint8)
    places, hashes = anchors(text)
    assert all(np.searchsorted(places, s) < np.searchsorted(places, s + 100, "right") for s in range(len(text) - 199))
    monkeypatch.setattr("pvcube.llm.passage_dedup.BLOCK", 700)
    again = anchors(text)
    assert np.array_equal(places, again[0]) and np.array_equal(hashes, again[1])


def test_maximal_repeats_have_all_their_occurrences():
    contexts = [(b"xxABCDEFyy", 4), (b"zzABCDEFww", 4), (b"uvvBCDEFGq", 4)]
    found = {(depth, tuple(sorted(places))) for depth, places in repeats(contexts, 4, 2)}
    assert found == {(6, ((0, 2), (1, 2))), (5, ((0, 3), (1, 3), (2, 3)))}


def test_empty_table_and_rows_without_id(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "".join(map(str, range(150)))
    docs = spark.createDataFrame([(None, text), (None, text + "a"), (5, None), (5, text[:250]), (6, text[:150])], "doc_id long, text string")
    found = sorted((r.n_bytes, r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert found == [(0, 0), (150, 0), (250, 250), (len(text), len(text)), (len(text) + 1, len(text))]
