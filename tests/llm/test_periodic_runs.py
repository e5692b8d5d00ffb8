import random

from pvcube.llm import periodic_runs as runs
from rows import documents, made_up_texts


def plain_runs(words, least):
    """Runs by comparing all words a period apart, for each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    found = sorted((start, end - start, period) for (start, end), period in found.items())
    drop = {i for start, length, period in found for i in range(start + period, start + length)}
    return found, b" ".join(w for i, w in enumerate(words) if i not in drop)


def periodic_texts(draw):
    """Made-up texts over few words, half of them periodic from some word on, some twice."""
    texts = []
    for _ in range(draw.randrange(9)):
        size = draw.choice((0, 1, 5, 40, 200))
        words = [b"w%d" % draw.randrange(draw.choice((1, 2, 3, 30))) for _ in range(size)]
        if size > 3 and draw.random() < 0.5:
            start = draw.randrange(size)
            period = 1 + draw.randrange(max(1, (size - start) // 2))
            for i in range(start, size):
                words[i] = words[start + (i - start) % period]
        texts += [b" ".join(words)] * draw.choice((1, 1, 1, 2))
    return texts


def test_matches_plain_comparison(monkeypatch):
    draw = random.Random(3)
    for trial in range(150):
        monkeypatch.setattr(runs, "PAIRS", draw.choice((10, 1 << 20)))
        texts, least = periodic_texts(draw), draw.choice((2, 12))
        found, kept = runs.runs_of_texts(texts, least)
        assert list(zip(found, kept)) == [plain_runs(t.split(), least) for t in texts]


def test_every_document_has_a_row(spark):
    texts = [*made_up_texts(40), "so und so " * 30_000, "a\x0bb a b\x1fa b " * 5]
    found = {r.doc_id: r for r in runs.periodic_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert [tuple(r) for r in found[40].runs] == [(0, 90_000, 3)] and found[40].collapsed == "so und so"
    for i, text in enumerate(texts[:40]):
        own, kept = plain_runs((text or "").encode().split(), 12)
        assert ([tuple(r) for r in found[i].runs], found[i].collapsed) == (own, kept.decode())
    assert runs.periodic_runs(documents(spark, [])).collect() == []
