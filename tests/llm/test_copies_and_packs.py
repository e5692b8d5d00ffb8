import hashlib
import random

import pytest

from pvcube.llm.exact_dedup import exact_duplicates
from pvcube.llm.packing import pack_documents
from pvcube.llm.simhash import near_duplicates, near_links
from rows import SCHEMA, documents, made_up_texts


def test_equal_texts_are_grouped(spark):
    texts = made_up_texts(60)
    keys = [(t or "").encode().lower() for t in texts]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(documents(spark, texts)).collect()}
    last = {k: i for i, k in enumerate(keys)}
    assert found == {i: (last[k], keys.count(k), last[k] == i, hashlib.sha256(k).hexdigest()) for i, k in enumerate(keys)}


def test_near_fingerprints_are_linked(spark):
    rows = sorted(near_duplicates(documents(spark, made_up_texts(60))).collect())
    prints, roots = [int(r.fingerprint, 16) for r in rows], list(range(len(rows)))
    for _ in rows:
        roots = [min(roots[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [r.component_id for r in rows] == roots


@pytest.mark.parametrize("crowd", [0, 3, 64])
def test_links_are_whole_however_crowded_a_half_is(spark, crowd):
    draw = random.Random(5)
    flip = lambda p, n: p ^ sum(1 << b for b in draw.sample(range(64), n))
    prints = {0, 2**64 - 1, 2**63}
    for _ in range(12):
        # Families that share a half, and neighbours at one to three bits.
        first = draw.getrandbits(64)
        prints |= {first} | {first >> 32 << 32 | draw.getrandbits(32) for _ in range(6)} | {flip(first, n) for n in (1, 2, 2, 3, 3)}
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    near = {p: {q for q in signed if ((p ^ q) % 2**64).bit_count() <= 2} for p in signed}
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), crowd).collect()
    assert all(r.high > r.low and r.low in near[r.high] for r in links)
    roots, linked = ({p: p for p in signed} for _ in range(2))
    for _ in signed:
        roots = {p: min(roots[q] for q in near[p]) for p in signed}
        for r in links:
            linked[r.high] = linked[r.low] = min(linked[r.high], linked[r.low])
    assert linked == roots


def test_packs_have_no_gaps(spark):
    rows = pack_documents(documents(spark, made_up_texts(60)), room=128, with_ids=False).collect()
    ends, starts = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == starts.get(r.doc_id, 0)
        starts[r.doc_id] = r.start + r.length
    assert max(ends.values()) <= 128 and starts == {r.doc_id: r.doc_tokens for r in rows} and len(starts) == 60


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [job(none).count() for job in (exact_duplicates, near_duplicates)] == [0, 0]
