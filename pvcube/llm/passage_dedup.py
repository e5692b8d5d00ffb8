"""Removing passages that occur elsewhere, found with suffix arrays of shared contexts.

A passage of ``length`` bytes always holds an anchor: the position whose hash
of the next ``ANCHOR`` bytes is the smallest among neighbouring positions.
Equal passages have the same anchors, so only text around equal anchors needs
comparing.

1. Each document emits the hashes of its anchors and of their contexts, which
   are the bytes that a passage around the anchor can reach.  A context found
   twice is repeated as a whole, however many copies there are.
2. Different contexts of one anchor are compared as bytes.  Their suffixes are
   sorted, and a stack scan over the common prefix lengths gives the tree of
   common-prefix intervals.  An interval that no longer interval covers to the
   left is a maximal repeat, with all of its occurrences.
3. An anchor with very many contexts is not compared in one task: the hashes of
   its contexts' passages are counted over the cluster instead.
4. Each document loses the union of its repeated spans.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvcube.llm.tables import doc_id_of, doc_key, map_groups, map_partitions, map_rows, saved, text_bytes

LENGTH, ANCHOR = 200, 100
#: Bytes hashed at once, different contexts of one anchor that one task compares, and contexts of a bucket of anchors.
BLOCK, MOST_CONTEXTS, BUCKET_CONTEXTS = 1 << 18, 5_000, 2_000
_draws = np.random.default_rng(11)
BYTE_VALUES = _draws.integers(0, 2**64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(BLOCK + LENGTH, b, np.uint64)]), dtype=np.uint64) for b in (BASE, inverse))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    done, out = 1, values
    while 2 * done <= width:
        out, done = pick(out[:-done], out[done:]), 2 * done
    rest = width - done
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def anchors(text: np.ndarray, length: int = LENGTH, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text of bytes; each passage of ``length`` bytes holds one."""
    width, places, hashes = length - size + 1, [], []
    up, down = _powers()
    for start in range(0, len(text) - length + 1, BLOCK - length + 1):
        block = text[start : start + BLOCK]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[block] * up[: len(block)], dtype=np.uint64)])
        rolled = (sums[size:] - sums[:-size]) * down[: len(block) - size + 1]
        rolled ^= rolled >> np.uint64(32)
        rolled *= BASE
        rolled ^= rolled >> np.uint64(29)
        least = _extreme(rolled, width, np.minimum)
        # A position is an anchor if it is the least of any run that holds it.
        padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        found = np.flatnonzero(_extreme(padded, width, np.maximum) == rolled)
        places.append(found + start)
        hashes.append(rolled[found])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first].view(np.int64)


def context(text: bytes, place: int, length: int, size: int) -> tuple[bytes, int]:
    """The bytes that a passage with this anchor can reach, and the anchor's offset in them."""
    start = max(0, place - length + size)
    return text[start : place + length], place - start


def branching(contexts: list[tuple[bytes, int]], groups: np.ndarray, length: int, size: int) -> list[tuple[int, int]]:
    """Starts (context, start) whose next ``length`` bytes repeat in their group behind different bytes.

    The other starts are unique or only the tail of a longer repeat.  Contexts
    are laid side by side with their anchors in one column, so that a
    passage's hash is a difference of running sums.  Equal hashes are only a
    hint; :func:`repeats` compares the bytes.
    """
    ats, sizes = np.array([at for _, at in contexts]), np.array([len(text) for text, _ in contexts])
    anchor, columns = ats.max(), np.arange(ats.max() + max(length, (sizes - ats).max()))
    first = (anchor - ats)[:, None]
    stop = first + sizes[:, None]
    grid = np.zeros((len(contexts), len(columns)), np.uint8)
    grid[(columns >= first) & (columns < stop)] = np.frombuffer(b"".join(text for text, _ in contexts), np.uint8)
    sums = np.zeros((len(contexts), len(columns) + 1), np.uint64)
    np.cumsum(BYTE_VALUES[grid] * _powers()[0][: len(columns)], axis=1, dtype=np.uint64, out=sums[:, 1:])
    starts = np.arange(max(0, anchor + size - length), anchor + 1)
    hashes = (sums[:, starts + length] - sums[:, starts]) ^ (starts.astype(np.uint64) * BASE)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * BASE ^ (groups.astype(np.uint64) * _powers()[0][2])[:, None]
    before = np.where(starts == first, 256, grid[:, starts - 1].astype(np.int16))
    rows, places = np.nonzero((starts >= first) & (starts + length <= stop))
    hashes, before = hashes[rows, places], before[rows, places]
    order = np.argsort(hashes)
    opens = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    if not len(opens):
        return []
    counts, before = np.diff(opens, append=len(order)), before[order]
    most = np.maximum.reduceat(before, opens)
    kept = order[np.repeat((counts > 1) & ((np.minimum.reduceat(before, opens) < most) | (most == 256)), counts)]
    return list(zip(rows[kept].tolist(), (starts[places[kept]] - first[rows[kept], 0]).tolist()))


def repeats(contexts: list[tuple[bytes, int]], length: int, size: int, groups: list[int] | None = None) -> list[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of ``length`` bytes or more around the common anchor, as (bytes, [(context, start), ...]).

    An interval's occurrences all follow the same byte if it is only the tail
    of a longer repeat; such intervals are left out.  Only suffixes at the same
    distance from the anchor are compared, as contexts of one text may overlap,
    and only contexts of the same group (by default, all are in one).
    """
    groups = groups or [0] * len(contexts)
    suffixes = sorted(((groups[i], start - contexts[i][1]), contexts[i][0][start:], i, start)
                      for i, start in branching(contexts, np.array(groups), length, size))
    found, stack = [], []  # open intervals: [common bytes, first suffix]

    def close(depth: int, first: int, stop: int) -> None:
        places = [(i, start) for _, _, i, start in suffixes[first:stop]]
        before = {contexts[i][0][start - 1] if start else None for i, start in places}
        if len(before) > 1 or None in before:
            found.append((depth, places))

    for i in range(1, len(suffixes) + 1):
        common, first = 0, i - 1
        if i < len(suffixes):
            (left, a, *_), (right, b, *_) = suffixes[i - 1], suffixes[i]
            if left == right and a[:length] == b[:length]:
                common = _common_prefix(a, b, length)
        while stack and stack[-1][0] > common:
            depth, first = stack.pop()
            close(depth, first, i)
        if common and (not stack or stack[-1][0] < common):
            stack.append([common, first])
    return found


def _common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, whose first ``known`` bytes are equal."""
    most = min(len(a), len(b))
    while known < most and a[known] == b[known]:
        known += 1
    return known


def _anchor_rows(length: int, size: int):
    kinds = {"doc_id": pa.int64(), "text_hash": pa.int64(), "place": pa.int64(), "anchor": pa.int64(), "context": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2))):
                places, hashes = anchors(np.frombuffer(text, np.uint8), length, size)
                if len(places):
                    near = [context(text, p, length, size) for p in places.tolist()]
                    near = np.array([xxhash.xxh3_64_intdigest(c, at) for c, at in near], np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), doc_id)), pa.array(np.full(len(places), text_hash)),
                                                      pa.array(places), pa.array(hashes), pa.array(near)], names=list(kinds))

    return run


def _cut_contexts(length: int, size: int):
    """Rows (anchor, context, many, bytes, at) of the wanted places of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w["anchor"], w["context"], w["many"], *context(text, w["place"], length, size))
                    for text, wanted in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()) for w in wanted]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64()))],
                                             names=["anchor", "context", "many", "bytes", "at"])

    return run


def _compare(length: int, size: int):
    """Spans of a bucket's contexts that are repeated in another context of the same anchor."""
    def run(bucket: pa.Table) -> pa.Table:
        anchor, near, text, at = (bucket[name].to_pylist() for name in ("anchor", "context", "bytes", "at"))
        # Rows that repeat an id and its text give the same contexts.
        own = dict(zip(zip(anchor, near), zip(text, at)))
        keys, numbers, spans = list(own), {}, {}
        groups = [numbers.setdefault(key[0], len(numbers)) for key in keys]
        for depth, places in repeats(list(own.values()), length, size, groups):
            for i, start in places:
                # All passages hold the anchor, so their union is one span.
                low, high = spans.get(i, (start, start))
                spans[i] = min(low, start), max(high, start + depth)
        rows = [(*keys[i], low - own[keys[i]][1], high - own[keys[i]][1]) for i, (low, high) in spans.items()]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "context", "low", "high"])

    return run


def _passages(length: int, size: int):
    """Hashes of all passages of each context, with their start before the anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, near, text, at in zip(*(c.to_pylist() for c in batch.columns)):
                starts = range(max(0, at + size - length), min(at, len(text) - length) + 1)
                hashes = [xxhash.xxh3_128_digest(text[s : s + length]) for s in starts]
                yield pa.RecordBatch.from_arrays([pa.array([anchor] * len(hashes), pa.int64()), pa.array([near] * len(hashes), pa.int64()),
                                                  pa.array([s - at for s in starts], pa.int64()), pa.array(hashes, pa.binary())],
                                                 names=["anchor", "context", "low", "passage"])

    return run


def _without(batch: pa.RecordBatch) -> dict[str, list]:
    out = {"doc_id": batch.column(0), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    for text, spans in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
        kept, end, runs = [], 0, 0
        for span in sorted((s["low"], s["high"]) for s in spans or ()):
            if span[0] > end or not runs:
                kept.append(text[end : span[0]])
                runs += 1
            end = max(end, span[1])
        kept = b"".join([*kept, text[end:]])
        for name, value in (("n_bytes", len(text)), ("n_removed", len(text) - len(kept)), ("n_spans", runs), ("kept", kept)):
            out[name].append(value)
    return out


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH, size: int = ANCHOR, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start anywhere else.

    Matches may overlap and may lie in one document, never across two.  One row
    per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes, which may cut a
    character).  Null is an empty text.  An empty table gives no rows.
    """
    texts = docs.select(doc_key(), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    found = saved(map_partitions(texts.where(F.octet_length("text") >= length), _anchor_rows(length, size),
                                 "doc_id long, text_hash long, place long, anchor long, context long"), "anchors")
    # Most anchors occur once; their places are of no further use.
    often = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("anchor")
    found = saved(found.join(saved(often, "anchors-found-again"), "anchor", "left_semi"), "repeated-anchors")
    # One row per different context, with its first occurrence.
    near = found.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_hash", "place")).alias("first"))
    near = saved(near, "contexts")
    shared = saved(near.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1"), "shared-anchors")
    whole = near.where("n > 1").select("anchor", "context", F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))

    wanted = near.join(shared, "anchor").groupBy("first.doc_id", "first.text_hash").agg(
        F.collect_list(F.struct("anchor", "context", "first.place", (F.col("contexts") > most_contexts).alias("many"))).alias("wanted"))
    once = texts.join(wanted, ["doc_id", "text_hash"]).select("text", "wanted")
    cut = saved(map_partitions(once, _cut_contexts(length, size), "anchor long, context long, many boolean, bytes binary, at long"), "context-bytes")
    total = shared.where(F.col("contexts") <= most_contexts).agg(F.sum("contexts")).first()[0] or 0
    few = cut.where("not many").withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(total // BUCKET_CONTEXTS + 1)))
    compared = map_groups(few.select("bucket", "anchor", "context", "bytes", "at"), ["bucket"], _compare(length, size), "anchor long, context long, low long, high long")
    passages = map_partitions(cut.where("many").select("anchor", "context", "bytes", "at"), _passages(length, size),
                              "anchor long, context long, low long, passage binary")
    passages = saved(passages, "passages")
    same = ["anchor", "low", "passage"]
    # Different contexts: rows that repeat an id and its text give the same one again.
    twice = passages.groupBy(same).agg(F.min("context").alias("one"), F.max("context").alias("other")).where("one < other").select(same)
    counted = passages.join(twice, same).groupBy("anchor", "context").agg(F.min("low").alias("low"), (F.max("low") + length).alias("high"))

    spans = saved(whole.unionByName(compared).unionByName(counted).groupBy("anchor", "context").agg(
        F.max(F.col("low").isNull()).alias("whole"), F.min("low").alias("low"), F.max("high").alias("high")), "repeated-contexts")
    low = F.when(F.col("whole"), F.greatest(F.lit(0), F.col("place") - length + size)).otherwise(F.col("place") + F.col("low"))
    high = F.when(F.col("whole"), F.col("place") + length).otherwise(F.col("place") + F.col("high"))
    cuts = found.join(spans, ["anchor", "context"]).select("doc_id", "text_hash", low.alias("low"), high.alias("high")).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("low", "high")).alias("spans"))
    rows = texts.join(saved(cuts, "repeated-spans"), ["doc_id", "text_hash"], "left").select("doc_id", "text", "spans")
    return map_rows(rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", _without).select(
        doc_id_of(), "n_bytes", "n_removed", "n_spans", "kept")
