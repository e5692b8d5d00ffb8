"""Exact de-duplication: partitions exchange compressed fingerprints before any text moves.

1. Each partition fingerprints its texts and sorts the distinct fingerprints
   by owner.  A run of sorted fingerprints is Golomb-coded: only the gaps are
   stored, in about two bits more than their information content.
2. An owner reads the runs of all partitions for its slice of the fingerprint
   range and answers each with a bitmap of the fingerprints seen elsewhere too.
3. Only documents whose bit is set are suspects.  Their whole texts are grouped
   as texts, so that a shared fingerprint alone never makes two documents equal.

A text copied into a third of all documents costs one fingerprint per
partition in step 2, and step 3 combines copies before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvcube.llm.tables import map_groups, map_partitions, saved, small_side, text_bytes

#: Fingerprints are the first 63 bits of a text's SHA-256 digest.
FINGERPRINTS = 2**63
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def golomb_encode(numbers: np.ndarray, shift: int) -> bytes:
    """Ascending unsigned 64-bit numbers as Golomb codes of their gaps, with 2**shift as divisor."""
    gaps = np.diff(numbers, prepend=np.uint64(0))
    quotients = (gaps >> np.uint64(shift)).astype(np.int64)
    ends = np.cumsum(quotients + 1 + shift)
    bits = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    starts = ends - shift - 1 - quotients
    # Unary quotient: that many ones, then a zero.
    ones = np.repeat(starts, quotients) + np.arange(quotients.sum()) - np.repeat(np.cumsum(quotients) - quotients, quotients)
    bits[ones] = 1
    for bit in range(shift):
        bits[ends - 1 - bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
    return np.packbits(bits).tobytes()


def golomb_decode(coded: bytes, count: int, shift: int) -> np.ndarray:
    """The ``count`` numbers that :func:`golomb_encode` was given."""
    bits = np.unpackbits(np.frombuffer(coded, np.uint8))
    zeros = np.flatnonzero(bits == 0).tolist()
    stops, at, k = np.empty(count, np.int64), 0, 0
    for i in range(count):
        while zeros[k] < at:
            k += 1
        stops[i] = zeros[k]
        at = zeros[k] + 1 + shift
        if at > zeros[-1] and i + 1 < count:
            raise ValueError("the run ends early")
    starts = np.concatenate([[0], stops[:-1] + 1 + shift])[:count]
    gaps = (stops - starts).astype(np.uint64)
    for bit in range(shift):
        gaps = (gaps << np.uint64(1)) | bits[stops + 1 + bit]
    return np.cumsum(gaps, dtype=np.uint64)


def _fingerprints(owners: int):
    """Rows (doc_id, digest, sender, owner, place, coded, count, shift, repeated) of a partition.

    ``place`` is the fingerprint's index in its run; the first row of a run
    carries the run itself.
    """
    width = -(-FINGERPRINTS // owners)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        for batch in batches:
            ids.append(batch.column(0))
            digests += [hashlib.sha256(t.lower()).digest() for t in text_bytes(batch.column(1))]
        if not digests:
            return
        prints = np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64) >> np.uint64(1)
        values, index, counts = np.unique(prints, return_inverse=True, return_counts=True)
        owner = (values // np.uint64(width)).astype(np.int64)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        place = np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
        # The first row of each value is the one that may carry its run.
        carrier = np.full(len(values), -1)
        carrier[index[::-1]] = np.arange(len(index))[::-1]
        coded, size, shifts, repeated = ([None] * len(digests) for _ in range(4))
        for start, stop in zip(first.tolist(), [*first[1:].tolist(), len(values)]):
            part = values[start:stop] - np.uint64(int(owner[start]) * width)
            shift = max(0, (width // (stop - start)).bit_length() - 1)
            at = carrier[start]
            coded[at], size[at], shifts[at] = golomb_encode(part, shift), int(stop - start), shift
            repeated[at] = np.packbits(counts[start:stop] > 1).tobytes()
        sender = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids).cast(pa.int64()), pa.array(digests, pa.binary()), pa.array([sender] * len(digests), pa.int32()),
             pa.array(owner[index], pa.int32()), pa.array(place[index], pa.int32()), pa.array(coded, pa.binary()),
             pa.array(size, pa.int32()), pa.array(shifts, pa.int32()), pa.array(repeated, pa.binary())],
            names=["doc_id", "digest", "sender", "owner", "place", "coded", "size", "shift", "repeated"])

    return run


def _answer(runs: pa.Table) -> pa.Table:
    """For each sender's run: a bit per fingerprint, set where another document has it too."""
    rows = runs.to_pylist()
    parts = [golomb_decode(r["coded"], r["size"], r["shift"]) for r in rows]
    own = [np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=r["size"]) for r in rows]
    values, index = np.unique(np.concatenate(parts), return_inverse=True)
    seen = np.bincount(index, weights=np.concatenate(own) + 1)
    stops = np.cumsum([len(p) for p in parts])
    bitmaps = [np.packbits(part > 1).tobytes() for part in np.split(seen[index], stops[:-1])]
    return pa.table({"sender": runs["sender"], "owner": runs["owner"], "bitmap": pa.array(bitmaps, pa.binary())})


def exact_duplicates(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """Groups of equal texts, where texts are equal when identical after lower-casing A-Z; null is an empty text.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``text_sha256`` of
    the lower-cased text.  Rows without ``doc_id`` stay only if no copy has
    one; rows that repeat an id and its text stay or go together.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    owners = owners or max(1, texts.rdd.getNumPartitions())
    prints = saved(map_partitions(
        texts, _fingerprints(owners), "doc_id long, digest binary, sender int, owner int, place int, coded binary, size int, shift int, repeated binary"), "fingerprints")
    runs = prints.where("coded is not null").select("sender", "owner", "coded", "size", "shift", "repeated")
    answers = small_side(saved(map_groups(runs, ["owner"], _answer, "sender int, owner int, bitmap binary"), "duplicate-bitmaps"))
    asked = prints.select("doc_id", "digest", "sender", "owner", "place").join(answers, ["sender", "owner"])
    suspects = saved(asked.where("getbit(cast(conv(hex(substring(bitmap, place div 8 + 1, 1)), 16, 10) as int), 7 - place % 8) = 1")
                     .select("doc_id", "digest"), "suspects")
    # Equal texts are grouped by their bytes; each group then goes by its digest.
    ids = small_side(suspects.select(F.col("doc_id").alias("suspect")).distinct())
    moved = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
    groups = (moved.select("doc_id", F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER).alias("text"))
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    out = prints.select("doc_id", "digest").join(small_side(saved(groups, "copy-groups")), "digest", "left")
    single = F.col("group_size").isNull()
    return out.select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
