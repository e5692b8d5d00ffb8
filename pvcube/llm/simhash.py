"""Near-duplicates by SimHash fingerprints, found through their Hamming balls.

Multi-index hashing: a table for each 32-bit half holds every fingerprint under
that half.  Of two fingerprints that differ in at most two bits, one half
differs in at most one.  So each fingerprint looks up its own halves and those
one bit away, and the whole distance to every match is checked.

A half that very many fingerprints share would give too many matches.  The
fingerprints that look up such a half are indexed by the other half as well:
each under itself and under every number one bit away.  Two of them differ in at
most two bits exactly when they meet there.  As such a key has at most 65
fingerprints, linking neighbours in its sorted list links them all without
forming every pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvcube.llm.components import components
from pvcube.llm.tables import doc_id_of, doc_key, map_rows, saved, small_side, text_bytes

#: Shingles whose hashes are counted at once, which bounds the memory of a very long text.
BLOCK = 1 << 18
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 majority bits over the XXH64 hashes of a text's word shingles, as a signed number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    hashed, n, counts = xxhash.xxh64_intdigest, len(starts), np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), (ends[at : at + BLOCK] - 1).tolist())
        values = np.array([hashed(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def _ball(column: str, bits: int) -> Column:
    """The number in ``column`` and all that differ from it in one of its lowest ``bits`` bits."""
    return F.explode(F.array(F.col(column), *[F.expr(f"{column} ^ shiftleft(1L, {bit})") for bit in range(bits)]))


def _crowded_links(prints: DataFrame) -> DataFrame:
    """Links between fingerprints at a distance of two bits or less, through keys of all 64 bits."""
    keys = prints.select(_ball("fingerprint", 64).alias("key"), "fingerprint")
    before = F.lag("fingerprint").over(Window.partitionBy("key").orderBy("fingerprint"))
    return keys.select(F.col("fingerprint").alias("high"), before.alias("low")).where("low is not null")


def near_links(prints: DataFrame, crowd: int = 64) -> DataFrame:
    """Links ``(high, low)`` that connect all distinct ``fingerprint`` values at a distance of two bits or less.

    Halves that more than ``crowd`` fingerprints share are split by the other half.
    """
    # Bit 32 tells the table of the upper halves from that of the lower ones.
    halves = F.array(F.expr("fingerprint & 4294967295L"), F.expr("shiftrightunsigned(fingerprint, 32) | 4294967296L"))
    table = prints.select("fingerprint", F.explode(halves).alias("half"))
    lookups = table.select(F.col("fingerprint").alias("high"), _ball("half", 32).alias("half"))
    crowded = saved(table.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).select("half"), "simhash-crowded")
    matches = lookups.join(table.join(crowded, "half", "left_anti").withColumnRenamed("fingerprint", "low"), "half")
    near = matches.where("high > low and bit_count(high ^ low) <= 2").select("high", "low")
    split = lookups.join(crowded, "half", "left_semi").select(F.col("high").alias("fingerprint")).distinct()
    return near.unionByName(_crowded_links(split)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """SimHash groups: one row per row of ``docs`` with ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most two differing bits.  Texts without a word, null ones included,
    have fingerprint zero and are linked like any other.  A row without
    ``doc_id`` comes after all others.
    """
    prints = saved(map_rows(docs.select(doc_key(), F.col("text").cast("string")), "doc_id long, fingerprint long", lambda b: {
        "doc_id": b.column(0), "fingerprint": pa.array([fingerprint(t, shingle_words) for t in text_bytes(b.column(1))])}), "simhash")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-values")
    roots = components(near_links(distinct))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = saved(rooted, "simhash-roots")
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = small_side(saved(rooted.join(first, "root").select("fingerprint", "component_id"), "simhash-groups"))
    return prints.join(named, "fingerprint").select(
        doc_id_of(), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), doc_id_of("component_id"))
