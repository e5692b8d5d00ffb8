"""Packing documents into fixed-length sequences: shortest-pack-first over the length histogram.

Only the histogram of piece lengths, at most one row per length, reaches the
driver.  There, lengths are placed longest first, always into the packs with
the most room left; packs of equal content are one pattern with a count, so
the work depends on the sequence length and not on the number of documents.
Each piece then finds its place in a pattern by its rank among the pieces of
its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvcube.llm.subwords import encoder
from pvcube.llm.tables import doc_id_of, doc_key, map_partitions, saved, small_side

SEQUENCE_TOKENS = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.json"


def default_vocabulary(name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plan_packs(histogram: dict[int, int], room: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns ``(lengths, count)`` that hold every piece of the histogram, with no pattern longer than ``room``."""
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = max((r for r in packs if packs[r]), default=0)
            if free < length:
                packs[room - length][(length,)] += left
                break
            pattern, count = next(iter(packs[free].items()))
            # As many of this length as fit one such pack, or as there are.
            each = max(1, min(free // length, left // count)) if left > count else 1
            used = min(count, left // each)
            del packs[free][pattern]
            if count > used:
                packs[free][pattern] = count - used
            packs[free - each * length][pattern + (length,) * each] += used
            left -= used * each
    return [(pattern, count) for group in packs.values() for pattern, count in group.items()]


def pack_slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first_rank, last_rank, first_sequence, offset): which ranks of a length a pattern's slot takes."""
    slots, ranks, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, ranks[length], ranks[length] + count - 1, sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return slots


def _pieces(vocabulary: str, room: int, with_ids: bool):
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, encode = TaskContext.get().partitionId(), defaultdict(int), encoder(vocabulary).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * room):
                    piece = ids[at : at + 4 * room]
                    size = len(piece) // 4
                    rows.append((doc_id, at // 4, size, zlib.crc32(piece), len(ids) // 4, part, seen[size], piece if with_ids else None))
                    seen[size] += 1
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place", "ids"])

    return run


def pack_documents(docs: DataFrame, vocabulary: str | None = None, room: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Place each document's subword ids, closed by an end id, in sequences of at most ``room`` ids.

    Documents longer than a sequence are cut every ``room`` ids.  One row per
    piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, unless
    ``with_ids`` is off, the ``ids`` themselves.  Null or empty texts have the
    end id alone.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = saved(map_partitions(
        docs.select(doc_key(), F.col("text").cast("string")), _pieces(vocabulary or default_vocabulary(), room, with_ids),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, place long, ids binary"), "pieces")
    counts = saved(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(pack_slots(plan_packs(histogram, room)), "length long, first_rank long, last_rank long, first_sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = small_side(saved(counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece-ranks"))
    ranked = pieces.join(firsts, ["part", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = ranked.join(small_side(slots), "length").where("rank between first_rank and last_rank")
    out = placed.select(doc_id_of(), "start", "length", "ids_crc32", "doc_tokens",
                        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset", "ids")
    return out if with_ids else out.drop("ids")
