"""Line de-duplication against levelled sorted runs of line hashes.

The index of seen lines is a set of runs: tables bucketed and sorted by line
hash.  Each batch of documents merge-anti-joins all runs, so that only its new
lines remain, and adds these as a run of its own.  When a level is full, its
runs are merged into one run of the next level, so each hash is rewritten only
a logarithmic number of times and few runs are open at once.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.llm.tables import doc_id_of, doc_key, map_partitions, map_rows, saved, text_bytes
from pvcube.session import scratch_folder

MIN_CHARS = 10


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of a stripped, lower-cased line; None if it has fewer than ``min_chars`` characters."""
    line = line.strip().lower()
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


def _line_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                own = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])

    return run


class LineRuns:
    """Hashes of all lines added so far, each with the first document that holds it."""

    def __init__(self, spark: SparkSession, runs_per_level: int = 3):
        self.spark, self.runs_per_level = spark, runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = []

    def _write(self, rows: DataFrame, level: int) -> None:
        name, path = f"line_run_{uuid.uuid4().hex}", scratch_folder(self.spark, "line-run")
        (rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", path).saveAsTable(name, format="parquet"))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((name, path))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._write(self._read(full), level + 1)
            self._forget(full)

    def _read(self, runs: list[tuple[str, str]]) -> DataFrame:
        return self.spark.read.schema("key binary, first_id long").parquet(*[path for _, path in runs])

    def _forget(self, runs: list[tuple[str, str]]) -> None:
        for name, _ in runs:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch ``(doc_id, key)``; lines of earlier batches keep their first document."""
        new = lines.groupBy("key").agg(F.min("doc_id").alias("first_id"))
        for name, _ in itertools.chain(*self.levels):
            new = new.join(self.spark.table(name).hint("merge"), "key", "left_anti")
        self._write(new, 0)

    def close(self) -> DataFrame:
        """All lines as ``(key, first_id)``; the runs leave the catalog, their files stay."""
        runs = list(itertools.chain(*self.levels))
        self._forget(runs)
        return self._read(runs)


def _without(min_chars: int, batch: pa.RecordBatch) -> dict[str, list]:
    out = {"doc_id": batch.column(0), "n_lines": [], "n_dropped": [], "text": []}
    for text, cut in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
        lines = text.split(b"\n")
        cut = set(cut or ())
        kept = [line for line in lines if line_key(line, min_chars) not in cut] if cut else lines
        out["n_lines"].append(len(lines))
        out["n_dropped"].append(len(lines) - len(kept))
        out["text"].append(b"\n".join(kept))
    return out


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = 4, runs_per_level: int = 3) -> DataFrame:
    """Remove each line that a document with a smaller ``doc_id`` has too.

    Lines are compared stripped of ASCII white space and with A-Z lower-cased;
    those with fewer than ``min_chars`` characters always stay.  One row per
    row of ``docs``: ``doc_id``, ``n_lines`` before, ``n_dropped`` and the
    remaining ``text``.  Null or empty texts are one empty line.  Rows without
    ``doc_id`` count as one last document; rows that repeat an id count as one
    document too.  An empty table gives no rows.
    """
    texts = docs.select(doc_key(), F.col("text").cast("string"))
    lines = saved(map_partitions(texts, _line_keys(min_chars), "doc_id long, key binary"), "line-keys")
    shares = [i / batches for i in range(1, batches)]
    limits = sorted(set((lines.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else None) or []))
    runs = LineRuns(docs.sparkSession, runs_per_level)
    for low, high in itertools.pairwise([None, *limits, None]):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))
    cuts = lines.join(runs.close(), "key").where("doc_id > first_id").groupBy("doc_id").agg(F.collect_list("key").alias("cut"))
    out = map_rows(texts.join(saved(cuts, "repeated-lines"), "doc_id", "left").select("doc_id", "text", "cut"),
                   "doc_id long, n_lines long, n_dropped long, text string", functools.partial(_without, min_chars))
    return out.select(doc_id_of(), "n_lines", "n_dropped", "text")
