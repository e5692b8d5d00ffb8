"""Token-id files: documents compressed one by one with a shared zstandard dictionary.

A folder holds one file per range of documents, in ascending ``doc_id`` order:

====================  =======================================================
header                magic ``TOKIDS01``, SHA-256 of the dictionary
documents             each document's ids, little-endian, compressed alone
index                 per document: doc_id, byte offset, ids (int64 each)
footer                documents in the file, bytes per id (int64 each)
====================  =======================================================

With the index and the dictionary, a short document is read by one seek and a
decompression of its own bytes.  File names carry the task attempt, and the
returned table names the valid ones, so a repeated task does no harm.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvcube.llm.packing import END_ID
from pvcube.llm.subwords import encoder
from pvcube.llm.tables import doc_id_of, doc_key, map_partitions, saved

MAGIC = b"TOKIDS01"
PIECE_BYTES = 4096
DICTIONARY_BYTES = 65_536
FILES = "part int, path string, n_docs long, n_ids long"


def _id_bytes(vocabulary: str):
    """Function from a text to its serialized ids with the end id, and the bytes per id."""
    coder = encoder(vocabulary)
    if coder.size > 65_536:
        end = np.array([END_ID], "<u4").tobytes()
        return (lambda text: coder.ids(text or "") + end), 4
    return (lambda text: np.append(np.frombuffer(coder.ids(text or ""), "<u4"), END_ID).astype("<u2").tobytes()), 2


def _pieces(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialize, _ = _id_bytes(vocabulary)
        for batch in batches:
            pieces = []
            for text in batch.column(1).to_pylist():
                ids = serialize(text)
                at = zlib.crc32(ids) % -(-len(ids) // PIECE_BYTES) * PIECE_BYTES
                pieces.append(ids[at : at + PIECE_BYTES])
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary())], names=["piece"])

    return run


def train_dictionary(docs: DataFrame, vocabulary: str, samples: int = 2_000) -> bytes:
    """A zstandard dictionary trained on one piece of up to 4 KiB from each of about ``samples`` documents."""
    every = max(1, docs.count() // samples)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0)
    pieces = sorted(r.piece for r in map_partitions(chosen, _pieces(vocabulary), "piece binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        # Too few documents to train on: their ids are the dictionary.
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _writer(folder: str, vocabulary: str, dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialize, width = _id_bytes(vocabulary)
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        files, root = FileSystem.from_uri(folder)
        task, out, index = TaskContext.get(), None, []
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    out = files.open_output_stream(f"{root}/{name}")
                    out.write(MAGIC + hashlib.sha256(dictionary).digest())
                ids = serialize(text.as_py())
                index.append((doc_id, out.tell(), len(ids) // width))
                out.write(compress(ids))
        if out is None:
            return
        out.write(np.array(index, "<i8").tobytes() + np.array([len(index), width], "<i8").tobytes())
        out.close()
        row = [task.partitionId()], [f"{folder}/{name}"], [len(index)], [sum(n for _, _, n in index)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                                         names=["part", "path", "n_docs", "n_ids"])

    return run


class TokenFile:
    """One token file: ``index`` (rows of doc_id, offset, ids) and the ids of any document in it."""

    def __init__(self, path: str, dictionary: bytes):
        files, place = FileSystem.from_uri(path)
        self.file = files.open_input_file(place)
        if self.file.read(len(MAGIC) + 32) != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file of this dictionary")
        self.file.seek(self.file.size() - 16)
        count, self.width = np.frombuffer(self.file.read(16), "<i8").tolist()
        self.end = self.file.size() - 16 - 24 * count
        self.file.seek(self.end)
        self.index = np.frombuffer(self.file.read(24 * count), "<i8").reshape(count, 3)
        self.decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def ids(self, row: int) -> np.ndarray:
        """Ids of the document in this row of the index."""
        start = int(self.index[row, 1])
        stop = int(self.index[row + 1, 1]) if row + 1 < len(self.index) else self.end
        self.file.seek(start)
        return np.frombuffer(self.decompress(self.file.read(stop - start)), f"<u{self.width}")

    def find(self, doc_id: int) -> np.ndarray:
        """Ids of the first document with this ``doc_id``."""
        row = int(np.searchsorted(self.index[:, 0], doc_id))
        if row == len(self.index) or self.index[row, 0] != doc_id:
            raise KeyError(doc_id)
        return self.ids(row)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str) -> tuple[DataFrame, bytes]:
    """Write all documents' ids below ``folder`` on shared storage.

    Returns the table of files (``part``, ``path``, ``n_docs``, ``n_ids``) and
    the dictionary, which is also saved as ``dictionary.zstd``.  Null texts are
    empty and have the end id alone; rows without ``doc_id`` come last.
    """
    texts = docs.select(doc_key(), F.col("text").cast("string"))
    dictionary = train_dictionary(texts, vocabulary)
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/dictionary.zstd") as out:
        out.write(dictionary)
    # The text's hash splits rows that share an id, and orders them.
    ordered = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return saved(map_partitions(ordered.select("doc_id", "text"), _writer(folder, vocabulary, dictionary), FILES), "token-files"), dictionary


def _reader(dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path, dictionary)
                sizes, sums = [], []
                for row in range(len(file.index)):
                    ids = file.ids(row)
                    sizes.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                starts = start + np.cumsum([0, *sizes[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(file.index[:, 0]), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                                                  pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_files(files: DataFrame, dictionary: bytes) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    # One row per file, so a single ordered window is small.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    places = saved(files.select("path", F.coalesce(before, F.lit(0)).alias("start")), "token-file-starts")
    rows = map_partitions(places.repartition(max(1, places.count())), _reader(dictionary), "doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.select(doc_id_of(), "start", "n_tokens", "ids_crc32")
