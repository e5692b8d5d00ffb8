"""Shared pieces of the corpus operators: reading documents, saved intermediate tables and whole-text rules.

Words are runs of characters other than space and the ASCII controls TAB to
CR, and lower-casing touches A-Z only, so both can be done on UTF-8 bytes:
``bytes.split()`` and ``bytes.lower()`` follow exactly these rules.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.operators.joins import MAX_BROADCAST_ROWS, broadcast_bounded
from pvcube.session import scratch_folder
from pvcube.sources.tables import read_table

#: The ASCII white space that separates words and is stripped from lines.
WHITE = " \t\n\x0b\x0c\r"

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped: set[str] = set()

#: Stands for a missing ``doc_id`` inside an operator: such rows count as one document that comes last.
NO_ID = 2**63 - 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new folder on the cluster's shared storage and read it back.

    This cuts the lineage and survives lost executors.  The shuffle files
    behind the table are dropped once it is written.
    """
    path, conf = scratch_folder(frame.sparkSession, purpose), frame.sparkSession.conf
    before = conf.get(DROP_SHUFFLES)
    conf.set(DROP_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_side(frame: DataFrame) -> DataFrame:
    """A saved table with a broadcast hint if its counted rows are few enough; else the planner's shuffled join is used."""
    return broadcast_bounded(frame, frame.count(), MAX_BROADCAST_ROWS)


def doc_key() -> F.Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")


def doc_id_of(key: str = "doc_id") -> F.Column:
    """The ``doc_id`` that :func:`doc_key` stood for."""
    return F.nullif(F.col(key), F.lit(NO_ID)).alias(key)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null is an empty text."""
    return [b"" if t is None else t for t in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for functions that hold many objects per text."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that they need not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        folder = tempfile.mkdtemp(prefix="pvcube-package-")
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        context.addPyFile(shutil.make_archive(os.path.join(folder, "pvcube"), "zip", root, "pvcube"))
        _shipped.add(context.applicationId)


def map_partitions(frame: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand in the tasks."""
    _ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def map_groups(frame: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``applyInArrow`` over the groups of ``keys`` with this package at hand in the tasks."""
    _ship_package(frame.sparkSession)
    return frame.groupBy(*keys).applyInArrow(function, schema)


def map_rows(frame: DataFrame, schema: str, make: Callable[[pa.RecordBatch], dict[str, list]]) -> DataFrame:
    """``mapInArrow`` for a function that turns a batch into columns, which are cast to ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = make(batch)
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in target], schema=target)

    return map_partitions(frame, run, schema)
