"""Join helpers: broadcasting only behind a checked size bound, tasks of bounded size, and numbering rows in order.

A side is broadcast only when an upper bound of its rows, measured from a
cheap count (the supply-point registry, an axis length, a constants table),
lies under :data:`MAX_BROADCAST_ROWS`.  Beyond it no hint is given and the
planner's shuffled join (with adaptive skew splitting) takes over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvcube.session import scratch_folder

# Largest row bound of a side that is broadcast (a few tens of MB of narrow rows).
MAX_BROADCAST_ROWS = 2_000_000
#: Rows per task where a task holds its rows in memory (a few hundred MB of cells).
ROWS_PER_TASK = 500_000


def broadcast_bounded(frame: DataFrame, row_bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``frame`` with a broadcast hint when at most ``row_bound`` rows are known to fit, else unchanged."""
    return F.broadcast(frame) if int(row_bound) <= int(max_rows) else frame


def spread(frame: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``frame``, of at most ``rows`` rows, dealt out by ``keys`` to enough tasks for :data:`ROWS_PER_TASK` each.

    Grid cells compress so well that tasks sized by bytes get millions of them.
    """
    tasks = max(frame.sparkSession.sparkContext.defaultParallelism, -(-int(rows) // ROWS_PER_TASK))
    return frame.repartition(tasks, *keys)


def spread_in_order(frame: DataFrame, order: list[str], rows: int) -> DataFrame:
    """``frame``, of at most ``rows`` rows, cut along ``order`` into tasks of about :data:`ROWS_PER_TASK` each.

    The cuts follow a sample of the rows, so equal leading values stay together
    as far as a task can hold them.
    """
    return frame.repartitionByRange(max(1, -(-int(rows) // ROWS_PER_TASK)), *order)


def number_rows(frame: DataFrame, order: list[str], by: list[str] | tuple[str, ...] = (), name: str = "row_no") -> DataFrame:
    """Number rows from 0 in ``order`` within each ``by`` group without gathering a group in one task.

    Rows are range-partitioned on (``by``, ``order``) and checkpointed to the
    shared checkpoint folder, which fixes that partitioning.  Each partition
    numbers its rows locally; the offset of a partition is the count of rows of
    the same group in earlier partitions, taken from a table of one row per
    partition and group.  ``order`` should be unique within a group.
    """
    by = list(by)
    sc = frame.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        # A session without a checkpoint folder checkpoints below its shared folder.
        sc.setCheckpointDir(scratch_folder(frame.sparkSession, "checkpoints"))
    ranged = frame.repartitionByRange(*by, *order).checkpoint(eager=True)
    tagged = ranged.withColumn("_part", F.spark_partition_id())
    counts = tagged.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    n_parts = ranged.rdd.getNumPartitions()
    local = Window.partitionBy(*by, "_part").orderBy(*order)
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    out = numbered.join(broadcast_bounded(offsets, n_parts * 16), [*by, "_part"])
    return out.withColumn(name, (F.col("_offset") + F.col("_local") - 1).cast("long")).drop("_part", "_local", "_offset")
