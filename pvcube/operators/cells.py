"""Choosing one delivery per forecast field and turning landed rows into cells.

A *field* is one (provider, init_time, step_minutes, channel).  It arrives as
one file per tile (a spatial block of the grid, named in the landed path).  A
tile of a field may be delivered several times (re-deliveries land under a new
``file_id``), and a delivery may have been decoded twice (identical rows).
Most jobs want each field exactly once, every tile from its earliest-landed
delivery.

Plan shape: the delivery choice is computed from the distinct
(file_id, field) pairs of ``grid_fields`` - a map-side aggregated scan of five
columns that yields one row per file - and applied to the cells with a left
semi join on ``file_id`` before anything else, so re-delivered rows never
reach a shuffle.  Copies are then removed by a hash aggregate on
(file_id, field, latitude, longitude) that carries only the float value.  The
chosen-file table is one row per file, so it is broadcast.  The cells are
shuffled once, by default on ``file_id``, a key with no hot values (a file is one
tile of one field), and to more tasks the more cells there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvcube.operators.joins import MAX_BROADCAST_ROWS, broadcast_bounded, spread
from pvcube.session import saved

FIELD = ["provider", "init_time", "step_minutes", "channel"]
CELL = FIELD + ["latitude", "longitude"]

def _far_future() -> Column:
    return F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")


def nan_to_null(value: Column | str) -> Column:
    """A double value with NaN mapped to NULL."""
    v = F.col(value) if isinstance(value, str) else value
    v = v.cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def landed_tile(path: Column | str) -> Column:
    """The tile number of a landed path (``.../tile-NN/...``); NULL when the path names none."""
    p = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(p, r"/tile-(\d+)/", 1), F.lit("")).cast("int")


def first_deliveries(grid: DataFrame, landed: DataFrame, field: list[str] | None = None) -> DataFrame:
    """One row (``file_id``) per field and tile: its earliest-landed delivery, ties to the smaller id.

    Only deliveries with rows in ``grid`` compete.  A delivery unknown to
    ``landed`` ranks after every landed one.
    """
    field = field or FIELD
    files = grid.select("file_id", *field).distinct()
    arrivals = landed.select("file_id", "landed_at", landed_tile("path").alias("tile"))
    ranked = files.join(arrivals, "file_id", "left").withColumn(
        "rank_key", F.struct(F.coalesce("landed_at", _far_future()).alias("t"), F.col("file_id").alias("id"))
    )
    return ranked.groupBy(*field, "tile").agg(F.min("rank_key").alias("first")).select(F.col("first.id").alias("file_id"))


def rows_of_files(grid: DataFrame, files: DataFrame, by: list[str] | None = None, rows: int | None = None) -> DataFrame:
    """Rows of ``grid`` whose ``file_id`` is in ``files``, copies removed (the stored value kept).

    The semi join runs first, so rows of other deliveries never reach a
    shuffle.  Copies agree in every column, so only the float value is
    aggregated; the string columns are grouping keys, which keeps the aggregate
    hash-based.  It holds each task's cells in memory, so the number of tasks
    follows the ``rows`` of ``grid`` (by default counted, which reads no values).
    Cells are shuffled by ``by``, some of the grouping keys (default: ``file_id``);
    later steps that group or order by these keys need no further shuffle.
    """
    wanted = files.select("file_id")
    picked = grid.select("file_id", *FIELD, "latitude", "longitude", "value").join(
        broadcast_bounded(wanted, wanted.count()), "file_id", "left_semi"
    )
    dealt = spread(picked, by or ["file_id"], grid.count() if rows is None else rows)
    return dealt.groupBy("file_id", *FIELD, "latitude", "longitude").agg(F.first("value").alias("value"))


def forecast_cells(
    grid: DataFrame,
    landed: DataFrame,
    nan_as_null: bool = True,
    keep_raw: bool = False,
    points: DataFrame | None = None,
    points_bound: int | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """Cells of ``grid`` from each field's earliest-landed delivery, copies removed.

    Columns: file_id, provider, init_time, step_minutes, channel, latitude,
    longitude, value (double; NaN as NULL unless ``nan_as_null`` is false).
    ``keep_raw`` adds ``raw_value`` (the stored float, NaN kept).

    ``points`` (provider, latitude, longitude), when given, keeps only cells at
    those grid points, with a semi join that runs before the copy-removing
    shuffle; deliveries are still chosen over every file of ``grid``.
    ``points_bound`` is an upper bound of its rows (such as supply points
    times patch pixels); under the broadcast limit the points are broadcast.
    ``by`` names the keys that cells are shuffled by, as in :func:`rows_of_files`.
    """
    chosen = saved(first_deliveries(grid, landed), "first-deliveries")
    rows = grid.count()
    if points is not None:
        small = broadcast_bounded(points.distinct(), points_bound if points_bound is not None else MAX_BROADCAST_ROWS + 1)
        grid = grid.join(small, ["provider", "latitude", "longitude"], "left_semi")
    cells = rows_of_files(grid, chosen, by, rows)
    cols = [F.col("file_id"), *[F.col(c) for c in FIELD], F.col("latitude"), F.col("longitude")]
    value = nan_to_null("value") if nan_as_null else F.col("value").cast("double")
    cols.append(value.alias("value"))
    if keep_raw:
        cols.append(F.col("value").alias("raw_value"))
    return cells.select(*cols)
