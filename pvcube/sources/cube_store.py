"""Chunked array stores of forecast cubes (Zarr version 2 layout): writing and reading.

A store holds one 4-D float32 array per channel over the axes (init_time,
step, latitude, longitude), one coordinate array per axis and consolidated
metadata (``.zmetadata``), so array tools open it with a single read.

Writing: each cell gets its axis indices from axis tables (one row per grid
line, lead time or run; broadcast when under the row limit), cells
are grouped by (channel, chunk) and every group - at most one chunk shape of
values - is compressed and written by one task.  The driver writes only the
metadata and the coordinate axes, after the chunks.  A re-run task rewrites
the same chunk file, so lost executors are harmless.

Reading: archives are zip files holding one or more stores (groups), or
store folders (one group at the folder's root).  One
task per archive lists its groups and their chunks, opening each group's
metadata and coordinates; a group that fails to open is reported and
skipped.  The chunk list is saved below the shared checkpoint folder, then
the chunks are spread over tasks and decoded into long rows.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
import zipfile
import zlib

import numpy as np
import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.operators.joins import broadcast_bounded, spread
from pvcube.session import scratch_folder

# The chunk tasks run this module's functions on executors, which need not
# have this package installed: ship the module with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Axis columns of a cube and the names they carry in the store.
AXES = ("init_time", "step_minutes", "latitude", "longitude")
AXIS_NAMES = {"init_time": "init_time", "step_minutes": "step", "latitude": "latitude", "longitude": "longitude"}
DEFAULT_CHUNKS = {"init_time": 1, "step_minutes": -1, "latitude": 128, "longitude": 128}
# Largest axis accepted: axis values are collected to write the coordinate arrays.
MAX_AXIS_LENGTH = 5_000_000
TIME_UNITS = "minutes since 1970-01-01 00:00:00"
_EPOCH = pd.Timestamp("1970-01-01")

CHUNK_REPORT = "channel string, chunk_key string, n_values long, n_bytes long"
GROUP_LISTING = "archive string, grp string, array string, chunk_key string, status string, message string"
CELL_ROWS = ("archive string, grp string, init_time timestamp_ntz, step_minutes int, latitude double, "
             "longitude double, channel string, value double")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _chunk_lengths(sizes: dict[str, int], chunks: dict[str, int] | None) -> dict[str, int]:
    chosen = dict(DEFAULT_CHUNKS, **(chunks or {}))
    out = {}
    for axis in AXES:
        n = int(chosen[axis])
        out[axis] = max(1, sizes[axis]) if n <= 0 else min(n, max(1, sizes[axis]))
    return out


def _axis_values(source: DataFrame) -> dict[str, list]:
    """Sorted distinct values of each axis in one aggregation (partial sets per task)."""
    row = source.agg(*[F.array_sort(F.collect_set(a)).alias(a) for a in AXES]).first()
    values = {a: list(row[a] or []) for a in AXES}
    for a, v in values.items():
        if len(v) > MAX_AXIS_LENGTH:
            raise ValueError(f"axis {a} has {len(v)} values, more than {MAX_AXIS_LENGTH}; export smaller pieces")
    return values


def _write_bytes(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    with open(tmp, "wb") as fh:
        fh.write(data)
    os.replace(tmp, path)


def _coordinate_array(axis: str, values: list) -> tuple[np.ndarray, dict]:
    if axis == "init_time":
        minutes = [(pd.Timestamp(v) - _EPOCH) // pd.Timedelta(minutes=1) for v in values]
        return np.asarray(minutes, dtype="<i8"), {"units": TIME_UNITS, "calendar": "proleptic_gregorian"}
    if axis == "step_minutes":
        return np.asarray(values, dtype="<i8"), {"units": "minutes"}
    return np.asarray(values, dtype="<f8"), {"units": "degrees_north" if axis == "latitude" else "degrees_east"}


def _zarray(shape, chunks, dtype: str, level: int, fill) -> dict:
    return {
        "zarr_format": 2, "shape": list(shape), "chunks": list(chunks), "dtype": dtype,
        "compressor": {"id": "zstd", "level": level}, "fill_value": fill, "order": "C", "filters": None,
    }


def write_cube(cells: DataFrame, path: str, chunks: dict[str, int] | None = None, level: int = 5,
               axes_from: DataFrame | None = None, attributes: dict | None = None) -> DataFrame:
    """Write long cells (the four axis columns, ``channel``, ``value``) as a chunked store at ``path``.

    ``chunks`` maps axis columns to chunk lengths (``-1``: the whole axis).
    ``axes_from`` is a cheaper frame with the same axis values (such as the
    filtered scan the cells come from); by default the cells themselves.
    Returns the chunk report: one row per written chunk.
    """
    spark = cells.sparkSession
    root = _local(path.rstrip("/"))
    if os.path.exists(os.path.join(root, ".zmetadata")):
        raise FileExistsError(f"a store already exists at {path}")
    source = axes_from if axes_from is not None else cells
    values = _axis_values(source)
    sizes = {a: len(values[a]) for a in AXES}
    lengths = _chunk_lengths(sizes, chunks)
    keyed = cells.select("channel", *AXES, "value")
    for axis in AXES:
        table = spark.createDataFrame(list(zip(values[axis], range(sizes[axis]))), f"{axis} {dict(cells.dtypes)[axis]}, _i_{axis} int")
        keyed = keyed.join(broadcast_bounded(table, sizes[axis]), axis, "inner")
    chunk_cols = []
    flat = F.lit(0).cast("long")
    for axis in AXES:
        idx, n = F.col(f"_i_{axis}"), lengths[axis]
        keyed = keyed.withColumn(f"_c_{axis}", F.floor(idx / n).cast("int"))
        chunk_cols.append(f"_c_{axis}")
        flat = flat * n + F.pmod(idx, F.lit(n))
    keyed = keyed.select("channel", *chunk_cols, flat.alias("_flat"), F.col("value").cast("float").alias("value"))
    shape = tuple(lengths[a] for a in AXES)

    def write_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        arr = np.full(int(np.prod(shape)), np.nan, dtype="<f4")
        arr[pdf["_flat"].to_numpy()] = pdf["value"].to_numpy(dtype="float32", na_value=np.nan)
        data = zstandard.ZstdCompressor(level=level).compress(arr.tobytes())
        channel = pdf["channel"].iloc[0]
        key = ".".join(str(int(pdf[c].iloc[0])) for c in chunk_cols)
        _write_bytes(os.path.join(root, channel, key), data)
        return pd.DataFrame({"channel": [channel], "chunk_key": [key], "n_values": [len(pdf)], "n_bytes": [len(data)]})

    dealt = spread(keyed, ["channel", *chunk_cols], source.count())
    report = dealt.groupBy("channel", *chunk_cols).applyInPandas(write_chunk, CHUNK_REPORT)
    report_path = os.path.join(scratch_folder(spark, "cube-chunks"), "report")
    report.write.parquet(report_path)
    report = spark.read.parquet(report_path)

    channels = sorted(r[0] for r in report.select("channel").distinct().collect())
    dims = [AXIS_NAMES[a] for a in AXES]
    meta = {".zgroup": {"zarr_format": 2}, ".zattrs": dict(attributes or {})}
    for axis in AXES:
        data, attrs = _coordinate_array(axis, values[axis])
        name = AXIS_NAMES[axis]
        meta[f"{name}/.zarray"] = _zarray([len(data)], [max(1, len(data))], data.dtype.str, level, None)
        meta[f"{name}/.zattrs"] = {"_ARRAY_DIMENSIONS": [name], **attrs}
        if len(data):
            _write_bytes(os.path.join(root, name, "0"), zstandard.ZstdCompressor(level=level).compress(data.tobytes()))
    for channel in channels:
        meta[f"{channel}/.zarray"] = _zarray([sizes[a] for a in AXES], list(shape), "<f4", level, "NaN")
        meta[f"{channel}/.zattrs"] = {"_ARRAY_DIMENSIONS": dims}
    for key, doc in meta.items():
        _write_bytes(os.path.join(root, key), json.dumps(doc, indent=1).encode())
    _write_bytes(os.path.join(root, ".zmetadata"),
                 json.dumps({"zarr_consolidated_format": 1, "metadata": meta}, indent=1).encode())
    return report


def _decompress(data: bytes, compressor: dict | None) -> bytes:
    if compressor is None:
        return data
    if compressor.get("id") == "zstd":
        return zstandard.ZstdDecompressor().decompressobj().decompress(data)
    if compressor.get("id") in ("zlib", "gzip"):
        return zlib.decompress(data, 47 if compressor["id"] == "gzip" else 15)
    raise ValueError(f"unsupported compressor {compressor.get('id')!r}")


class _FolderStore:
    """A store folder read like a zip archive: member names relative to the folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        if not os.path.isdir(self.root):
            raise FileNotFoundError(root)

    def namelist(self) -> list[str]:
        out = []
        for folder, _, files in os.walk(self.root):
            rel = os.path.relpath(folder, self.root)
            out.extend(f if rel == "." else f"{rel}/{f}" for f in files)
        return out

    def read(self, name: str) -> bytes:
        with open(os.path.join(self.root, name), "rb") as fh:
            return fh.read()

    def close(self) -> None:
        pass

    def __enter__(self):
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def _open(location: str):
    """A zip archive of stores, or a store folder."""
    path = _local(location)
    return _FolderStore(path) if os.path.isdir(path) else zipfile.ZipFile(path)


def _group_metadata(zf, grp: str) -> dict:
    names = set(zf.namelist())
    if f"{grp}.zmetadata" in names:
        return json.loads(zf.read(f"{grp}.zmetadata"))["metadata"]
    meta = {}
    for name in names:
        if name.startswith(grp) and os.path.basename(name) in (".zarray", ".zattrs", ".zgroup"):
            meta[name[len(grp):]] = json.loads(zf.read(name))
    return meta


def _read_array(zf, grp: str, name: str, meta: dict) -> np.ndarray:
    za = meta[f"{name}/.zarray"]
    if za.get("filters"):
        raise ValueError(f"array {name} uses filters")
    n = int(np.prod(za["shape"]))
    if n == 0:
        return np.zeros(0, dtype=za["dtype"])
    if list(za["chunks"]) != list(za["shape"]):
        raise ValueError(f"coordinate {name} is split into chunks")
    raw = _decompress(zf.read(f"{grp}{name}/0"), za.get("compressor"))
    return np.frombuffer(raw, dtype=za["dtype"])[:n]


def _coordinates(zf, grp: str, meta: dict) -> dict[str, np.ndarray]:
    out = {}
    for axis in AXES:
        name = AXIS_NAMES[axis]
        values = _read_array(zf, grp, name, meta)
        units = meta.get(f"{name}/.zattrs", {}).get("units", "")
        if axis == "init_time":
            unit, _, origin = units.partition(" since ")
            scale = {"seconds": "s", "minutes": "min", "hours": "h", "days": "D"}[unit.strip()]
            values = pd.Timestamp(origin.strip()) + pd.to_timedelta(values.astype("int64"), unit=scale)
            values = values.to_numpy(dtype="datetime64[ns]")
        elif axis == "step_minutes":
            per = {"minutes": 1, "hours": 60, "seconds": 1 / 60}[units.strip() or "minutes"]
            values = (values.astype("float64") * per).astype("int32")
        else:
            values = values.astype("float64")
        out[axis] = values
    return out


def _data_arrays(meta: dict) -> list[str]:
    dims = [AXIS_NAMES[a] for a in AXES]
    return sorted(
        key[: -len("/.zarray")] for key in meta
        if key.endswith("/.zarray") and meta.get(key[: -len("/.zarray")] + "/.zattrs", {}).get("_ARRAY_DIMENSIONS") == dims
    )


def _list_archive(pdfs):
    for pdf in pdfs:
        rows = []
        for archive in pdf["archive"]:
            try:
                zf = _open(archive)
            except Exception as exc:
                rows.append((archive, None, None, None, "broken", f"archive: {exc}"))
                continue
            with zf:
                names = zf.namelist()
                groups = sorted({n[: -len(".zgroup")] for n in names if n.endswith(".zgroup")}
                                | {n[: -len(".zmetadata")] for n in names if n.endswith(".zmetadata")})
                for grp in groups:
                    try:
                        meta = _group_metadata(zf, grp)
                        _coordinates(zf, grp, meta)
                        arrays = _data_arrays(meta)
                        for array in arrays:
                            za = meta[f"{array}/.zarray"]
                            if len(za["shape"]) != 4 or za.get("filters"):
                                raise ValueError(f"array {array} is not a plain 4-D array")
                    except Exception as exc:
                        rows.append((archive, grp, None, None, "broken", f"{type(exc).__name__}: {exc}"))
                        continue
                    rows.append((archive, grp, None, None, "ok", None))
                    prefix = {a: f"{grp}{a}/" for a in arrays}
                    for n in names:
                        head, _, key = n.rpartition("/")
                        array = head[len(grp):] if head.startswith(grp.rstrip("/")) else None
                        if array in prefix and key and not key.startswith("."):
                            rows.append((archive, grp, array, key, "ok", None))
        yield pd.DataFrame(rows, columns=["archive", "grp", "array", "chunk_key", "status", "message"])


def _decode_chunks(pdfs):
    opened: dict = {}
    try:
        for pdf in pdfs:
            for archive, grp, array, key in zip(pdf["archive"], pdf["grp"], pdf["array"], pdf["chunk_key"]):
                if (archive, grp) not in opened:
                    zf = _open(archive)
                    meta = _group_metadata(zf, grp)
                    opened[(archive, grp)] = (zf, meta, _coordinates(zf, grp, meta))
                zf, meta, coords = opened[(archive, grp)]
                za = meta[f"{array}/.zarray"]
                chunk = np.array(za["chunks"])
                raw = _decompress(zf.read(f"{grp}{array}/{key}"), za.get("compressor"))
                values = np.frombuffer(raw, dtype=za["dtype"]).reshape(chunk)
                start = np.array([int(k) for k in key.split(".")]) * chunk
                stop = np.minimum(start + chunk, np.array(za["shape"]))
                values = values[tuple(slice(0, e - s) for s, e in zip(start, stop))]
                grids = np.meshgrid(*[np.arange(s, e) for s, e in zip(start, stop)], indexing="ij")
                out = {a: coords[a][g.ravel()] for a, g in zip(AXES, grids)}
                v = values.ravel().astype("float64")
                fill = za.get("fill_value")
                if isinstance(fill, (int, float)) and not isinstance(fill, bool):
                    v = np.where(v == fill, np.nan, v)
                yield pd.DataFrame({"archive": archive, "grp": grp, **out, "channel": array,
                                    "value": pd.array(np.where(np.isnan(v), None, v), dtype="Float64")})
    finally:
        for zf, _, _ in opened.values():
            zf.close()


def read_cube_archives(spark: SparkSession, archives: list[str]) -> tuple[DataFrame, DataFrame]:
    """Long cells of every group of the ``archives`` (zip files or store folders), and the listing of
    opened and broken groups.

    Fails when no group opens.  Missing cells (fill values) come back as NULL.
    """
    if not archives:
        raise ValueError("no archive given")
    paths = spark.createDataFrame([(a,) for a in archives], "archive string").repartition(
        min(len(archives), 1024), "archive")
    listing_path = os.path.join(scratch_folder(spark, "archive-listing"), "listing")
    paths.mapInPandas(_list_archive, GROUP_LISTING).write.parquet(listing_path)
    listing = spark.read.parquet(listing_path)
    groups = listing.where(F.col("array").isNull())
    if groups.where(F.col("status") == "ok").isEmpty():
        reasons = [f"{r.archive} {r.grp}: {r.message}" for r in groups.limit(20).collect()]
        raise ValueError("no group of the archives could be opened: " + "; ".join(reasons))
    chunks = listing.where(F.col("chunk_key").isNotNull())
    n_tasks = max(1, min(chunks.count(), spark.sparkContext.defaultParallelism * 4))
    cells = chunks.repartition(n_tasks, "archive", "grp", "array", "chunk_key").mapInPandas(_decode_chunks, CELL_ROWS)
    return cells, groups.select("archive", "grp", "status", "message")
