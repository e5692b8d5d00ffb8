"""Chunked store export and zipped-archive reading: exact round trip and broken groups."""

from __future__ import annotations

import json
import os
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvcube.plans.cube import override_deliveries
from pvcube.plans.stores import export_cube, read_archives


def _zip_store(store: str, archive: str, group: str, extra: dict[str, str] | None = None) -> str:
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(store):
            for f in files:
                full = os.path.join(root, f)
                zf.write(full, f"{group}/{os.path.relpath(full, store)}")
        for name, text in (extra or {}).items():
            zf.writestr(name, text)
    return archive


@pytest.mark.parametrize("provider", ["gfs", "icon_eu"])
def test_round_trip(spark, small_folder, scratch_dir, provider):
    store = os.path.join(scratch_dir, f"{provider}.zarr")
    report = export_cube(spark, small_folder, provider, store, chunks={"latitude": 2, "longitude": 3}).toPandas()
    meta = json.load(open(os.path.join(store, ".zmetadata")))["metadata"]
    some = report.channel.iloc[0]
    shape = meta[f"{some}/.zarray"]["shape"]
    assert meta[f"{some}/.zarray"]["chunks"][2:] == [min(2, shape[2]), min(3, shape[3])]
    assert meta[f"{some}/.zattrs"]["_ARRAY_DIMENSIONS"] == ["init_time", "step", "latitude", "longitude"]
    # deliberately broken group, made up for the test: metadata that is not JSON
    archive = _zip_store(store, os.path.join(scratch_dir, "a.zip"), "cube.zarr", {"broken.zarr/.zgroup": "{oops"})
    cells, groups = read_archives(spark, [archive], with_groups=True)
    status = {r.grp: r.status for r in groups.collect()}
    assert status == {"cube.zarr/": "ok", "broken.zarr/": "broken"}

    got = cells.where(F.col("value").isNotNull()).select(
        F.col("initialization_time").alias("init_time"),
        (F.col("step").cast("long") / 60).cast("int").alias("step_minutes"),
        "channel", "latitude", "longitude", "value",
    ).toPandas()
    want = override_deliveries(spark, small_folder).where((F.col("provider") == provider) & F.col("value").isNotNull()).select(
        "init_time", "step_minutes", "channel", "latitude", "longitude", F.col("value").cast("float").cast("double").alias("value")
    ).toPandas()
    keys = ["init_time", "step_minutes", "channel", "latitude", "longitude"]
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(want) > 0
    assert (got[keys].values == want[keys].values).all()
    assert np.array_equal(got.value.to_numpy(dtype=float), want.value.to_numpy(dtype=float))
    # the stored cube is dense: every (run, step, cell, channel) position is a row
    dims = meta[f"{some}/.zarray"]["shape"]
    assert cells.where(F.col("channel") == some).count() == int(np.prod(dims))


def test_no_group_opens(spark, scratch_dir):
    archive = os.path.join(scratch_dir, "bad.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        # deliberately broken groups, made up for the test
        zf.writestr("a.zarr/.zgroup", '{"zarr_format": 2}')
        zf.writestr("b.zarr/.zmetadata", "not json")
    not_zip = os.path.join(scratch_dir, "not-a-zip.zip")
    open(not_zip, "wb").write(b"plain bytes")
    with pytest.raises(ValueError, match="no group"):
        read_archives(spark, [archive, not_zip])


def test_export_odd_rows(spark, odd_folder, scratch_dir):
    report = export_cube(spark, odd_folder, "gfs", os.path.join(scratch_dir, "odd.zarr"))
    assert report.count() > 0
    with pytest.raises(FileExistsError):
        export_cube(spark, odd_folder, "gfs", os.path.join(scratch_dir, "odd.zarr"))


def test_read_store_folder(spark, small_folder, scratch_dir):
    from pvcube.plans.stores import read_cube

    store = os.path.join(scratch_dir, "folder.zarr")
    export_cube(spark, small_folder, "icon_eu", store, chunks={"step_minutes": 2})
    cells = read_cube(spark, store)
    got = cells.where(F.col("value").isNotNull()).groupBy("channel").agg(F.sum("value").alias("s"), F.count("value").alias("n"))
    want = override_deliveries(spark, small_folder).where((F.col("provider") == "icon_eu") & F.col("value").isNotNull()).groupBy(
        "channel").agg(F.sum(F.col("value").cast("float").cast("double")).alias("s"), F.count("value").alias("n"))
    g = got.toPandas().set_index("channel").sort_index()
    w = want.toPandas().set_index("channel").sort_index()
    assert list(g.index) == list(w.index) and (g.n == w.n).all()
    assert np.allclose(g.s, w.s, rtol=1e-9)
    with pytest.raises(ValueError, match="no group"):
        read_cube(spark, os.path.join(scratch_dir, "missing.zarr"))
