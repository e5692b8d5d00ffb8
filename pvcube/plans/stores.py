"""Jobs that publish forecast cubes as chunked array stores and read zipped store archives."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.operators.cells import forecast_cells
from pvcube.operators.grid import restructure
from pvcube.session import scratch_folder
from pvcube.sources.cube_store import read_cube_archives, write_cube
from pvcube.sources.tables import read_table


def export_cube(spark: SparkSession, folder: str, provider: str | None = None, output_path: str | None = None,
                chunks: dict[str, int] | None = None, level: int = 5) -> DataFrame:
    """Write a provider's cells (one delivery per field) as a chunked store with consolidated metadata.

    Without ``provider``, each provider's cells go to a store of their own,
    ``<provider>.zarr`` below the path, as their grids differ.

    ``chunks`` maps ``init_time``, ``step_minutes``, ``latitude`` and
    ``longitude`` to chunk lengths (``-1`` for the whole axis); by default one
    run per chunk, all lead times and 128 x 128 cells.  The store goes to
    ``output_path`` (which must not hold a store yet) or to a new folder below
    the shared checkpoint folder.  Returns one row per written chunk, with the
    store path.
    """
    path = output_path or scratch_folder(spark, f"cube-{provider or 'all'}")
    if provider is None:
        names = read_table(spark, folder, "grid_fields").where("provider is not null").select("provider").distinct().orderBy("provider").collect()
        if not names:
            raise ValueError("no provider has cells to export")
        return reduce(DataFrame.unionByName, [export_cube(spark, folder, r.provider, f"{path}/{quote(r.provider, safe='')}.zarr", chunks, level) for r in names])
    raw = read_table(spark, folder, "grid_fields").where(F.col("provider") == provider)
    cells = forecast_cells(raw, read_table(spark, folder, "landed_files"))
    report = write_cube(cells, path, chunks, level, axes_from=raw.select("init_time", "step_minutes", "latitude", "longitude"),
                        attributes={"provider": provider})
    return report.select(F.lit(path).alias("store"), "*")


def read_archives(spark: SparkSession, archives: list[str], with_groups: bool = False):
    """Cells of every group of zipped store archives, merged and with standard axes.

    Groups that fail to open are skipped; it fails when none opens.  With
    ``with_groups`` the listing of opened and broken groups is returned too.
    """
    cells, groups = read_cube_archives(spark, archives)
    merged = restructure(cells).select(
        "archive", "grp", "initialization_time", "step", "valid_time", "channel", "latitude", "longitude", "value"
    )
    return (merged, groups) if with_groups else merged


def read_cube(spark: SparkSession, store_path: str) -> DataFrame:
    """Cells of one store folder with standard axes; fails when it does not open."""
    cells, _ = read_cube_archives(spark, [store_path])
    return restructure(cells).select(
        "initialization_time", "step", "valid_time", "channel", "latitude", "longitude", "value"
    )
