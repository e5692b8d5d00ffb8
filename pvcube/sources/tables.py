"""Reading the landed tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads are lazy:
column pruning and predicate pushdown happen when the job's plan is optimised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "landed_files", "ingest_log", "grid_fields", "gsp_locations", "pv_readings",
    "pv_forecasts", "channel_stats", "index_pages", "uk_cube", "projected_fields", "projected_cells", "sites", "site_readings",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file pattern from which a stream reads a table, be it one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(folder, name), "*.parquet"
    return folder, f"{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one landed table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
