"""Spark session settings the library relies on.

All timestamps are handled as UTC wall-clock times without a zone
(``TIMESTAMP_NTZ``).  The session time zone is pinned to UTC so that the few
zone-aware conversions (parsing offsets, ``date_trunc``) agree with that model.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None,
    app_name: str = "pvcube",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the cluster has not already named
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        if not spark.conf.get("spark.checkpoint.dir", None):
            spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and default outputs below it, never into a
    machine-local temporary folder.  Without it the session's warehouse folder
    is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        # No checkpoint folder named: fall back to the session's warehouse, the
        # other location a cluster configures as shared storage.
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of a job."""
    return os.path.join(shared_folder(spark), f"pvcube-{purpose}-{uuid.uuid4().hex[:12]}")


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table that several parts of a job read to shared storage and read it back, so it is computed once."""
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
