"""Reading the input tables and choosing where outputs go.

Tables are parquet files or folders named ``<name>.parquet`` inside one data
folder.  Output tables and streaming checkpoints live under the cluster's
shared checkpoint folder (the ``spark.checkpoint.dir`` setting); a local
session without that setting gets a fresh temporary folder instead.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints: ``spark.checkpoint.dir``.

    Local sessions without the setting get one temporary folder per
    application; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for outputs and checkpoints")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="tabaudit-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
        _LOCAL_FALLBACK[app] = folder
    return _LOCAL_FALLBACK[app]


def output_path(spark: SparkSession, name: str) -> str:
    """Stable location of the output table ``name``; a rerun replaces it."""
    return f"{shared_dir(spark)}/tabaudit/tables/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder (for checkpoints of one run)."""
    return f"{shared_dir(spark)}/tabaudit/runs/{name}-{uuid.uuid4().hex}"


def stream_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the stream job ``name`` keeps its sink and checkpoint for ``data_dir``.

    The location is the same on every call, so the next call continues where
    the last one ended.
    """
    return f"{shared_dir(spark)}/tabaudit/streams/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table.

    Without partitions the table is replaced.  With partitions only the
    partitions present in ``df`` are replaced (dynamic overwrite), so a rerun
    over some seasons leaves the other seasons in place.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
