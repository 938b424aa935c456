"""Shared pieces of the jobs: table loading and output locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tabaudit.sources.tables import output_path, read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def dataset_output(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output location of ``job`` for the dataset in ``data_dir``.

    Each input dataset gets its own output folder, so a rerun over the same
    data replaces its earlier output and never mixes with another dataset's.
    """
    tag = os.path.basename(os.path.normpath(data_dir)) or "data"
    # URIs (hdfs://, s3a://...) identify themselves; local paths are made absolute.
    ident = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(ident.rstrip("/").encode()).hexdigest()[:10]
    return output_path(spark, f"{job}/{tag}-{digest}")
