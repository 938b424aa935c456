"""Intermediate results written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabaudit.sources.tables import fresh_path, shared_dir, write_table


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a checkpoint in the shared folder, free of its lineage.

    A lost executor then costs a read of that folder, not a repeat of the work.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own in the shared folder.

    Unlike a checkpoint it has a known size, from which Spark decides whether a
    join can broadcast it.
    """
    return write_table(df, fresh_path(df.sparkSession, name))
