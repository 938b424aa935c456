"""Comma-separated input.

:func:`read_csv` loads comma-separated exports the usual way: a header
line, column types inferred from the text, and the unnamed row-index column
(``_c0``) dropped when the export has one.  Passing an explicit ``schema``
avoids the extra inference pass over the files, which matters at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

INDEX_COLUMN = "_c0"


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the unnamed first column that pandas exports write; no-op if absent."""
    return df.drop(INDEX_COLUMN) if INDEX_COLUMN in df.columns else df


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    drop_index: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header; infer types unless a schema is given."""
    reader = spark.read.option("header", "true").option("sep", ",")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return drop_index_column(df) if drop_index else df


def read_csv_pandas_api(spark: SparkSession, path: str | list[str], **options: str):
    """The same CSV read as a pandas-on-Spark frame (distributed, pandas syntax)."""
    return read_csv(spark, path, drop_index=True, **options).pandas_api()
