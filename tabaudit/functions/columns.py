"""Column addressing and schema classification.

Column names in sensor exports carry punctuation such as ``C6H6(GT)`` or
even dots, so every column is addressed through :func:`column`, which quotes
the name as a literal top-level identifier.  Type classification works on the
schema only and never starts a Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def quote(name: str) -> str:
    """Backtick-quote a top-level column name, doubling inner backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The top-level column called exactly ``name``."""
    return F.col(quote(name))


def field_type(df: DataFrame, name: str) -> T.DataType | None:
    """Data type of the top-level column ``name`` (exact match), or None."""
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    return None


def is_numeric_type(dt: T.DataType | None) -> bool:
    """Integer or floating column types, the ones range checks and extrema accept."""
    return isinstance(dt, INTEGRAL_TYPES + FLOATING_TYPES)


def is_floating_type(dt: T.DataType | None) -> bool:
    return isinstance(dt, FLOATING_TYPES)


def is_string_type(dt: T.DataType | None) -> bool:
    return isinstance(dt, T.StringType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer and floating columns, in schema order."""
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in schema order."""
    return [f.name for f in df.schema.fields if is_string_type(f.dataType)]


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep only the numeric (or string) columns of ``df``, in schema order."""
    if kind == "numeric":
        names = numeric_columns(df)
    elif kind == "string":
        names = string_columns(df)
    else:
        raise ValueError(f"unknown column kind {kind!r}; use 'numeric' or 'string'")
    return df.select(*[column(n) for n in names])


def describe_schema(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type)`` for each top-level column, from 1.

    ``data_type`` is the lower-case SQL name (``bigint``, ``int``, ``double``,
    ``string``, ``timestamp``...).  Built from the schema, with no scan.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")
