"""Moving small tables between pandas and Spark.

``from_pandas`` turns pandas missing values (NaN, None, NaT) into NULL in
every column, whatever the Arrow setting, so checks see them as missing.
``to_pandas`` is the only place a result leaves Spark; it refuses results
larger than a row cap instead of silently truncating them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_MAX_ROWS = 1_000_000


class ResultTooLarge(RuntimeError):
    """A result has more rows than the cap allowed for a driver-side copy."""


# Spark types for the kinds pandas infers in object columns.
OBJECT_KINDS = {
    "boolean": T.BooleanType(),
    "integer": T.LongType(),
    "floating": T.DoubleType(),
    "mixed-integer-float": T.DoubleType(),
    "date": T.DateType(),
    "datetime": T.TimestampType(),
    "datetime64": T.TimestampType(),
}


def _spark_type(series: pd.Series) -> T.DataType:
    dtype = series.dtype
    if pd.api.types.is_bool_dtype(dtype):
        return T.BooleanType()
    if pd.api.types.is_integer_dtype(dtype):
        return T.LongType()
    if pd.api.types.is_float_dtype(dtype):
        return T.DoubleType()
    if pd.api.types.is_datetime64_any_dtype(dtype):
        return T.TimestampType()
    return OBJECT_KINDS.get(pd.api.types.infer_dtype(series, skipna=True), T.StringType())


def pandas_schema(pdf: pd.DataFrame) -> T.StructType:
    """Spark schema for a pandas frame; object columns typed by their values; all nullable."""
    return T.StructType([T.StructField(str(n), _spark_type(pdf[n]), True) for n in pdf.columns])


def from_pandas(spark: SparkSession, pdf: pd.DataFrame, schema: T.StructType | str | None = None) -> DataFrame:
    """A Spark DataFrame from a pandas frame, all pandas missing values as NULL.

    No column is dropped, including an exported row index such as
    ``Unnamed: 0``.
    """
    target = schema if schema is not None else pandas_schema(pdf)
    cleaned = pdf.astype(object).where(pd.notna(pdf), None)
    return spark.createDataFrame(cleaned, schema=target)


def to_pandas(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> pd.DataFrame:
    """Copy a (small, usually aggregated) result to pandas on the driver.

    Raises :class:`ResultTooLarge` when the result has more than ``max_rows``
    rows; only ``max_rows + 1`` rows are ever fetched to find out.
    """
    pdf = df.limit(max_rows + 1).toPandas()
    if len(pdf) > max_rows:
        raise ResultTooLarge(f"result has more than {max_rows} rows; aggregate it or raise max_rows")
    return pdf
