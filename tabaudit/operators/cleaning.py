"""Turning missing-value codes into NULL.

Sensor exports write ``-200`` where a value is missing.  The cleaning step is
one projection: each numeric column becomes ``nullif(col, sentinel)`` and all
other columns pass through, so names, types and column order are kept and
the whole step stays in one codegen stage next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabaudit.functions.columns import column, is_numeric_type

DEFAULT_SENTINEL = -200


def nullify_sentinels(
    df: DataFrame,
    sentinel: float = DEFAULT_SENTINEL,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Replace ``sentinel`` with NULL in every numeric column (or the named ones).

    NULL stays NULL and NaN stays NaN; string, time and other columns are
    unchanged.
    """
    targets = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        c = column(field.name)
        wanted = targets is None or field.name in targets
        if wanted and is_numeric_type(field.dataType):
            exprs.append(F.nullif(c, F.lit(sentinel)).cast(field.dataType).alias(field.name))
        else:
            exprs.append(c)
    return df.select(*exprs)
