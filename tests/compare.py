"""Comparing a Spark result with a DuckDB result as multisets of rows.

Values are normalized so the two engines compare fairly: timestamps become
instants (epoch microseconds), floats compare with a relative tolerance and
NaN equals NaN, integers of any width compare by value, lists element-wise.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

REL_TOL = 1e-9


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every ``<table>.parquet`` of ``data_dir`` as a view named ``<table>``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        if isinstance(v, Decimal) and v != v.to_integral_value():
            return ("f", float(v))
        return ("i", int(v))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return ("t", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.toordinal())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0, ""))
        elif v[0] == "i":
            out.append((1, v[1], ""))
        elif v[0] == "f":
            x = v[1]
            if math.isnan(x):
                out.append((2, 0, "nan"))
            else:
                out.append((1, float(f"{x:.6g}"), ""))
        else:
            out.append((3, 0, repr(v)))
    return out


def _value_equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    ka, kb = a[0], b[0]
    if ka in ("f", "i") and kb in ("f", "i"):
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=REL_TOL, abs_tol=1e-9)
    if ka == "l" and kb == "l":
        return len(a[1]) == len(b[1]) and all(_value_equal(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_rows, duck_rows, columns=None, label: str = "") -> None:
    """Assert two row collections are equal as multisets (up to float tolerance)."""
    left, right = normalized(spark_rows), normalized(duck_rows)
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        same = len(a) == len(b) and all(_value_equal(x, y) for x, y in zip(a, b))
        assert same, f"{label}: first differing row\n  spark: {a}\n  sql:   {b}\n  columns: {columns}"
