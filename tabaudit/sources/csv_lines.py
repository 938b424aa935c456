"""Ingest of air-quality CSV exports that arrive as a table of raw text lines.

Input: one row per line, ``(file_name, line_no, line)``, line 1 of each file
being its header.  Each line after line 1 is either accepted (parsed into
typed columns) or rejected with the first reason that applies:

``blank``
    empty after removing trailing ``\\r`` and spaces;
``no_header``
    in a file without a line 1, or with a blank one;
``header``
    equal to the file's header text (a header repeated inside the file);
``field_count``
    more or fewer fields than the header (commas inside double quotes do not
    separate fields);
``bad_value``
    a non-empty field other than ``NA`` that is not a valid literal of its
    column's type, such as a quoted decimal comma ``"2,6"`` or an integer
    too large for its column.

The header text is line 1 without a leading byte-order mark and without
trailing ``\\r`` and spaces; a header whose first field is empty has a
row-index column.  Everything is expressed with built-in string and array
functions, so lines are classified inside whole-stage codegen.  Lines meet
their file's header through one equi-join on ``file_name``.  The header side has
one row per file; Spark broadcasts it where its size estimate allows, and
otherwise shuffles, where adaptive execution splits a very large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Column names of the air-quality exports and the type of their values.
# The unnamed first column ("") is the row index written by pandas.
AIR_EXPORT_TYPES = {
    "": "int",
    "Date": "string",
    "Time": "string",
    "CO(GT)": "double",
    "NMHC(GT)": "int",
    "C6H6(GT)": "double",
    "NOx(GT)": "int",
    "NO2(GT)": "int",
    "T": "double",
    "RH": "double",
    "AH": "double",
}

# Export column names and the reading columns they load into.
AIR_EXPORT_COLUMNS = {
    "Date": "reading_date",
    "Time": "reading_time",
    "CO(GT)": "co_gt",
    "NMHC(GT)": "nmhc_gt",
    "C6H6(GT)": "c6h6_gt",
    "NOx(GT)": "nox_gt",
    "NO2(GT)": "no2_gt",
    "T": "temperature",
    "RH": "rel_humidity",
    "AH": "abs_humidity",
}

MISSING_TOKEN = "NA"
BOM = "﻿"
INT_LITERAL = r"^[+-]?[0-9]+$"
DOUBLE_LITERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"
# A comma followed by an even number of double quotes lies outside quotes.
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
REASONS = ("blank", "no_header", "header", "field_count", "bad_value")


def strip_line_end(line: Column) -> Column:
    """The line without trailing carriage returns and spaces."""
    return F.regexp_replace(line, r"[\r ]+$", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line; quoted fields lose their quotes (``""`` becomes ``"``)."""
    raw = F.when(text.contains('"'), F.split(text, COMMA_OUTSIDE_QUOTES, -1)).otherwise(F.split(text, ",", -1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^".*"$'), F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
        ).otherwise(f),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file from its line 1: header text, fields and encoding marks."""
    first = lines.filter(F.col("line_no") == 1)
    raw = F.col("line")
    text = strip_line_end(F.regexp_replace(raw, "^" + BOM, ""))
    return first.select(
        "file_name",
        raw.startswith(BOM).alias("has_bom"),
        raw.endswith("\r").alias("has_crlf"),
        text.alias("header_text"),
        F.split(text, ",", -1).alias("header_fields"),
    ).withColumn("has_index_column", (F.col("header_fields")[0] == F.lit("")) & (F.col("header_text") != F.lit("")))


def _type_map(types: dict[str, str]) -> Column:
    return F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])


def _bad_value(value: Column, kind: Column) -> Column:
    valid = (
        (value == F.lit(""))
        | (value == F.lit(MISSING_TOKEN))
        | kind.isNull()
        | (kind == F.lit("string"))
        | ((kind == F.lit("int")) & value.rlike(INT_LITERAL) & value.try_cast("int").isNotNull())
        | ((kind == F.lit("double")) & value.rlike(DOUBLE_LITERAL))
    )
    return ~valid


def classify_lines(lines: DataFrame, types: dict[str, str] = AIR_EXPORT_TYPES) -> DataFrame:
    """Every line after line 1 with its fields and ``reason`` (NULL when accepted).

    Columns: ``file_name, line_no, header_fields, fields, reason``.
    """
    headers = file_headers(lines).select("file_name", "header_text", "header_fields")
    body = lines.filter(F.col("line_no") > 1).join(headers, "file_name", "left")
    text = strip_line_end(F.col("line"))
    fields = split_fields(text)
    kinds = _type_map(types)
    header = F.col("header_fields")
    bad = F.exists(
        F.transform(fields, lambda v, i: _bad_value(v, F.element_at(kinds, F.element_at(header, i + 1)))),
        lambda b: b,
    )
    reason = (
        F.when(text == F.lit(""), F.lit("blank"))
        .when(F.coalesce("header_text", F.lit("")) == F.lit(""), F.lit("no_header"))
        .when(text == F.col("header_text"), F.lit("header"))
        .when(F.size(fields) != F.size(header), F.lit("field_count"))
        .when(bad, F.lit("bad_value"))
    )
    return body.select("file_name", "line_no", header.alias("header_fields"), fields.alias("fields"), reason.alias("reason"))


def rejected_lines(lines: DataFrame, types: dict[str, str] = AIR_EXPORT_TYPES) -> DataFrame:
    """``(file_name, line_no, reason)`` for every rejected line after line 1."""
    return classify_lines(lines, types).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def station_of_file(file_name: Column) -> Column:
    """The station id written as ``station=<digits>`` in an export's path."""
    return F.regexp_extract(file_name, r"station=(\d+)", 1).try_cast("bigint")


def accepted_readings(
    lines: DataFrame,
    types: dict[str, str] = AIR_EXPORT_TYPES,
    names: dict[str, str] = AIR_EXPORT_COLUMNS,
) -> DataFrame:
    """Accepted lines parsed into typed reading columns.

    Columns: ``file_name, line_no, station_id`` and one column per export
    column in ``names`` (looked up by header name, so exports with and
    without a row index load alike); empty and ``NA`` fields become NULL.
    """
    ok = classify_lines(lines, types).filter(F.col("reason").isNull())
    # A caller's filter may run before that on the reason, on lines with too few fields.
    complete = F.size("header_fields") == F.size("fields")
    idx = F.when(complete, F.map_from_arrays(F.col("header_fields"), F.col("fields")))
    cols = []
    for header_name, out_name in names.items():
        raw = F.element_at(idx, F.lit(header_name))
        value = F.when(~raw.isin("", MISSING_TOKEN), raw)
        kind = types.get(header_name, "string")
        cols.append((value.try_cast(kind) if kind != "string" else value).alias(out_name))
    return ok.select("file_name", "line_no", station_of_file(F.col("file_name")).alias("station_id"), *cols)


def file_summary(lines: DataFrame, types: dict[str, str] = AIR_EXPORT_TYPES) -> DataFrame:
    """One row per file: station, header shape, encoding marks and line counts.

    A file without a line 1 has no header shape or marks, and all its lines are rejected.
    """
    counts = (
        classify_lines(lines, types)
        .groupBy("file_name")
        .agg(
            F.count(F.when(F.col("reason").isNull(), 1)).cast("int").alias("n_accepted"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).cast("int").alias("n_rejected"),
        )
    )
    heads = file_headers(lines).withColumn("n_headers", F.lit(1))
    return heads.join(counts, "file_name", "full").select(
        "file_name",
        station_of_file(F.col("file_name")).alias("station_id"),
        "has_index_column",
        "has_bom",
        "has_crlf",
        (F.coalesce("n_headers", F.lit(0)) + F.coalesce("n_accepted", F.lit(0)) + F.coalesce("n_rejected", F.lit(0))).cast("int").alias("n_lines"),
        F.coalesce("n_accepted", F.lit(0)).cast("int").alias("n_accepted"),
        F.coalesce("n_rejected", F.lit(0)).cast("int").alias("n_rejected"),
    )
