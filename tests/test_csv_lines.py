"""CSV-line ingest: reasons on hand-built lines, and a brute-force comparison."""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
import pytest

from tabaudit.sources.csv_lines import (
    AIR_EXPORT_TYPES,
    accepted_readings,
    classify_lines,
    file_summary,
    rejected_lines,
)

HEADER = ",Date,Time,CO(GT),NMHC(GT),C6H6(GT),NOx(GT),NO2(GT),T,RH,AH"
GOOD = "0,3/10/2021,18:00:00,2.6,150,11.9,166,113,13.6,48.9,0.7578"


@pytest.fixture()
def made_up_lines(spark):
    # Made-up export lines covering each rejection reason.
    rows = [
        ("exports/station=7/air-1.csv", 1, "﻿" + HEADER + "\r"),
        ("exports/station=7/air-1.csv", 2, GOOD + "\r"),
        ("exports/station=7/air-1.csv", 3, "\r"),
        ("exports/station=7/air-1.csv", 4, HEADER + "\r"),
        ("exports/station=7/air-1.csv", 5, "1,3/10/2021,19:00:00,2.0,150"),
        ("exports/station=7/air-1.csv", 6, '2,3/10/2021,20:00:00,"2,2",150,11.9,166,113,13.6,48.9,0.75'),
        ("exports/station=7/air-1.csv", 7, "3,3/10/2021,21:00:00,NA,,11.9,166,113,13.6,48.9,0.75   "),
        ("exports/station=7/air-1.csv", 8, "4,3/10/2021,22:00:00,1.0,1.5,11.9,166,113,13.6,48.9,0.75"),
        ("exports/station=7/air-1.csv", 9, GOOD + ",junk junk junk"),
        ("exports/station=8/air-2.csv", 1, HEADER[1:]),
        ("exports/station=8/air-2.csv", 2, GOOD[2:]),
        ("exports/station=8/air-2.csv", 3, "  "),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_reasons(made_up_lines):
    got = {(r["file_name"][-9:], r["line_no"]): r["reason"] for r in rejected_lines(made_up_lines).collect()}
    assert got == {
        ("air-1.csv", 3): "blank",
        ("air-1.csv", 4): "header",
        ("air-1.csv", 5): "field_count",
        ("air-1.csv", 6): "bad_value",
        ("air-1.csv", 8): "bad_value",
        ("air-1.csv", 9): "field_count",
        ("air-2.csv", 3): "blank",
    }


def test_accepted_rows_are_typed(made_up_lines):
    rows = {(r["file_name"][-9:], r["line_no"]): r for r in accepted_readings(made_up_lines).collect()}
    assert set(rows) == {("air-1.csv", 2), ("air-1.csv", 7), ("air-2.csv", 2)}
    r = rows[("air-1.csv", 7)]
    assert r["co_gt"] is None and r["nmhc_gt"] is None and r["abs_humidity"] == 0.75
    assert rows[("air-2.csv", 2)]["temperature"] == 13.6 and rows[("air-2.csv", 2)]["station_id"] == 8


def test_file_summary(made_up_lines):
    out = {r["station_id"]: r for r in file_summary(made_up_lines).collect()}
    one, two = out[7], out[8]
    assert (one["has_index_column"], one["has_bom"], one["has_crlf"]) == (True, True, True)
    assert (two["has_index_column"], two["has_bom"], two["has_crlf"]) == (False, False, False)
    assert (one["n_lines"], one["n_accepted"], one["n_rejected"]) == (9, 2, 6)
    assert two["n_accepted"] + two["n_rejected"] == two["n_lines"] - 1


INT_RE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN")


def brute_force_reason(header_text: str, text: str):
    """Plain-Python reading of the ingest rules for one line."""
    text = text.rstrip("\r ")
    if text == "":
        return "blank"
    if text == header_text:
        return "header"
    names = header_text.split(",")
    fields = next(csv.reader(io.StringIO(text)))
    if len(fields) != len(names):
        return "field_count"
    for name, value in zip(names, fields):
        kind = AIR_EXPORT_TYPES.get(name, "string")
        if value in ("", "NA") or kind == "string":
            continue
        pattern = INT_RE if kind == "int" else DOUBLE_RE
        if not pattern.fullmatch(value):
            return "bad_value"
        if kind == "int" and not -(2**31) <= int(value) < 2**31:
            return "bad_value"
    return None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_against_brute_force(spark, dataset, sf01, odd_dir):
    data_dir = sf01 if dataset == "sf0.01" else odd_dir
    pdf = pd.read_parquet(f"{data_dir}/air_csv_lines.parquet")
    headers = {
        r.file_name: r.line.lstrip("﻿").rstrip("\r ") for r in pdf[pdf.line_no == 1].itertuples()
    }
    expected = {}
    for r in pdf[pdf.line_no > 1].itertuples():
        expected[(r.file_name, r.line_no)] = brute_force_reason(headers[r.file_name], r.line)
    lines = spark.read.parquet(f"{data_dir}/air_csv_lines.parquet")
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in classify_lines(lines).collect()}
    assert got == expected


def test_files_without_a_header(spark):
    # Exports made up for the test: one has no line 1, one a blank one.
    rows = [("none", 2, "1,2"), ("none", 3, " \r"), ("blank", 1, "\ufeff \r"), ("blank", 2, ""), ("blank", 3, "1")]
    table = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    reasons = {(r.file_name, r.line_no): r.reason for r in classify_lines(table).collect()}
    assert reasons == {("none", 2): "no_header", ("none", 3): "blank", ("blank", 2): "blank", ("blank", 3): "no_header"}
    got = {r.file_name: (r.has_index_column, r.has_bom, r.has_crlf, r.n_lines, r.n_accepted, r.n_rejected) for r in file_summary(table).collect()}
    assert got == {"none": (None, None, None, 2, 0, 2), "blank": (False, True, True, 3, 0, 2)}
