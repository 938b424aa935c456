"""The fluent wrapper, exercised the way an analyst checks a sensor export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabaudit.audit import Audit
from tabaudit.operators.checks import CheckError


@pytest.fixture()
def export(spark, scratch):
    # A made-up air-quality export in the column naming of the sensor files.
    path = f"{scratch}/air.csv"
    with open(path, "w") as f:
        f.write(",Date,Time,CO(GT),NMHC(GT),C6H6(GT),T,RH\n")
        f.write("0,3/10/2021,18:00:00,2.6,150,11.9,13.6,48.9\n")
        f.write("1,3/10/2021,19:00:00,-200,-200,9.4,13.3,47.7\n")
        f.write("2,3/11/2021,20:00:00,2.2,88,-200,41.9,54.0\n")
        f.write("3,4/7/2021,21:00:00,2.2,-200,9.2,-200,90.5\n")
    return Audit.from_csv(spark, path)


def test_checks_return_new_wrappers(export):
    checked = export.check_range("T", lower=0, upper=40)
    assert "T_in_range" in checked.df.columns
    assert "T_in_range" not in export.df.columns


def test_range_variants(export):
    df = (
        export.check_range("T", 0, 40)
        .check_range("C6H6(GT)", lower=0)
        .check_range("RH", upper=80)
        .check_range("CO(GT)", lower=-200, upper=10)
        .df
    )
    rows = df.orderBy("Time").collect()
    assert [r["T_in_range"] for r in rows] == [True, True, False, False]
    assert [r["C6H6(GT)_in_range"] for r in rows] == [True, True, False, True]
    assert [r["RH_in_range"] for r in rows] == [True, True, True, False]
    # Raw data: the -200 code passes a lower bound of -200.
    assert [r["CO(GT)_in_range"] for r in rows] == [True, True, True, True]


def test_misfit_checks_leave_the_table_unchanged(export):
    assert export.check_range("Date", 0, 10).df.columns == export.df.columns
    assert export.check_levels("T", ["hot", "cold"]).df.columns == export.df.columns
    strict = Audit(export.df, strict=True)
    with pytest.raises(CheckError):
        strict.check_range("Date", 0, 10)


def test_levels_present_and_absent(export):
    df = export.check_levels("Date", ["3/10/2021", "3/11/2021", "3/12/2021"]).df
    seen = {r["Date"]: r["Date_in_levels"] for r in df.select("Date", "Date_in_levels").distinct().collect()}
    assert seen == {"3/10/2021": True, "3/11/2021": True, "4/7/2021": False}
    none = export.check_levels("Date", ["3/09/2001"]).df
    assert none.filter("Date_in_levels").count() == 0


def test_missing_after_cleaning_and_sample(export):
    cleaned = export.clean_sentinels(-200)
    df = cleaned.check_missing("NMHC(GT)").df
    first = df.orderBy(F.col("`NMHC(GT)`").asc_nulls_first(), "Time").select("NMHC(GT)_is_missing", "NMHC(GT)").first()
    assert first[0] is True and first[1] is None
    chained = cleaned.check_missing("T").check_range("T", 0, 35).df
    # Inference reads the time text as a timestamp, so rows are told apart by humidity.
    rows = {r["RH"]: (r["T_is_missing"], r["T_in_range"]) for r in chained.collect()}
    assert rows[90.5] == (True, None) and rows[54.0] == (False, False)


def test_summaries(export):
    assert export.get_min_max("T").first()["T_max"] == 41.9
    by_date = export.get_min_max("T", group_col="Date")
    assert by_date.count() == 3
    wide = export.get_min_max()
    assert wide.columns[:2] == ["CO(GT)_min", "CO(GT)_max"]
    grouped = export.get_min_max(group_col="Date")
    assert grouped.columns[0] == "Date" and grouped.count() == 3
    assert export.get_min_max("Date") is None
    counts = export.get_counts("Date").collect()
    assert [(r["Date"], r["count"]) for r in counts] == [("3/10/2021", 2), ("3/11/2021", 1), ("4/7/2021", 1)]
    assert export.get_counts("T") is None and export.get_counts("Date", "T") is None


def test_transform_keeps_chaining(export):
    out = export.transform(lambda df: df.filter(F.col("T") > 0)).check_missing("RH")
    assert out.df.count() == 3 and "RH_is_missing" in out.df.columns


def test_summaries_as_pandas(export):
    pdf = export.get_counts("Date", as_pandas=True)
    assert list(pdf.columns) == ["Date", "count"] and len(pdf) == 3
    mm = export.get_min_max("T", as_pandas=True)
    assert float(mm.loc[0, "T_max"]) == 41.9
