"""CSV loading, pandas round trips and the capped export to pandas."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabaudit.audit import Audit
from tabaudit.sources.csv import read_csv
from tabaudit.sources.pandas_io import ResultTooLarge, from_pandas, to_pandas


def test_csv_round_trip(spark, sf01, scratch):
    customer = spark.read.parquet(f"{sf01}/customer.parquet")
    customer.write.option("header", "true").csv(f"{scratch}/customer")
    back = read_csv(spark, f"{scratch}/customer").withColumn("c_custkey", F.col("c_custkey").cast("bigint"))
    back = back.select(*[F.col(c).cast(t) for c, t in customer.dtypes])
    assert back.count() == customer.count()
    assert back.exceptAll(customer).count() == 0


def test_blank_first_header_is_dropped(spark, scratch):
    # A made-up export in the shape pandas writes: a blank-named row index first.
    with open(f"{scratch}/a.csv", "w") as f:
        f.write(',Date,T,RH\n0,3/10/2021,11.5,NA\n1,3/11/2021,,40\n2,"3/12/2021",7.25,"1,5"\n')
    df = read_csv(spark, f"{scratch}/a.csv")
    assert df.columns == ["Date", "T", "RH"]
    types = dict(df.dtypes)
    assert types["T"] == "double" and types["RH"] == "string"
    rows = df.collect()
    assert rows[1]["T"] is None and rows[2]["RH"] == "1,5"


def test_csv_without_index_keeps_all_columns(spark, scratch):
    with open(f"{scratch}/b.csv", "w") as f:
        f.write("Date,T\n3/10/2021,1.0\n")
    assert read_csv(spark, f"{scratch}/b.csv").columns == ["Date", "T"]


def test_csv_with_schema_skips_inference(spark, scratch):
    with open(f"{scratch}/c.csv", "w") as f:
        f.write(",Date,T\n0,3/10/2021,1.0\n")
    df = read_csv(spark, f"{scratch}/c.csv", schema="_c0 int, Date string, T double")
    assert df.dtypes == [("Date", "string"), ("T", "double")]


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_pandas_missing_values_become_null(spark, arrow):
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    try:
        pdf = pd.DataFrame({"Unnamed: 0": [0, 1], "x": [1.5, float("nan")], "s": ["a", None], "t": [float("nan"), 2.0]})
        df = from_pandas(spark, pdf)
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.pyspark.enabled")
    assert df.columns == ["Unnamed: 0", "x", "s", "t"]
    assert rows[1]["x"] is None and rows[1]["s"] is None and rows[0]["t"] is None
    assert dict(df.dtypes)["x"] == "double"


def test_audit_from_pandas_min_max(spark):
    pdf = pd.DataFrame({"C6H6(GT)": [1.0, -200.0, 12.5], "Date": ["3/10/2021", "3/11/2021", None]})
    row = Audit.from_pandas(spark, pdf).get_min_max("C6H6(GT)").first()
    assert (row["C6H6(GT)_min"], row["C6H6(GT)_max"]) == (-200.0, 12.5)


def test_to_pandas_refuses_large_results(spark):
    with pytest.raises(ResultTooLarge):
        to_pandas(spark.range(11), max_rows=10)
    assert len(to_pandas(spark.range(10), max_rows=10)) == 10


def test_counts_round_trip_through_pandas(spark, sf001):
    from tabaudit.plans import air

    a = air.air_date_counts(spark, sf001)
    b = air.date_counts_round_trip(spark, sf001)
    assert b.schema == a.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pandas_api_read(spark, scratch):
    from tabaudit.sources.csv import read_csv_pandas_api

    with open(f"{scratch}/d.csv", "w") as f:
        f.write(",Date,T\n0,3/10/2021,1.0\n1,3/10/2021,3.0\n")
    psdf = read_csv_pandas_api(spark, f"{scratch}/d.csv")
    assert list(psdf.columns) == ["Date", "T"]
    assert math.isclose(float(psdf["T"].mean()), 2.0)
