"""Duplicates, versions, and the snapshot-based current table."""

from __future__ import annotations

import datetime as dt

from tabaudit.operators.dedup import distinct_rows, duplicate_keys, first_per_key, latest_per_key, version_report
from tabaudit.sources.snapshots import BucketTable

T0 = dt.datetime(2021, 3, 10, 12, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def deliveries(spark):
    rows = [
        (1, at(0), 5.0, "x"),
        (1, at(0), 5.0, "x"),  # exact copy
        (1, at(9), 5.1, "x"),  # corrected redelivery
        (2, at(1), float("nan"), None),
        (2, at(1), float("nan"), None),
        (2, at(4), float("nan"), "y"),  # NULL filled in
        (3, at(2), None, "z"),
    ]
    return spark.createDataFrame(rows, "id bigint, received_at timestamp, v double, s string")


def test_distinct_rows_treats_nan_and_null_as_equal(spark):
    assert distinct_rows(deliveries(spark)).count() == 5


def test_latest_and_first_delivery(spark):
    df = deliveries(spark)
    latest = {r["id"]: r for r in latest_per_key(df, "id", "received_at").collect()}
    first = {r["id"]: r for r in first_per_key(df, "id", "received_at").collect()}
    assert latest[1]["v"] == 5.1 and first[1]["v"] == 5.0
    assert latest[2]["s"] == "y" and first[2]["s"] is None
    assert latest_per_key(df, "id", "received_at").columns == df.columns


def test_version_report(spark):
    out = {r["id"]: r for r in version_report(deliveries(spark), "id", "received_at").collect()}
    assert set(out) == {1, 2}
    assert out[1]["n_versions"] == 2 and out[1]["changed_columns"] == ["v"]
    assert out[2]["changed_columns"] == ["s"]
    assert out[1]["first_received"] == at(0) and out[1]["last_received"] == at(9)


def test_version_report_prefilter_gives_the_same(spark):
    df = deliveries(spark)
    a = version_report(df, "id", "received_at")
    b = version_report(df, "id", "received_at", time_identifies_version=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_duplicate_keys(spark):
    out = duplicate_keys(deliveries(spark), ["id", "received_at"]).collect()
    assert sorted((r["id"], r["copies"]) for r in out) == [(1, 2), (2, 2)]


def test_latest_per_key_is_partially_aggregated(spark):
    plan = latest_per_key(deliveries(spark), "id", "received_at")._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_snapshot_merge_is_idempotent_and_split_invariant(spark, scratch):
    df = deliveries(spark)
    whole = latest_per_key(df, "id", "received_at")

    one = BucketTable(spark, f"{scratch}/one")
    one.merge(df, "id", "received_at")
    again = one.merge(df, "id", "received_at")
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0
    assert one.versions() == [0, 1]

    split = BucketTable(spark, f"{scratch}/split")
    ordered = df.orderBy("received_at").collect()
    for i, chunk in enumerate((ordered[:3], ordered[3:5], ordered[5:])):
        split.merge(spark.createDataFrame(chunk, df.schema), "id", "received_at", version=i)
    # replaying batch 1 after a restart leaves the table as it was
    split.merge(spark.createDataFrame(ordered[3:5], df.schema), "id", "received_at", version=1)
    final = split.current()
    assert final.exceptAll(whole).count() == 0 and whole.exceptAll(final).count() == 0


def test_upsert_job_equals_latest_per_id(spark, odd_dir):
    from tabaudit.plans import air

    merged = air.air_readings_upsert(spark, odd_dir, table_path=None)
    expected = air.current_readings(spark, odd_dir)
    assert merged.count() == expected.count() == merged.select("reading_id").distinct().count()
    assert merged.exceptAll(expected).count() == 0


def test_snapshot_ignores_a_half_written_version(spark, scratch):
    df = deliveries(spark)
    table = BucketTable(spark, f"{scratch}/t")
    table.merge(df.filter("id = 1"), "id", "received_at")
    # A merge that died before its commit leaves a folder without _SUCCESS.
    df.limit(1).write.parquet(f"{table.version_path(1)}/{BucketTable.COLUMN}=0-of-32")
    (spark.sparkContext._jvm.java.io.File(f"{table.version_path(1)}/_SUCCESS")).delete()
    assert table.versions() == [0]
    merged = table.merge(df.filter("id = 2"), "id", "received_at")
    assert table.versions() == [0, 1]
    assert sorted(r["id"] for r in merged.collect()) == [1, 2]


def test_snapshot_merges_equal_one_merge(spark, scratch):
    df = deliveries(spark)
    whole = latest_per_key(df, "id", "received_at")
    base = spark.range(100, 140).selectExpr("id", "timestamp'2021-03-10 12:00:00' AS received_at", "1.0 AS v", "'b' AS s")
    whole = latest_per_key(df.unionByName(base), "id", "received_at")
    for name in ("a", "b"):
        table = BucketTable(spark, f"{scratch}/{name}")
        table.merge(df.filter("id = 1").unionByName(base), "id", "received_at")
        table.merge(df.filter("id <> 1 OR v = 5.1"), "id", "received_at")
        out = table.current()
        assert out.exceptAll(whole).count() == 0 and whole.exceptAll(out).count() == 0


def test_merge_leaves_untouched_buckets_alone(spark, scratch):
    table = BucketTable(spark, f"{scratch}/t", buckets=16)
    rows = spark.range(200).selectExpr("id", "timestamp'2021-03-10 12:00:00' AS received_at", "'old' AS v")
    table.merge(rows, "id", "received_at")
    before = table.bucket_paths()
    merged = BucketTable(spark, f"{scratch}/t", buckets=5).merge(rows.where("id = 7").selectExpr("id", "received_at + interval 1 day AS received_at", "'new' AS v"), "id", "received_at")
    after = table.bucket_paths()
    assert len(before) == 16 and sum(before[b] != after[b] for b in after) == 1
    assert merged.count() == 200 and [r.id for r in merged.where("v = 'new'").collect()] == [7]
    first = table.merge(rows.where("id = 7"), "id", "received_at", latest=False)
    assert first.where("v = 'new'").count() == 0


def test_merge_of_nothing(spark, scratch):
    table = BucketTable(spark, f"{scratch}/t")
    assert table.merge(deliveries(spark).limit(0), "id", "received_at").count() == 0
    assert table.current() is None and table.versions() == [0]
