"""The quality classifier on labelled documents that it was not fitted on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabaudit.llm.quality_model import fit_quality, score_quality, site_shifts
from tabaudit.sources.tables import read_table


def test_held_out_accuracy(spark, sf01):
    data = sf01.replace("sf0.01", "sf0.1")
    docs, labels = read_table(spark, data, "documents"), read_table(spark, data, "labels")
    half = F.pmod(F.hash("doc_id"), F.lit(2))
    scored = score_quality(docs, fit_quality(docs, labels.where(half == 0)))
    assert scored.columns == [*docs.columns, "quality_score"] and scored.count() == docs.count()
    kept = {
        (r.bad, r.toxic): r.kept
        for r in scored.join(labels.where(half == 1), "doc_id")
        .groupBy((F.col("quality") == 0).alias("bad"), "toxic")
        .agg(F.avg((F.col("quality_score") >= 0.5).cast("int")).alias("kept"))
        .collect()
    }
    assert kept[False, 0] > 0.98 and kept[True, 0] < 0.1 and kept[False, 1] < 0.2


def test_sites_shrink_toward_host_and_all(spark):
    rows = [("good", "a", 0.9)] * 400 + [("bad", "a", 0.1)] * 400 + [("bad", "new", 0.9)] + [(None, None, 0.5)]
    shift = {(r.host, r.path): r["shift"] for r in site_shifts(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert shift["good", "a"] > 1 and shift["bad", "a"] < -1
    assert shift["bad", "a"] < shift["bad", "new"] < 0 and abs(shift[None, None]) < 0.1


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "en"), (1, "", "s", None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = fit_quality(docs, labels)
    assert [r.quality_score for r in score_quality(docs, model).collect()] == pytest.approx([0.5, 0.5])
    assert score_quality(docs.limit(0), model).collect() == []
