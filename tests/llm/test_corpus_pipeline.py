"""The corpus pipeline on small tables with odd rows, and its first stage on labelled documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tabaudit.llm import byte_bpe
from tabaudit.sources.tables import read_table

# Columns beside those of the documents, named like ones that the stages use inside.
EXTRA = ["quality", "toxic", "id", "class", "root", "host", "path", "p", "key", "item_id", "spans", "chunk", "word", "piece_no"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)


def write_tables(spark, folder: str, docs: list[tuple], items: list[tuple]) -> str:
    rows = [(i, text, lang, source, None if text is None else len(text), *EXTRA) for i, text, lang, source in docs]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_whole_pipeline(spark, tmp_path, tokenizer_dir):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))
    first, item, long = prose(90), prose(40), prose(40_000)
    contact = f"{prose(30)} write to ann@example.org or call +49 30 1234 5678 {prose(30)}"  # made up for the test
    docs = [
        (0, first, "en", "a"),
        (1, first, "en", "b"),  # an exact copy
        (2, first + " end", None, "a"),  # a near copy
        (3, None, "en", None),
        (4, "", None, None),
        (5, " \n\t", "en", "a"),
        (6, f"{prose(50)} {item} {prose(50)}", "en", "a"),  # holds a benchmark item
        (7, contact, "en", "a"),
        (7, contact, "en", "a"),  # the same row again
        (8, long, "en", "a"),
        (None, prose(70), "en", "a"),
    ]
    folder = write_tables(spark, str(tmp_path), docs, [(1, item), (2, None), (None, "a b")])
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == [*read_table(spark, folder, "documents").columns, "token_ids"]
    rows = got.collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in rows) == [-1, 0, 3, 4, 5, 7, 8]
    by_id = {r.doc_id: r for r in rows}
    for i, text, _, _ in docs:
        if i in by_id and i != 7:
            assert by_id[i].text == text
    assert by_id[7].text == contact.replace("ann@example.org", "[EMAIL]").replace("+49 30 1234 5678", "[PHONE]")

    ranks = byte_bpe._ranks(byte_bpe.read_vocabulary(f"{tokenizer_dir}/byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in rows:
        assert [row[c] for c in EXTRA] == EXTRA
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")


def test_empty_tables(spark, tmp_path, tokenizer_dir):
    folder = write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.mark.parametrize("toxic", [0, 1])
def test_good_documents_stay(spark, sf01, toxic):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    kept = corpus_pipeline.keep_good_documents(spark, docs, sf01)
    assert kept.columns == docs.columns
    judged = labels.where((F.col("toxic") == toxic) & ((F.col("quality") == 1) | (F.col("toxic") == 1))).select("doc_id")
    share = kept.join(judged, "doc_id").count() / docs.join(judged, "doc_id").count()
    assert share < 0.2 if toxic else share > 0.95
