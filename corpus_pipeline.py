"""From raw documents to token ids: the corpus operators in the order in which a corpus is cleaned.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last adds their token ids.  Between
stages the documents are written as Parquet, so a failure repeats one stage at
most.  ``sf_dir`` holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.llm import benchmark_overlap, byte_bpe, jaccard_join, personal_data, quality_model
from tabaudit.llm.queries import tokenizer_file
from tabaudit.llm.stored import stored_table
from tabaudit.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    model = quality_model.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_model.score_quality(docs, model, score_col="__quality")
    return scored.where(F.col("__quality") >= 0.5).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by 5-word shingles at a similarity of 0.8 or more.

    The one with the smallest id stays.  Rows that repeat this id differ in
    nothing a group needs, so one of them stays.  Documents without words
    belong to no group and stay.
    """
    return jaccard_join.keep_representatives(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    matched = benchmark_overlap.match_benchmark(docs, read_table(spark, sf_dir, "benchmark"), matches_col="__matches")
    return matched.where(F.size("__matches") == 0).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs), spans_col="__spans")
    redacted = personal_data.redact(found, spans_col="__spans")
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, as little-endian unsigned 32-bit integers."""
    vocabulary = byte_bpe.read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, vocabulary)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", redact_personal_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_table(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
