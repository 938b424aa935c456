"""Jobs over a folder of tables: each takes ``(spark, sf_dir)`` and returns its result.

They apply the operators of this package to whole tables and report ids,
counts and digests, so that results can be compared between runs.
"""

from __future__ import annotations

import os
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.llm import (
    benchmark_overlap,
    byte_bpe,
    chat_windows,
    jaccard_join,
    license_scan,
    merkle_manifest,
    personal_data,
    quality_model,
    quality_rules,
    ring_shards,
    token_counts,
    turn_repair,
)
from tabaudit.sources.tables import read_table

SHARDS = 40
TOKEN_LIMIT = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as counts and digests."""
    vocabulary = byte_bpe.read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, vocabulary, bytes_col="decoded").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.jaccard_components(read_table(spark, sf_dir, "documents"), words=4, percent=85)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is good, by its text and its site, and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source", "lang")
    model = quality_model.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind of what the exact rules find, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    base = F.filter("personal_data", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(_joined_spans(base).cast("binary"), 256).alias("base_sha256"),
        _joined_spans(F.col("personal_data")).alias("spans"),
    )


def report_chat_windows(turns: DataFrame) -> DataFrame:
    """Digests of all conversations in ``turns``, read back from their formatted windows."""
    windows = chat_windows.format_windows(turns)
    own = chat_windows.read_turns(F.col("text"), F.col("n_context"))
    read = windows.select(
        "conv_id",
        "window",
        "n_turns",
        F.length("text").cast("long").alias("chars"),
        F.array_join(F.transform(own, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(chat_windows.read_learned(F.col("text"), F.col("loss")), "").alias("learned"),
    )
    in_order = lambda name: F.array_join(F.array_sort(F.collect_list(F.struct("window", name)))[name], "")
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").cast("long").alias("n_turns"),
        in_order("turns").alias("turns"),
        in_order("learned").alias("learned"),
        F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.col("turns").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document, the two basic limits on them, and the verdict of the rule cascade."""
    docs = quality_rules.count_text(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    judged = quality_rules.apply_rules(docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "counts.*", "rejected").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("rejected")).alias("kept"),
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or nearly: one row for each document and item."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    matched = benchmark_overlap.match_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    return matched.select("doc_id", F.inline("benchmark_matches")).withColumnRenamed("item", "item_id")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4,096 tokens."""
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, model).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License texts in documents: one row for each document and license."""
    return license_scan.find_licenses(read_table(spark, sf_dir, "documents"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard and a slot for every document; row counts of shards differ by one at most."""
    placed = ring_shards.assign_shards(read_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def report_manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of ``doc_id, lang, leaf`` by language, and the check of every row as it was received.

    ``received_leaf`` is the digest of a row that has changed since, null for the others.
    """
    manifest = merkle_manifest.build_manifest(leaves, "leaf", "lang", "doc_id")
    folded = merkle_manifest.fold(F.coalesce("received_leaf", "leaf"), F.col("witness"))
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle_manifest.digest(F.array_join(merkle_manifest.siblings(F.col("witness")), "")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation whose ``conv_id`` is in ``conversations``, also of those without turns."""
    ordered, faults = turn_repair.find_faults(turns)
    plans = turn_repair.plan_repairs(faults)
    gaps = faults.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    parts = [
        conversations.select("conv_id"),
        gaps,
        plans.drop("pieces"),
        turn_repair.repaired_digests(turn_repair.apply_repairs(ordered, plans)),
    ]
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    # One shuffle brings the parts together, null ids included.
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        .groupBy("conv_id")
        .agg(
            *(F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts),
            F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
            F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
        )
    )
