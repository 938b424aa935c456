"""Document quality from a classifier and from what its site is like.

The classifier sees counts of a text (words, symbols, repetition, letter case)
and how many of its words are telling: words far more frequent in labelled bad
documents than chance allows for any word of the vocabulary.

Sites correct the classifier by hierarchical empirical Bayes.  The mean score
of a host is shrunk toward the mean of all documents, and that of a path
toward its host's, the more the fewer documents there are; how much follows
from the spread of the hosts.  The result moves a document's log-odds.  Site
means are grouped aggregates over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabaudit.llm.boosting import BoostedTrees
from tabaudit.llm.quality_rules import text_counts
from tabaudit.llm.stored import stored_table
from tabaudit.llm.words import WordHashes


class QualityModel(NamedTuple):
    """Hashes of the telling words, sorted, and trees that score good documents high."""

    telling: np.ndarray
    trees: BoostedTrees


def features(texts: list[str | None], telling: np.ndarray) -> np.ndarray:
    """One row for each text."""
    counts, words = text_counts(texts), WordHashes(texts, marks=False)
    known = np.zeros(len(words.hashes) + 1, np.int64)
    if len(telling):
        at = np.minimum(np.searchsorted(telling, words.hashes), len(telling) - 1)
        known[1:] = np.cumsum(telling[at] == words.hashes)
    n = np.maximum(counts["n_words"].to_numpy(), 1)
    upper = np.concatenate([[0], np.cumsum((words.data >= 65) & (words.data <= 90))])[words.byte_first]
    marks = np.concatenate([[0], np.cumsum(words.data == ord("!"))])[words.byte_first]
    return np.stack(
        [
            known[words.first[1:]] - known[words.first[:-1]],
            np.log(n),
            counts["word_chars"] / n,
            counts["n_symbols"] / n,
            counts["n_repeat_words"] / n,
            counts["n_dup_lines"],
            np.diff(upper) / np.maximum(counts["word_chars"], 1),
            np.diff(marks) / n,
        ],
        axis=1,
    ).astype(float)


def telling_words(labelled: DataFrame, text_col: str, bad_col: str, vocabulary_bits: float = 20) -> np.ndarray:
    """Hashes of words found in bad documents more often than chance explains.

    The log-likelihood ratio of a word's document counts must exceed what the
    best of ``2 ** vocabulary_bits`` unrelated words would reach, and most
    documents with the word must be bad.
    """

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = WordHashes(batch["text"].tolist(), marks=False)
            for i, bad in enumerate(batch["bad"]):
                found = np.unique(words.hashes[words.first[i] : words.first[i + 1]])
                yield pd.DataFrame({"word": found.view(np.int64), "bad": int(bad)})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(bad_col).cast("int").alias("bad"))
    n, n_bad = rows.agg(F.count("bad"), F.coalesce(F.sum("bad"), F.lit(0))).first()
    if not 0 < n_bad < n:
        return np.zeros(0, np.uint64)
    base = n_bad / n
    counted = rows.mapInPandas(distinct, "word long, bad int").groupBy("word").agg(F.sum("bad").alias("b"), F.count("bad").alias("n"))
    share = F.col("b") / F.col("n")
    ratio = F.col("b") * F.log(share / base) + F.when(share < 1, (F.col("n") - F.col("b")) * F.log((1 - share) / (1 - base))).otherwise(0)
    chosen = counted.where((F.col("b") >= 3) & (share > (1 + base) / 2) & (ratio > (vocabulary_bits + 4) * np.log(2) / 2))
    return np.sort(np.array([row.word for row in chosen.select("word").collect()], np.int64).view(np.uint64))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 20_000,
) -> QualityModel:
    """Fit the classifier on at most ``sample_rows`` labelled documents.

    ``labels`` has ``quality`` (1: good) and ``toxic`` (1: toxic) by id; good
    documents are those of quality that are not toxic.  Rows with a null label
    are left out.  Without labels every document scores one half.
    """
    toxic, good = F.col("toxic") == 1, (F.col("quality") == 1) & (F.col("toxic") == 0)
    known = labels.where(F.col("quality").isNotNull() & F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
    sample = (
        known.groupBy(F.col(id_col).alias("__id"))
        .agg(F.max(toxic).alias("__toxic"), F.min(good).alias("__good"))
        .orderBy(F.xxhash64("__id"))
        .limit(sample_rows)
    )
    labelled = (
        docs.join(F.broadcast(sample), F.col(id_col) == F.col("__id"))  # bounded by sample_rows
        .select(F.col(text_col).alias("text"), F.col("__toxic").alias("toxic"), F.col("__good").alias("good"))
    )
    telling = telling_words(labelled, "text", "toxic")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"x": list(features(batch["text"].tolist(), telling)), "good": batch["good"]})

    found = labelled.mapInPandas(rows, "x array<double>, good boolean").collect()
    found = sorted((tuple(row.x), row.good) for row in found)  # the fit does not depend on task order
    x = np.array([f[0] for f in found], float).reshape(len(found), len(found[0][0]) if found else 0)
    return QualityModel(telling, BoostedTrees(x, np.array([f[1] for f in found], float)))


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def site_shifts(scored: DataFrame) -> DataFrame:
    """By ``host`` and ``path``: how far its shrunk mean of ``p`` lies from that of all rows, in log-odds."""
    paths = scored.groupBy("host", "path").agg(F.count("p").alias("n"), F.sum("p").alias("s"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    total = hosts.agg((F.sum("host_s") / F.sum("host_n")).alias("mean"), F.sum("host_n").alias("all_n"), F.count(F.lit(1)).alias("n_hosts"))
    mean, noise = F.col("mean"), F.col("mean") * (1 - F.col("mean"))
    spread = (
        hosts.join(F.broadcast(total))  # one row
        .groupBy("mean", "all_n", "n_hosts")
        .agg((F.sum(F.col("host_n") * (F.col("host_s") / F.col("host_n") - mean) ** 2) / F.col("all_n")).alias("between"))
        .withColumn("between", F.greatest(F.col("between") - noise * F.col("n_hosts") / F.col("all_n"), noise / 10_000))
        .select("mean", F.greatest(noise / F.col("between") - 1, F.lit(10.0)).alias("strength"))
    )
    host_mean = (F.col("host_s") + F.col("strength") * mean) / (F.col("host_n") + F.col("strength"))
    path_mean = (F.col("s") + F.col("strength") * host_mean) / (F.col("n") + F.col("strength"))
    return (
        paths.join(hosts.withColumnRenamed("host", "of_host"), F.col("host").eqNullSafe(F.col("of_host")))
        .join(F.broadcast(spread))
        .select("host", "path", (_logit(path_mean) - _logit(mean)).alias("shift"))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    host_col: str = "source",
    path_col: str = "lang",
    score_col: str = "quality_score",
) -> DataFrame:
    """``docs`` with the probability that a document is good, given its text and site.

    Null and empty texts are scored as texts without words, and a null host or
    path is a site like any other.  Every row gives one row with its columns;
    one already named ``score_col`` is replaced.
    """

    @pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            parts = [model.trees.probability(features(batch.iloc[at : at + 100].tolist(), model.telling)) for at in range(0, len(batch), 100)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    own = probability(F.col(f"`{text_col}`"))
    sites = stored_table(site_shifts(docs.select(F.col(host_col).alias("host"), F.col(path_col).alias("path"), own.alias("p"))), "site-quality")
    sites = sites.select(F.col("host").alias("__host"), F.col("path").alias("__path"), F.col("shift").alias("__shift"))
    same_site = F.col(host_col).eqNullSafe(F.col("__host")) & F.col(path_col).eqNullSafe(F.col("__path"))
    odds = _logit(F.col("__own")) + F.coalesce("__shift", F.lit(0.0))
    return (
        docs.drop(score_col)
        .withColumn("__own", own)
        .join(sites, same_site, "left")
        .withColumn(score_col, 1 / (1 + F.exp(-odds)))
        .drop("__own", "__host", "__path", "__shift")
    )
