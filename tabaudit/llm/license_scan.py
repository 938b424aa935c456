"""License texts inside documents, found by MinHash bands and confirmed exactly.

Documents are cut into overlapping windows of words, for each class of template
lengths so that a template always lies in one window whole.  A window and a
template that share a band value are compared: the template is found when the
window contains the required share of its word shingles, and all of the words
that tell it from its neighbours, such as its version.

Each band is one minimum of the shingles' hashes under its own seed, and the
number of bands follows from the smallest similarity that a window with the
template can have, so that ``miss`` bounds the chance to overlook one.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabaudit.llm.license_texts import LICENSE_TEXTS, TELLING_WORDS

NOT_WORD = r"[^\p{L}\p{N}]+"
SLICE = 1 << 13  # words


def template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def length_class(n_words: int) -> int:
    """The next power of two, 8 at least."""
    return max(8, 1 << (n_words - 1).bit_length())


def anchor_words(words: list[str], shingle: int, containment: float) -> set[str]:
    """Words, longest first, without one of which no text contains the required share of shingles."""
    left = {tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)}
    total, anchors = len(left), set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(left) < containment * total:
            break
        if any(word in s for s in left):
            anchors.add(word)
            left = {s for s in left if word not in s}
    return anchors


def bands_needed(size: int, shingle: int, containment: float, miss: float) -> int:
    """Bands of one minimum that miss a template of the class with a chance of ``miss`` at most."""
    fewest = max(shingle, size // 2 + 1 if size > 8 else shingle) - shingle + 1
    shared = math.ceil(containment * fewest)
    similarity = shared / (size + size // 2 - shingle + 1 + fewest - shared)
    return math.ceil(math.log(miss) / math.log(1 - similarity))


def _shingles(words: Column, shingle: int) -> Column:
    """Distinct hashes of the word shingles of an array of words; none if it is shorter."""
    starts = F.sequence(F.lit(1), F.size(words) - shingle + 1)
    hashed = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, shingle), " ")))
    return F.when(F.size(words) >= shingle, F.array_distinct(hashed)).otherwise(F.array().cast("array<long>"))


def _bands(shingles: Column, seeds: Column) -> Column:
    return F.transform(seeds, lambda seed: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, seed))))


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEXTS,
    telling: Mapping[str, list[str]] = TELLING_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    containment: float = 0.8,
    miss: float = 0.001,
) -> DataFrame:
    """``id, license, containment, first_word`` for every license text in a document.

    Words are runs of letters and digits, compared in lower case.  Of several
    places in the documents of one id, the best and then the first is given, so
    repeated rows give one result.  Null and empty texts have no license.
    Templates must have ``shingle`` words at least, and ``telling`` lists runs
    of exactly so many words that a place must have to count as the license.
    Long texts are cut into overlapping slices before their windows are made.
    """
    spark = docs.sparkSession
    rows, anchors = [], {}
    for name, text in templates.items():
        words = template_words(text)
        if len(words) < shingle:
            raise ValueError(f"{name}: a template needs {shingle} words")
        runs = [template_words(run) for run in telling.get(name, [])]
        if any(len(run) != shingle for run in runs):
            raise ValueError(f"{name}: telling words come in runs of {shingle}")
        size = length_class(len(words))
        rows.append((name, size, words, runs))
        anchors.setdefault(size, set()).update(anchor_words(words, shingle, containment))
    rng = random.Random(11)
    seeds = {size: [rng.getrandbits(63) for _ in range(bands_needed(size, shingle, containment, miss))] for size in anchors}
    seeds_of = lambda size: F.array(*map(F.lit, seeds[size]))

    # Documents without any anchor word can't contain a template.
    any_anchor = "|".join(sorted(set().union(*anchors.values())))
    text = F.lower(F.col(f"`{text_col}`"))
    found = docs.where(text.rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{any_anchor})(?![\p{{L}}\p{{N}}])")).select(
        F.col(f"`{id_col}`").alias("id"), F.filter(F.split(text, NOT_WORD), lambda w: w != "").alias("words")
    )
    overlap = 2 * max(anchors)  # the longest window
    slices = F.transform(
        F.sequence(F.lit(0), F.size("words"), F.lit(SLICE)), lambda p: F.struct(p.alias("from"), F.slice("words", p + 1, SLICE + overlap).alias("words"))
    )
    found = found.select("id", F.inline(slices))

    def windows(size: int) -> Column:
        step, anchored = size // 2, F.array(*map(F.lit, sorted(anchors[size])))
        starts = F.sequence(F.lit(0), F.least(F.size("words"), F.lit(SLICE - 1)), F.lit(step))
        cut = F.transform(starts, lambda p: F.struct(F.lit(size).alias("size"), (F.col("from") + p).alias("at"), F.slice("words", p + 1, size + step).alias("words")))
        return F.filter(cut, lambda w: F.arrays_overlap(w["words"], anchored))

    def with_bands(df: DataFrame) -> DataFrame:
        """One row for each band of each row's shingles."""
        signature = F.lit(None).cast("array<long>")
        for size in seeds:
            signature = F.when(F.col("size") == size, _bands(F.col("shingles"), seeds_of(size))).otherwise(signature)
        return df.select("*", F.posexplode(signature).alias("band", "value"))

    wanted = with_bands(
        spark.createDataFrame(rows, "license string, size int, words array<string>, runs array<array<string>>").select(
            "license",
            "size",
            _shingles(F.col("words"), shingle).alias("shingles"),
            F.flatten(F.transform("runs", lambda run: _shingles(run, shingle))).alias("telling"),
        )
    ).withColumnRenamed("shingles", "wanted")
    cut = found.select("id", F.inline(F.concat(*[windows(size) for size in sorted(anchors)])))
    retrieved = (
        with_bands(cut.select("id", "size", "at", _shingles(F.col("words"), shingle).alias("shingles")))
        .join(F.broadcast(wanted), ["size", "band", "value"])  # as small as the templates
        .withColumn("share", F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted"))
        .where((F.col("share") >= containment) & (F.size(F.array_except("telling", "shingles")) == 0))
    )
    best = F.max(F.struct("share", (-F.col("at")).alias("at")))
    return (
        retrieved.groupBy("id", "license")
        .agg(best.alias("best"))
        .select(F.col("id").alias(id_col), "license", F.col("best.share").alias("containment"), (-F.col("best.at")).alias("first_word"))
    )
