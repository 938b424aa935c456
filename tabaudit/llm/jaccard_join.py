"""Documents linked by the Jaccard similarity of their word shingles.

The join is a sparse product of the document-by-shingle matrix with its
transpose, cut into blocks that can hold similar documents at all:

1. Documents with equal shingle sets form a class; only classes are compared.
2. Shingle hashes are cut into ranges, so many that more of them hold
   shingles than two linked sets of that size can have differences.  At least
   one of these holds the same shingles in both, and its content is a key that
   both sets have.  The fullest ranges come first and only as many count as
   are needed, so that single common shingles are seldom keys and passages that
   many documents share seldom fill a range alone.
3. Classes with a common key fall into one cluster.  All linked pairs lie
   inside clusters.  In a large table chance keys can chain unlike classes into
   large clusters.  These are cut again, first by keys from other ranges, then by
   comparing parity sketches: a few bytes for each set that show most unlike
   sets to be unlike, and never linked ones.
4. A cluster's incidence matrix is multiplied row by row.  A row need not be
   compared once it is in the same component as all others, so a large group
   of near copies costs a few rows, not all pairs.  Clusters too large for one
   task are cut into blocks of rows, and every two blocks meet in one task.

No step emits all pairs of a group, and none drops or caps any.  Texts are sent
only where they are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabaudit.llm.components import connected_components
from tabaudit.llm.hash_bitmap import flag_possible
from tabaudit.llm.stored import stored, stored_table
from tabaudit.llm.words import WordHashes, mix


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for low in range(0, len(texts), 100):
        yield from map(np.unique, WordHashes(texts[low : low + 100]).shingles(words))


class RangeKeys:
    """Keys of shingle sets, of which any two linked sets have one in common.

    With similarity ``t``, sets of at most ``n / t`` shingles differ from one of
    ``n`` in ``n * (1 - t) / t`` at most.  The number of ranges depends on a
    size level, and a set has keys for its own level and for that of the
    largest set it can link to.  Of the ranges that hold shingles, one more than
    there can be differences are keys, the fullest first: the first one that
    two sets share has only differing ranges before it in either.  A set that by
    chance has too few such ranges also has the first ``n - ceil(t * n) + 1`` shingles as keys, of which two linked sets
    share one in any order of all shingles.

    Each ``family`` cuts the hashes into other ranges.
    """

    def __init__(self, percent: int, family: int = 0):
        self.percent, self.family, self.step = percent, family, max(1.5, 100 / percent)
        wanted = 1.12 * (100 - percent) / percent
        self.ranges = next((r / 100 for r in range(2, 200) if r / 100 * (1 - math.exp(-100 / r)) >= wanted), 2.0)

    def level(self, n: int) -> int:
        return math.ceil(math.log(n) / math.log(self.step) - 1e-9)

    def keys(self, found: np.ndarray) -> np.ndarray:
        """The keys of a sorted set."""
        n = len(found)
        if not n:
            return found
        if self.family:
            found = np.sort(mix(found + np.uint64(self.family)))
        out, needed, enough = [], n * (100 - self.percent) // self.percent + 1, True
        for level in sorted({self.level(n), self.level(n * 100 // self.percent)}):
            count = np.uint64(math.ceil(self.ranges * self.step**level) + 1)
            place = ((found >> np.uint64(32)) * count) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            salt = mix(place[first] + (np.uint64(level + 1) << np.uint64(40)))
            contents, held = mix(np.add.reduceat(found, first) ^ salt), np.diff(np.append(first, n))
            if len(contents) < needed:
                enough = False
            elif len(contents) > needed:
                rank = ((255 - np.minimum(held, 255)).astype(np.uint64) << np.uint64(56)) | (contents >> np.uint64(8))
                contents = contents[np.argpartition(rank, needed)[:needed]]
            out.append(contents)
        if not enough:
            out.append(mix(found[: n + (-self.percent * n) // 100 + 1]))
        return np.concatenate(out)


def set_digest(found: np.ndarray) -> int:
    """One number for a set; equal sets have equal numbers."""
    return int(mix(np.array([found.sum(dtype=np.uint64) ^ np.uint64(len(found))])).view(np.int64)[0])


def parity_sketches(found: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Sketches of a set, of which any two linked sets have one width in common.

    Each bit tells whether an odd number of shingles falls into its slot, so
    sets differ in at least as many shingles as their sketches in bits.  There
    are as many slots as shingles or up to twice as many; a set that can link
    to smaller ones with narrower sketches has one of that width, too.
    """
    words = lambda n: 1 << max(0, math.ceil(n / 64) - 1).bit_length()
    for width in sorted({words(len(found)), words(-(-len(found) * percent // 100))}):
        odd = np.bincount((found % np.uint64(64 * width)).astype(np.int64), minlength=64 * width) & 1
        yield np.packbits(odd.astype(np.uint8)).view(np.uint64)


def possible_links(left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of a left and a right row that connect all whose sketches allow a link."""
    columns, group, links = list(np.ascontiguousarray(right.T)), np.arange(len(right)), []
    for i, (sketch, size) in enumerate(zip(left, left_sizes, strict=True)):
        apart = np.zeros(len(right), np.int64)
        for column, bits in zip(columns, sketch, strict=True):
            apart += np.bitwise_count(column ^ bits)
        near = np.flatnonzero((100 + percent) * apart <= (100 - percent) * (size + right_sizes))
        groups, first = np.unique(group[near], return_index=True)
        links += [(i, j) for j in near[first].tolist()]
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return links


def linked_rows(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all rows connected by ``100 * intersection >= percent * union``.

    Each step multiplies one row of the incidence matrix with all others.  In
    the end every row outside the largest component has had its turn, so every
    pair is either compared or already connected.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams, row = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    order = np.argsort(grams, kind="stable")
    starts_run = np.concatenate([[True], grams[order][1:] != grams[order][:-1]])
    run_start = np.flatnonzero(starts_run)
    run_size = np.diff(np.append(run_start, len(grams)))
    column = np.empty(len(grams), np.int64)
    column[order] = np.cumsum(starts_run) - 1
    rows_by_column = row[order]
    first = np.concatenate([[0], np.cumsum(sizes)])
    popular = np.argsort(-np.add.reduceat(run_size[column], first[:-1]) / sizes, kind="stable")
    label, done, links = np.arange(m), np.zeros(m, bool), []
    while True:
        waiting = (~done & (label != np.bincount(label).argmax()))[popular]
        if not waiting.any():
            return links
        i = int(popular[waiting.argmax()])
        done[i] = True
        columns = column[first[i] : first[i + 1]]
        length = run_size[columns]
        at = np.repeat(run_start[columns] - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(rows_by_column[at], minlength=m)
        near = np.flatnonzero((100 * shared >= percent * (sizes[i] + sizes - shared)) & (label != label[i]))
        for other in near.tolist():
            if label[other] != label[i]:
                links.append((i, other))
                label[label == label[other]] = label[i]


def files_for(rows: DataFrame) -> int:
    """How many files hold a few numbers for each of ``rows``."""
    return max(1, math.ceil(rows.count() / 20_000))


def _rooted_classes(
    docs: DataFrame, id_col: str, text_col: str, words: int, percent: int, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Id, number of shingles and class of every row; member, least id and component of every class."""
    @pandas_udf("struct<n: int, class: long>")
    def profile(texts: pd.Series) -> pd.DataFrame:
        found = [(len(s), set_digest(s) if len(s) else None) for s in shingle_sets(texts.tolist(), words)]
        return pd.DataFrame({"n": [n for n, _ in found], "class": pd.array([c for _, c in found], dtype="Int64")})

    def clusters_within(texts: DataFrame, family: int) -> DataFrame:
        """``class, root`` of the clusters made by a family of keys in ``texts`` (``text, cluster``), inside each ``cluster``."""

        def key_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Keys with their class; a key repeated within 500 texts gives one row and links to its class."""
            of = RangeKeys(percent, family)
            for part in (batch.iloc[at : at + 500] for batch in batches for at in range(0, len(batch), 500)):
                inside = part["cluster"].to_numpy(np.int64).view(np.uint64)
                sets = zip(shingle_sets(part["text"].tolist(), words), inside, strict=True)
                found = {set_digest(s): of.keys(s) ^ cluster for s, cluster in sets if len(s)}
                if not found:
                    continue
                keys = np.concatenate(list(found.values()))
                owner = np.repeat(np.array(list(found), np.int64), list(map(len, found.values())))
                _, first, at = np.unique(keys, return_index=True, return_inverse=True)
                yield pd.DataFrame({"key": keys[first].view(np.int64), "class": owner[first], "other": owner[first]})
                linked = np.unique(np.stack([owner, owner[first][at]], axis=1)[owner != owner[first][at]], axis=0)
                own_key = mix(linked[:, 0].view(np.uint64) ^ mix(linked[:, 1].copy().view(np.uint64))).view(np.int64)
                yield pd.DataFrame({"key": own_key, "class": linked[:, 0], "other": linked[:, 1]})

        by_key = Window.partitionBy("key").orderBy("class")
        candidates = (
            texts.mapInPandas(key_rows, "key long, class long, other long")
            .select("class", "other", F.first("class").over(by_key).alias("first"))
            .select(F.col("class").alias("a"), F.when(F.col("class") != F.col("other"), F.col("other")).otherwise(F.col("first")).alias("b"))
        )
        return connected_components(candidates, files).withColumnRenamed("node", "class")

    def clusters_by_sketch(texts: DataFrame) -> DataFrame:
        """``class, root`` of what sketches leave together in ``texts`` (``text, cluster, sections``), inside each ``cluster``."""

        def sketch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in (batch.iloc[at : at + 500] for batch in batches for at in range(0, len(batch), 500)):
                rows = [
                    (set_digest(s), len(s), len(sketch), sketch.tobytes(), cluster, sections)
                    for s, cluster, sections in zip(shingle_sets(part["text"].tolist(), words), part["cluster"], part["sections"], strict=True)
                    for sketch in parity_sketches(s, percent)
                ]
                yield pd.DataFrame(rows, columns=["class", "n", "width", "sketch", "cluster", "sections"])

        def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop_duplicates("class")
            sides = [rows[rows["section"] == key[2][end]] for end in "ij"]
            bits = [np.frombuffer(b"".join(side["sketch"]), np.uint64).reshape(len(side), -1 if len(side) else 1) for side in sides]
            if not len(bits[0]) or not len(bits[1]):
                return pd.DataFrame({"a": [], "b": []}, dtype="int64")
            sizes = [side["n"].to_numpy(np.int64) for side in sides]
            at = np.array(possible_links(bits[0], sizes[0], bits[1], sizes[1], percent), np.int64).reshape(-1, 2)
            return pd.DataFrame({"a": sides[0]["class"].to_numpy()[at[:, 0]], "b": sides[1]["class"].to_numpy()[at[:, 1]]})

        every = F.transform(F.sequence(F.lit(0), F.col("sections") - 1), lambda j: F.struct(F.least(j, "section").alias("i"), F.greatest(j, "section").alias("j")))
        return connected_components(
            texts.mapInPandas(sketch_rows, "class long, n int, width int, sketch binary, cluster long, sections int")
            .withColumn("section", F.pmod(F.xxhash64("class"), F.col("sections")).cast("int"))
            .withColumn("pair", F.explode(every))
            .groupBy("cluster", "width", "pair")
            .applyInPandas(compare, "a long, b long"),
            files,
        ).withColumnRenamed("node", "class")

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rows with their shingle sets in place of texts, a few at a time: sets are larger than texts."""
        for rows in (batch.iloc[at : at + 200] for batch in batches for at in range(0, len(batch), 200)):
            sets = [s.view(np.int64) for s in shingle_sets(rows["text"].tolist(), words)]
            yield rows.drop(columns="text").assign(shingles=sets)

    def multiply(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("class")
        classes = rows["class"].to_numpy()
        links = linked_rows([np.asarray(s).view(np.uint64) for s in rows["shingles"]], percent)
        at = np.array(links, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": classes[at[:, 0]], "b": classes[at[:, 1]]})

    text = F.col(f"`{text_col}`")
    source = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    profiles = stored(source.select("id", "text_hash", profile("text").alias("p")).select("id", "text_hash", "p.*"))
    files = files_for(profiles)
    classes = (
        profiles.where("class is not null")
        .groupBy("class")
        .agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "text_hash")).alias("member"), F.min("id").alias("least_id"), F.min("n").alias("n"))
    )

    def texts_of(members: DataFrame) -> DataFrame:
        """``members`` with the text of each."""
        possible = flag_possible(source, "text_hash", members.select("member.text_hash"), "possible").where("possible").drop("possible")
        return possible.join(members, possible["id"].eqNullSafe(F.col("member.id")) & (possible["text_hash"] == F.col("member.text_hash")))

    size = F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks")
    clusters = clusters_within(source.select("text", F.lit(0).cast("long").alias("cluster")), 0)
    members = stored_table(clusters.join(classes.select("class", "member", "n"), "class").coalesce(files), "near-duplicate-members")
    # As many rows as are compared in seconds, and sketches no larger than a block of sets.
    sections = F.ceil(F.greatest(F.count("*") / 40_000, F.sum("n") / (32 * block_shingles))).cast("int").alias("sections")
    for cut in (lambda texts: clusters_within(texts, 1), clusters_by_sketch):
        large = members.groupBy("root").agg(size, sections).where("blocks > 1").drop("blocks")
        if large.isEmpty():
            break
        texts = texts_of(members.join(large, "root")).select("text", F.col("root").alias("cluster"), "sections")
        finer = cut(texts).join(members.drop("root"), "class")
        members = stored_table(members.join(large, "root", "left_anti").unionByName(finer).coalesce(files), "near-duplicate-members")
    blocks = members.groupBy("root").agg(size)
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(j, "block").alias("i"), F.greatest(j, "block").alias("j")))
    pairs = F.filter(others, lambda p: (p["i"] != p["j"]) | (F.col("blocks") == 1))
    placed = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    links = (
        texts_of(placed)
        .select("class", "root", "block", "blocks", "text")
        .mapInPandas(full_sets, "class long, root long, block int, blocks int, shingles array<long>")
        .select("class", "root", "shingles", F.explode(pairs).alias("pair"))
        .groupBy("root", "pair")
        .applyInPandas(multiply, "a long, b long")
    )

    components = connected_components(links, files).withColumnRenamed("node", "class")
    rooted = classes.select("class", "member", "least_id").join(components, "class", "left")
    return profiles, rooted.withColumn("root", F.coalesce("root", "class"))


def jaccard_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    block_shingles: int = 1_500_000,
) -> DataFrame:
    """For every row its id, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of
    ``words``-word shingles is ``percent`` hundredths or more; words are
    compared without regard to the case of ASCII letters.  ``component_id`` is
    the smallest id reachable by links.  A text with fewer words is one
    shingle.  Null texts and texts without words have no shingles, link to
    nothing and keep their own id.  Rows with equal ids and different texts
    are compared as different documents.

    ``block_shingles`` bounds the shingles of a block of rows; it does not
    change the result.
    """
    profiles, rooted = _rooted_classes(docs, id_col, text_col, words, percent, block_shingles)
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = rooted.join(least, "root").select("class", "component_id")
    return profiles.join(labels, "class", "left").select(
        F.col("id").alias(id_col),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def keep_representatives(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    block_shingles: int = 1_500_000,
) -> DataFrame:
    """One row of each component of :func:`jaccard_components`, with all columns.

    The smallest id stays (a null id only where there is no other), and one of
    several rows with equal id and text.  Texts without words all stay.
    """
    profiles, rooted = _rooted_classes(docs, id_col, text_col, words, percent, block_shingles)
    chosen = stored(rooted.groupBy("root").agg(F.min("member").alias("__chosen")).select("__chosen").coalesce(files_for(profiles)))
    # A text that occurs once and is chosen stays where it is; only the others are looked up.
    occurs = profiles.where("class is not null").select("text_hash", F.lit(1).alias("n"), F.lit(0).alias("chosen"))
    texts = occurs.unionByName(chosen.select("__chosen.text_hash", F.lit(0).alias("n"), F.lit(1).alias("chosen")))
    unsure = texts.groupBy("text_hash").agg(F.sum("n").alias("n"), F.max("chosen").alias("chosen")).where("n > 1 or chosen = 0").select("text_hash")
    text, has_words = F.col(f"`{text_col}`"), F.col(f"`{text_col}`").rlike(r"[^\x20\x09-\x0D]")
    hashed = flag_possible(docs.where(has_words).withColumn("__text_hash", F.xxhash64(text)), "__text_hash", unsure, "__unsure")
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("__chosen.id")) & (F.col("__text_hash") == F.col("__chosen.text_hash"))
    looked_up = hashed.where("__unsure").join(chosen, same, "left_semi").dropDuplicates([id_col, "__text_hash"])
    kept = hashed.where("not __unsure").unionByName(looked_up).drop("__text_hash", "__unsure")
    return kept.unionByName(docs.where(~has_words | text.isNull()))
