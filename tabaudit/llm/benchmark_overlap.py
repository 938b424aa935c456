"""Finding benchmark items inside documents.

Windows of a document as long as an item are compared with the item by
SimHash, and the similar ones by their weighted word shingles:

1. A window of the required similarity shares most of its shingles with one
   item.  A bitmap of all item shingles counts how many a window can share,
   and windows below that bound need no fingerprint.
2. The fingerprints have 64 bits in eight blocks.  Two that differ in at most
   23 bits agree in one block up to two bits, and each block's table lists the
   items within two bits of every value.  No fingerprint within 23 bits is
   missed, and windows of the required similarity hardly ever lie farther apart.
3. For these pairs the exact similarity is the sum of the smaller over the sum
   of the larger numbers of occurrences of each shingle.

Benchmark items are a stated query set: they are passed to the tasks in blocks
of bounded size, and each block is held against all documents.  Long texts are
searched in overlapping slices, so that memory doesn't grow with their windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabaudit.llm.words import WordHashes

RADIUS = 23
MATCHES = "array<struct<item: long, similarity: double, start_word: long>>"
_BITS = 1 << 22
_SLICE = 1 << 16
_PAIRS = 1 << 22
_NEAR_BYTES = np.array([[bin(a ^ b).count("1") <= 2 for b in range(256)] for a in range(256)])
_ONES = np.array([bin(a).count("1") for a in range(256)], np.uint8)


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """For every number of leading words, how often each bit is set rather than not."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger occurrence counts of all shingles."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(part, minlength=len(values)) for part in (at[: len(a)], at[len(a) :]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Benchmark items by length, with their shingles and fingerprints."""

    def __init__(self, items: list[tuple[int, str]], words: int):
        hashed = WordHashes([text for _, text in items])
        self.words, self.groups, self.short = words, {}, {}
        self.bitmap = np.zeros(_BITS, bool)
        for i, shingles in enumerate(hashed.shingles(words)):
            own = hashed.hashes[hashed.first[i] : hashed.first[i + 1]]
            if len(own) < words:
                for shingle in shingles:
                    self.short.setdefault(int(shingle), []).append(items[i][0])
                continue
            self.bitmap[(shingles % np.uint64(_BITS)).astype(np.int64)] = True
            self.groups.setdefault(len(own), []).append((items[i][0], shingles, np.packbits(_bit_sums(own)[-1] > 0)))
        # near[length][block, value, item]: the item's block is within two bits of the value.
        self.prints = {size: np.array([p for _, _, p in group]) for size, group in self.groups.items()}
        self.near = {size: np.stack([_NEAR_BYTES[:, p[:, b]] for b in range(8)]) for size, p in self.prints.items()}

    def matches(self, hashes: np.ndarray, shingles: np.ndarray, least: float) -> list[tuple[int, float, int]]:
        """The items with a similar window: id, best similarity and the window's first word."""
        if len(hashes) < self.words:
            return sorted((item, 1.0, 0) for shingle in shingles for item in self.short.get(int(shingle), []))
        best: dict[int, tuple[float, int]] = {}
        longest = max(self.groups, default=0)
        for low in range(0, len(hashes), _SLICE):
            high = low + _SLICE + longest
            self._search(hashes[low:high], shingles[low : high - self.words + 1], least, len(hashes), low, best)
        return [(item, *found) for item, found in sorted(best.items())]

    def _search(self, hashes: np.ndarray, shingles: np.ndarray, least: float, total: int, low: int, best: dict[int, tuple[float, int]]) -> None:
        """Add the matches of a slice, which begins at word ``low`` of a text of ``total`` words."""
        known = self.bitmap[(shingles % np.uint64(_BITS)).astype(np.int64)]
        if not known.any():
            return
        shared = np.concatenate([[0], np.cumsum(known)])
        sums = None
        for size, group in self.groups.items():
            length = min(size, total)
            n = length - self.words + 1
            if length > len(hashes):
                continue
            starts = np.flatnonzero(shared[n:] - shared[:-n] >= math.ceil(least * (size - self.words + 1) - 1e-9))
            if not len(starts):
                continue
            sums = _bit_sums(hashes) if sums is None else sums
            at_once = max(1, _PAIRS // len(group))
            for first in range(0, len(starts), at_once):
                start = starts[first : first + at_once]
                prints = np.packbits(sums[start + length] - sums[start] > 0, axis=1)
                found = np.zeros((len(start), len(group)), bool)
                for block in range(8):
                    found |= self.near[size][block, prints[:, block]]
                w, g = np.nonzero(found)
                distance = np.zeros(len(w), np.uint8)
                for block in range(8):
                    distance += _ONES[prints[w, block] ^ self.prints[size][g, block]]
                close = distance <= RADIUS
                for i, j in zip(w[close], g[close], strict=True):
                    item, wanted, _ = group[j]
                    similarity = weighted_similarity(shingles[start[i] : start[i] + n], wanted)
                    if similarity >= least and similarity > best.get(item, (0.0, 0))[0]:
                        best[item] = (similarity, low + int(start[i]))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> Iterator[list[tuple[int, str]]]:
    rows = benchmark.select(F.col(f"`{item_col}`").cast("long"), F.col(f"`{text_col}`")).where(f"`{text_col}` is not null and `{item_col}` is not null")
    items = (tuple(row) for row in rows.toLocalIterator())
    while block := list(islice(items, size)):
        yield block


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    matches_col: str = "benchmark_matches",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    block_items: int = 2_000,
) -> DataFrame:
    """``docs`` with the benchmark items that each whole text contains, exactly or nearly.

    ``matches_col`` lists item, similarity and first word of the best window,
    by item; it is empty for null, empty and clean texts.  A document shorter
    than an item is one window.  An item of fewer than ``words`` words proves
    nothing inside a longer text; it matches documents that equal it word for
    word.  Items without id, text or words are left out.  Every row gives one
    row with its columns; one already named ``matches_col`` is replaced.
    """

    def search(items: list[tuple[int, str]]):
        @pandas_udf(MATCHES)
        def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(items, words)
            for batch in texts:
                rows = []
                for low in range(0, len(batch), 500):
                    hashed = WordHashes(batch.iloc[low : low + 500].tolist())
                    for i, shingles in enumerate(hashed.shingles(words)):
                        own = hashed.hashes[hashed.first[i] : hashed.first[i + 1]]
                        hits = index.matches(own, shingles, similarity) if len(shingles) else []
                        rows.append([dict(zip(("item", "similarity", "start_word"), hit, strict=True)) for hit in hits])
                yield pd.Series(rows, dtype=object)

        # Marked so that Spark never repeats the search for a filter on its result.
        return found.asNondeterministic()(F.col(f"`{text_col}`"))

    columns = [search(block) for block in _blocks(benchmark, item_col, item_text_col, block_items)]
    return docs.withColumn(matches_col, F.array_sort(F.concat(F.array().cast(MATCHES), *columns)))
