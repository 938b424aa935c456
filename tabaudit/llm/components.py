"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabaudit.llm.stored import stored


NODES_AT_ONCE = 50_000


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links, some batches at a time, replaced by one from every node to the smallest that these connect it to."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (up := root.setdefault(node, node)) != node:
            root[node] = node = root[up]
        return node

    def found() -> pd.DataFrame:
        nodes = [node for node in root if root[node] != node]
        links = pd.DataFrame({"a": nodes, "b": [find(node) for node in nodes]}, dtype="int64")
        root.clear()
        return links

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        if len(root) > NODES_AT_ONCE:
            yield found()
    yield found()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, files: int) -> DataFrame:
    """``node, root`` for every node with a link to another; ``root`` is its component's smallest node.

    ``links`` has columns ``a`` and ``b`` of type long.  What a batch of links
    connects is joined up at once.  Then links move in turns to the smallest
    neighbour until every node points at its root, which takes a number of
    turns logarithmic in the length of the longest chain.
    Each turn is a grouped minimum and a join, and no component is gathered in
    one task.

    Each turn writes ``files`` files, however many partitions a shuffle has.  On
    some file systems Hadoop starts a process for every file, which for an
    instant counts as much memory as the executor that starts it.
    """
    stars = "a long, b long"
    found = links.where(F.col("a") != F.col("b")).select("a", "b").mapInPandas(_stars, stars).distinct()
    edges = stored(found.coalesce(files).mapInPandas(_stars, stars))
    before = None
    while (state := _state(edges)) != before:
        before = state
        # Larger neighbours move to the smallest neighbour of each node ...
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # ... and then the smaller ones do.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().coalesce(files))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
