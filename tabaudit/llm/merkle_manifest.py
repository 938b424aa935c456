"""A hash-tree manifest of a dataset: one root, and a witness for every row.

Rows are leaves.  The leaves of one group form a tree in their order, and the
groups' roots form the tree above.  On each level every two neighbours become
the hash of both, and a last one without a neighbour the hash of itself.

Witnesses are built while leaves are appended.  A full subtree stays open, with
a partial witness for each leaf below it, until its sibling is complete; then
both sides' witnesses get the other's digest.  Leaves are dealt out in aligned
blocks of a fixed size, which are appended in parallel.  The roots of the blocks
are leaves of the next layer, where the same work goes on, and what they
collect there continues the witnesses of the leaves below.  No task sees more
than one block, and the number of layers grows with the logarithm of the rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabaudit.llm.ordered import in_order, ranked
from tabaudit.llm.stored import stored

LEVELS = 12  # a block holds 2 ** LEVELS leaves
LEFT, RIGHT, NONE = "<", ">", "-"  # where a sibling stands


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts' UTF-8 text, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row's values, each with its length in bytes before it, or ``-`` for null."""

    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, columns))


class OpenSubtrees:
    """Appends leaves one by one; ``witness[level][leaf]`` is the sibling met on that level."""

    def __init__(self, leaves: int):
        self.witness = np.full((LEVELS, leaves), NONE, object)
        self.open: list[tuple[int, int, str]] = []  # level, first leaf, digest
        self.size = 0

    def _join(self) -> None:
        level, middle, right = self.open.pop()
        _, first, left = self.open.pop()
        self.witness[level, first:middle] = RIGHT + right
        self.witness[level, middle : self.size] = LEFT + left
        self.open.append((level + 1, first, hashlib.sha256((left + right).encode()).hexdigest()))

    def _join_complete(self) -> None:
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()

    def append(self, leaf: str) -> None:
        self.open.append((0, self.size, leaf))
        self.size += 1
        self._join_complete()

    def close(self, height: int) -> str:
        """Lift what has no sibling until one subtree of ``height`` is left; returns its root."""
        while len(self.open) > 1 or self.open[0][0] < height:
            level, first, alone = self.open.pop()
            self.open.append((level + 1, first, hashlib.sha256(alone.encode()).hexdigest()))
            self._join_complete()
        return self.open[0][2]


def _grow(nodes: DataFrame) -> DataFrame:
    """Append ``node, rank, total, group`` in blocks: each node's ``witness`` in its block, and the block's ``root``."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        tree, total = OpenSubtrees(len(rows)), int(rows["total"].iloc[0])
        for node in rows["node"]:
            tree.append(node)
        height = min(LEVELS, (total - 1).bit_length())
        root = tree.close(height)
        blocks = -(-total // (1 << LEVELS))
        return rows[["group", "rank"]].assign(blocks=blocks, root=root, witness=list(tree.witness[:height].T))

    schema = f"group {nodes.schema['group'].dataType.simpleString()}, rank long, blocks long, root string, witness array<string>"
    return stored(nodes.select("group", "rank", "total", "node").groupBy("group", F.shiftright("rank", LEVELS)).applyInPandas(block, schema))


def _trees(nodes: DataFrame) -> DataFrame:
    """``group, rank, root, witness`` for every node of ``group, rank, total, node``: one tree for each group."""
    grown = _grow(nodes)
    if grown.where("blocks > 1").isEmpty():
        return grown.select("group", "rank", "root", "witness")
    above = grown.where(F.col("rank") % (1 << LEVELS) == 0).select(
        "group", F.shiftright("rank", LEVELS).alias("rank"), F.col("blocks").alias("total"), F.col("root").alias("node")
    )
    above = _trees(above).select(F.col("group").alias("g"), F.col("rank").alias("block"), F.col("root").alias("top"), F.col("witness").alias("more"))
    same = F.col("group").eqNullSafe(F.col("g")) & (F.shiftright("rank", LEVELS) == F.col("block"))
    return grown.join(above, same).select("group", "rank", F.col("top").alias("root"), F.concat("witness", "more").alias("witness"))


def build_manifest(rows: DataFrame, leaf_col: str, group_col: str, order_col: str) -> DataFrame:
    """``rows`` with ``subroot`` (their group's), ``root`` and ``witness`` (siblings from the leaf to the root).

    ``rows`` has the digest of each row in ``leaf_col`` and should carry only
    narrow columns besides; columns named like the results are replaced.  The
    order within a group is that of ``order_col``, nulls first, and of the
    digests for equal values, so repeated rows are leaves of their own.  Null is
    a group like others, and groups go by their bytes, null first.  An empty
    table gives an empty manifest.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    kept = F.struct(*(F.col(f"`{c}`") for c in names)).alias("kept")
    leaves = rows.select(F.col(f"`{group_col}`").alias("group"), F.col(f"`{order_col}`").alias("order"), F.col(f"`{leaf_col}`").alias("node"), kept)
    leaves = ranked(in_order(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.col("node")], [], "at"), "group", "at")
    trees = _trees(leaves)
    groups = trees.where("rank = 0").select(F.lit(0).alias("group"), F.col("group").alias("name"), F.col("root").alias("node"))
    groups = ranked(in_order(groups, [F.asc_nulls_first("name")], [], "at"), "group", "at")
    top = groups.join(_trees(groups).select(F.col("rank").alias("r"), F.col("root").alias("top"), F.col("witness").alias("more")), F.col("rank") == F.col("r"))
    trees = trees.join(top.select("name", "top", "more"), F.col("group").eqNullSafe(F.col("name")))
    found = trees.select(
        F.col("group").alias("g"), F.col("rank").alias("r"), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("witness", "more").alias("witness")
    )
    same = F.col("group").eqNullSafe(F.col("g")) & (F.col("rank") == F.col("r"))
    return leaves.join(found, same).select(*(F.col("kept")[c].alias(c) for c in names), "subroot", "root", "witness")


def siblings(witness: Column) -> Column:
    """The digests in a witness, from the leaf to the root."""
    return F.transform(F.filter(witness, lambda w: w != NONE), lambda w: F.substring(w, 2, 64))


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""

    def up(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith(LEFT), F.concat(other, node)).when(sibling == NONE, node).otherwise(F.concat(node, other)).cast("binary"), 256)

    return F.aggregate(witness, leaf, up)
