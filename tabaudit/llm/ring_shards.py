"""Sharding by a consistent-hash ring with bounded loads.

The ring has a fixed number of points.  Virtual nodes of every shard sit on
some of them; a row belongs to the first virtual node at or after the point of
its hash.  A shard takes rows up to its load bound, and the rows beyond it go
on clockwise to the next shard with room.  The bounds add up to the number of
rows, so the row counts of any two shards differ by one at most, while most
rows keep their place when the number of shards changes.

Only the number of rows at each point travels to the driver; its size does not
depend on the data.  Rows are ranked within their point, and the rank tells
the shard and the position in it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGNMENT_SCHEMA = "point int, low long, high long, shard int, base long"


def ring_owners(shards: int, points: int, virtual_nodes: int) -> np.ndarray:
    """The shard that owns each point of the ring.

    A shard's virtual nodes do not depend on the number of shards.  Where two
    meet at one point, the lower shard has it.
    """
    owner = np.full(points, -1)
    for shard in reversed(range(shards)):
        places = np.random.Generator(np.random.PCG64(shard)).integers(0, points, virtual_nodes)
        owner[places] = shard
    taken = np.flatnonzero(owner >= 0)
    following = taken[np.searchsorted(taken, np.arange(points)) % len(taken)]
    return owner[following]


def fill_ring(counts: np.ndarray, owner: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each point go to which shard, from which position on.

    First every shard takes its own rows in ring order, then the overflow goes
    clockwise to shards with room.
    """
    total, points = int(counts.sum()), len(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    spans: list[tuple[int, int, int, int, int]] = []
    left: list[tuple[int, int]] = []

    def take(point: int, low: int, shard: int) -> int:
        high = low + min(int(counts[point]) - low, room[shard] - used[shard])
        if high > low:
            spans.append((point, low, high, shard, used[shard]))
            used[shard] += high - low
        return high

    for point in np.flatnonzero(counts).tolist():
        high = take(point, 0, int(owner[point]))
        if high < counts[point]:
            left.append((point, high))
    free = np.array([r > u for r, u in zip(room, used, strict=True)])
    with_room = np.flatnonzero(free[owner])
    for point, low in left:
        while low < counts[point]:
            i = np.searchsorted(with_room, point)
            shard = int(owner[with_room[i % len(with_room)]])
            low = take(point, low, shard)
            if used[shard] == room[shard]:
                with_room = with_room[owner[with_room] != shard]
    return spans


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    overhead: int = 16,
    points: int = 65_536,
    virtual_nodes: int = 512,
) -> DataFrame:
    """Id, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the number of UTF-8 bytes of the text plus ``overhead``; a null
    text has no bytes.  ``slot`` numbers the rows of a shard from 0 without
    gaps.  Every row gives one row; equal rows take different slots.  Only
    ids, sizes and checksums are shuffled, never texts.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(
        F.col(f"`{id_col}`"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumn("point", F.pmod(F.xxhash64(id_col, "size", "text_crc32"), F.lit(points)).cast("int"))
    counts = np.zeros(points, np.int64)
    for point, n in rows.groupBy("point").count().collect():  # one row for each point at most
        counts[point] = n
    spans = fill_ring(counts, ring_owners(shards, points, virtual_nodes), shards)
    assignment = docs.sparkSession.createDataFrame(spans, ASSIGNMENT_SCHEMA)
    at_point = Window.partitionBy("point").orderBy(id_col, "text_crc32", "size")
    return (
        rows.withColumn("rank", F.row_number().over(at_point).cast("long") - 1)
        .join(F.broadcast(assignment), "point")
        .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .select(F.col(f"`{id_col}`"), "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - F.col("low")).alias("slot"))
    )
