"""Sharding: balance, gapless slots and how few rows move."""

from __future__ import annotations

import zlib
from collections import Counter

from tabaudit.llm.ring_shards import assign_shards


def test_counts_slots_and_movement(spark):
    rows = [(i % 4000, None if i % 97 == 0 else f"é text {i % 700}") for i in range(5003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = assign_shards(docs, 40).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in out) == sorted(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows
    )
    counts = Counter(r.shard for r in out)
    assert set(counts) == set(range(40)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))
    place = lambda found: {(r.doc_id, r.text_crc32): r.shard for r in found}
    old, new = place(out), place(assign_shards(docs, 41).collect())
    assert sum(old[k] != new[k] for k in old) < 0.2 * len(old)


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert sorted(r.slot for r in assign_shards(docs, 40).collect()) == [0, 0, 0]
    assert assign_shards(docs.limit(0), 40).collect() == []
