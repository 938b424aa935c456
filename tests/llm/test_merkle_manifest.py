"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabaudit.llm import merkle_manifest
from tabaudit.llm.merkle_manifest import build_manifest, fold, leaf_digest, siblings
from tabaudit.llm.queries import report_manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from below to above."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            if place ^ 1 < len(nodes):
                proofs[leaf].append(nodes[place ^ 1])
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [2, 12])
def test_equals_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)  # small blocks give several layers
    rng = random.Random(levels)
    sizes = {None: 1, "": 2, "Z": 37, "a": 64, "é": 129}
    rows = [(rng.randrange(10**6) if i else None, g, sha(f"{g}{i}"), None, i) for g, n in sizes.items() for i in range(n)]
    rows += [rows[-1]] * 3  # repeated rows are leaves of their own
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "id long, lang string, leaf string, root string, total int").repartition(5)
    got = build_manifest(table, "leaf", "lang", "id").select("*", siblings(F.col("witness")).alias("s"), fold(F.col("leaf"), F.col("witness")).alias("f")).collect()
    want, subroots = {}, []
    groups = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0], r[2])) for g in sizes]
    for own in groups:
        subroots.append(plain_tree([r[2] for r in own]))
    root, upper = plain_tree([r for r, _ in subroots])
    for own, (subroot, proofs), above in zip(groups, subroots, upper, strict=True):
        for row, proof in zip(own, proofs, strict=True):
            want.setdefault((row[1], row[2]), []).append((subroot, proof + above))
    assert len(got) == len(rows) and {r.root for r in got} == {r.f for r in got} == {root}
    for row in got:
        assert (row.subroot, row.s) in want[row.lang, row.leaf] and row.total is not None


def test_changed_rows_are_found(spark):
    rows = [(i, "en" if i % 3 else None, i, None if i == 4 else f"text é {i}") for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, n_chars long, text string")
    leaf = lambda n: leaf_digest(F.col("doc_id"), F.col("lang"), n, F.col("text"))
    changed = F.when(F.col("doc_id") % 5 == 0, leaf(F.col("n_chars") + 1))
    got = report_manifest(table.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), changed.alias("received_leaf"))).collect()
    assert {r.doc_id for r in got if not r.verified} == set(range(0, 50, 5)) and len(got) == 50
    assert {r.leaf for r in got if r.doc_id in (3, 4)} == {sha("1:3-1:310:text é 3".replace("10:", "9:")), sha("1:42:en1:4-")}


def test_empty_and_single(spark):
    table = spark.createDataFrame([(1, "en", sha("x"))], "id long, lang string, leaf string")
    row = build_manifest(table, "leaf", "lang", "id").first()
    assert (row.subroot, row.root, row.witness) == (sha("x"), sha("x"), [])
    assert build_manifest(table.limit(0), "leaf", "lang", "id").collect() == []
