"""Repairs against a search over all edits, and their application against a plain walk."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tabaudit.llm import turn_repair
from tabaudit.llm.queries import report_repairs

WHOLE = re.compile(r"(s?(ua)+)?")


def searched(codes: str) -> tuple[int, str]:
    """The cheapest, then ASCII-least edits, by trying all of them in the order of cost and letters."""
    rows, heap, seen = len(codes) // 2, [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == rows and WHOLE.fullmatch(roles):
            return cost, edits
        if (i, roles) in seen:
            continue
        seen.add((i, roles))
        if len(roles) < rows + 3:
            for role in "ua":
                heapq.heappush(heap, (cost + 2, edits + "I", i, roles + role))
        if i < rows:
            role, fault = codes[2 * i : 2 * i + 2]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, roles))
            if fault in ".t":
                more = fault == "t"
                heapq.heappush(heap, (cost + more, edits + "K", i + 1, roles + role))
                for other in "ua":
                    heapq.heappush(heap, (cost + more + 2, edits + "R", i + 1, roles + other))


def test_edits_equal_a_search():
    rng = random.Random(6)
    for _ in range(1500):
        codes = "".join(rng.choice("sxuuaa") + rng.choice("bdt....") for _ in range(rng.randrange(7)))
        cost, edits = turn_repair.cheapest_edits(codes)
        assert (cost, "".join(edits)) == searched(codes), codes
        assert len(edits) == len(codes) // 2 + 1


def plain_report(rows: list[tuple]) -> tuple:
    """Counts, edits and digest of one conversation, row by row."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0], r[1], r[2]))
    codes, seen = "", set()
    for _, role, text in rows:
        last = text.strip(" \t\n\v\f\r")[-1:]
        fault = "b" if not last else "d" if (role, text) in seen else "." if last in ".!?" else "t"
        codes += (role[:1] if role[:1] and role[:1] in "sua" else "x") + fault
        seen.add((role, text))
    cost, audit = searched(codes)
    turns = [t for t, _, _ in rows if t is not None]
    size, lines, at = len(audit) - audit.count("D"), [], 0
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else rows[at]
        at += edit != "I"
        if edit != "D":
            lines.append(f"{role if edit == 'K' else ('user', 'assistant')[(len(lines) - size) % 2]}:{text}")
    roles = codes[::2]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *map(codes[1::2].count, "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("block", [1, 12])
def test_report_equals_plain_walk(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)  # small blocks cut every conversation
    rng = random.Random(8)
    texts = ["Yes.", "No?", "cut off", "", " \n", None, "é🙂!", "a\nb."]  # made up for the test
    rows = [
        (conv or None, rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(texts), "x")
        for conv in range(60)
        for _ in range(rng.randrange(9))
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3)
    ids = spark.createDataFrame([(i or None,) for i in range(62)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in report_repairs(table, ids).collect()}
    assert len(got) == 62
    for conv in got:
        assert got[conv] == plain_report([r[1:4] for r in rows if r[0] == conv]), conv


def test_long_conversation_and_empty_table(spark):
    codes = "u.a." * 50_000 + "utut"
    cost, edits = turn_repair.cheapest_edits(codes)
    assert cost == 4 and "".join(edits).startswith("K" * 100_000)
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert report_repairs(none, none).collect() == []
