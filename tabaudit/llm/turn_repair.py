"""The cheapest repair of chat conversations whose turns are missing, broken or out of order.

A conversation is whole when its roles read: a system turn or none, then user
and assistant in turns, at least once; or when it is empty.  Rows are kept,
given the other role, deleted, or joined by inserted empty turns, each at a
cost.  Blank rows and repeats must be deleted.

A row matters to the costs only by two characters, its role and its fault, so
these travel instead of the texts.  The least cost of the rest of a
conversation, for every state of the pattern, follows row by row from its end.
These vectors are kept only at every square-root-th row.  Walking forward, each
stretch is computed again from the checkpoint behind it, and the first letter in
ASCII order that loses nothing is taken, which gives the least of all cheapest
edit strings.

The edits are then dealt out with blocks of rows, so the texts of a long
conversation are spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabaudit.llm.ordered import in_order

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED = 1
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEXT = (2, 2, 3, 2)  # by an inserted turn or one that got its role
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "x": (None,) * 4}
END = (0, 4, 2, 0)  # inserts still needed after the last row
BLOCK = 12  # rows are dealt out in blocks of 2 ** BLOCK

Costs = tuple[int, int, int, int]


def _choices(role: str, fault: str, state: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """Ways to use up a row, in ASCII order: letter, cost from here to the end, next state."""
    yield DELETE, COSTS[DELETE] + after[state], state
    if fault in ".t":
        more = TRUNCATED if fault == "t" else 0
        kept = KEPT[role][state]
        if kept is not None:
            yield KEEP, COSTS[KEEP] + more + after[kept], kept
        yield REROLE, COSTS[REROLE] + more + after[NEXT[state]], NEXT[state]


def _before(role: str, fault: str, after: Costs) -> Costs:
    """The costs before a row, from those after it."""
    _, one, two, three = least = [min(cost for _, cost, _ in _choices(role, fault, state, after)) for state in range(4)]
    least[2], least[3] = min(two, COSTS[INSERT] + three), min(three, COSTS[INSERT] + two)
    return min(least[0], COSTS[INSERT] + least[2]), min(one, COSTS[INSERT] + least[2]), least[2], least[3]


def cheapest_edits(codes: str) -> tuple[int, list[str]]:
    """The least cost and its ASCII-least edits: those before and at each row, and those after the last.

    ``codes`` has two characters for each row: its role (``s``, ``u``, ``a``,
    ``x`` for others) and its fault (``b``, ``d``, ``t`` or ``.`` for none).
    """
    rows = len(codes) // 2
    step = isqrt(rows) + 1
    costs, checkpoints = END, {rows: END}
    for i in range(rows - 1, -1, -1):
        costs = _before(codes[2 * i], codes[2 * i + 1], costs)
        if i % step == 0:
            checkpoints[i] = costs
    total, state, edits = costs[0], 0, []
    for low in range(0, rows, step):
        high = min(low + step, rows)
        vectors = [checkpoints[high]]
        for i in range(high - 1, low - 1, -1):
            vectors.append(_before(codes[2 * i], codes[2 * i + 1], vectors[-1]))
        for i in range(low, high):
            here, after, own = vectors[high - i], vectors[high - i - 1], ""
            while True:
                ways = [*_choices(codes[2 * i], codes[2 * i + 1], state, after), (INSERT, COSTS[INSERT] + here[NEXT[state]], NEXT[state])]
                letter, state = min((letter, to) for letter, cost, to in ways if cost == here[state])
                own += letter
                if letter != INSERT:
                    break
            edits.append(own)
    return total, [*edits, INSERT * (END[state] // COSTS[INSERT])]


def find_faults(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``conv_id, turn, role, text`` in order, numbered by ``at``, and each one's two characters in ``code``.

    Rows go by turn, nulls first, and equal turns by role and text.  Null roles
    and texts count as empty, null is a conversation like others, and other
    columns are left out.  A row has one fault, the first of: blank text,
    a repeat of an earlier role and text, no sentence mark at the end.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    plain = turns.select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"))
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.substring("text", 1, 32)]
    ordered = in_order(plain, order, [F.col("text")], "at")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    same = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", "text").cast("binary"), 256)
    rows = ordered.select("conv_id", "at", "turn", F.substring("role", 1, 1).alias("initial"), last.alias("last"), same.alias("same"))
    repeated = rows.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    fault = F.when(F.col("last") == "", "b").when(F.col("at") > F.col("first"), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise(".")
    return ordered, rows.join(repeated, "same", "left").select("conv_id", "at", "turn", F.concat(role, fault).alias("code"))


def _in_order(at: str, value: str) -> Column:
    return F.array_join(F.array_sort(F.collect_list(F.struct(at, value)))[value], "")


PLAN = "struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, pieces: array<struct<block: long, before: long, odd: int, edits: string>>>"


def plan_repairs(faults: DataFrame) -> DataFrame:
    """``conv_id`` and the plan of its repair: counts of faults, cost, edits, and the edits for each block of rows."""

    @pandas_udf(PLAN)
    def planned(blocks: pd.Series) -> pd.DataFrame:
        plans = []
        for own in blocks:
            codes = "".join(b["codes"] for b in own)
            cost, edits = cheapest_edits(codes)
            pairs = map("".join, zip(codes[::2], codes[2::2], strict=False))
            left, pieces, at = len("".join(edits).replace(DELETE, "")), [], 0
            total = left
            for number, block in enumerate(own):
                end = at + len(block["codes"]) // 2 + (number == len(own) - 1)
                piece = "".join(edits[at:end])
                pieces.append({"block": block["block"], "before": total - left, "odd": total % 2, "edits": piece})
                left, at = left - len(piece.replace(DELETE, "")), end
            faults = codes[1::2]
            plans.append((*map(faults.count, "bdt"), sum(pair not in ("su", "ua", "au") for pair in pairs), cost, "".join(edits), pieces))
        return pd.DataFrame(plans, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "pieces"])

    by_block = faults.groupBy("conv_id", F.shiftright("at", BLOCK).alias("block")).agg(_in_order("at", "code").alias("codes"))
    whole = by_block.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "codes"))).alias("blocks"))
    return whole.select("conv_id", planned("blocks").alias("plan")).select("conv_id", "plan.*")


def apply_repairs(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text, edit``: the turns of the repaired conversations, deleted ones left out."""
    none = F.lit(None)
    key = F.col("conv_id").cast("string").alias("conv")
    pieces = plans.select(key, F.inline("pieces")).select("conv", "block", F.lit(-1).alias("at"), "before", "odd", none.alias("role"), F.col("edits").alias("text"))
    rows = ordered.select(key, F.shiftright("at", BLOCK).alias("block"), "at", F.lit(0).alias("before"), F.lit(0).alias("odd"), "role", "text")

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, at, position, odd = "", 0, 0, 0
        for batch in batches:
            out = []

            def insert(conv: str | None, out: list = out) -> None:
                nonlocal at, position
                while edits[at : at + 1] == INSERT:
                    out.append((conv, position, ("user", "assistant")[(position - odd) % 2], "", INSERT))
                    at, position = at + 1, position + 1

            for conv, place, before, own_odd, role, text in batch[["conv", "at", "before", "odd", "role", "text"]].itertuples(index=False):
                if place < 0:
                    edits, at, position, odd = text, 0, before, own_odd
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        out.append((conv, position, role if edit == KEEP else ("user", "assistant")[(position - odd) % 2], text, edit))
                        position += 1
                insert(conv)
            yield pd.DataFrame(out, columns=["conv", "position", "role", "text", "edit"])

    dealt = pieces.unionByName(rows).repartition("conv", "block").sortWithinPartitions("conv", "block", "at")
    result = dealt.mapInPandas(repaired, "conv string, position long, role string, text string, edit string")
    return result.select(F.col("conv").cast(ordered.schema["conv_id"].dataType).alias("conv_id"), "position", "role", "text", "edit")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its turns, ``role:text`` line by line; texts stream through, none is held."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, hashed = None, None
        for batch in batches:
            done = []
            for conv, position, line in batch[["conv", "position", "line"]].itertuples(index=False):
                if position == 0:
                    if hashed:
                        done.append((current, hashed.hexdigest()))
                    current, hashed = conv, hashlib.sha256()
                else:
                    hashed.update(b"\n")
                hashed.update(line.encode())
            yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
        if hashed:
            yield pd.DataFrame([(current, hashed.hexdigest())], columns=["conv", "repaired_sha256"])

    lines = repaired.select(F.col("conv_id").cast("string").alias("conv"), "position", F.concat_ws(":", "role", "text").alias("line"))
    result = lines.repartition("conv").sortWithinPartitions("conv", "position").mapInPandas(digests, "conv string, repaired_sha256 string")
    return result.select(F.col("conv").cast(repaired.schema["conv_id"].dataType).alias("conv_id"), "repaired_sha256")
