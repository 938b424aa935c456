"""Chat windows read back against the turns that went in."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tabaudit.llm.chat_windows import END, format_windows, read_learned, read_turns, token_estimate


def made_up_turns() -> list[tuple]:
    """Chat turns made up for the test, with control strings inside texts."""
    rng = random.Random(4)
    words = ["ok", "<s>", "</s>", "[INST]", "[text]", "\\", "<\\", "[\\\\", "é🙂", "\n", "a$1b", ""]
    rows = []
    for conv in range(30):
        for turn in range(rng.randrange(1, 40)):
            role = "system" if turn == 0 and conv % 3 else ("user", "assistant")[turn % 2]
            text = " ".join(rng.choice(words) for _ in range(rng.randrange(30)))
            rows.append((conv if conv else None, turn // (2 if conv == 5 else 1), role, None if rng.random() < 0.05 else text, "x"))
    return rows


def test_every_turn_once_and_every_target_once(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    windows = format_windows(turns, budget=120, history=25)
    read = windows.select(
        "*", read_turns(F.col("text"), F.col("n_context")).alias("turns"), read_learned(F.col("text"), F.col("loss")).alias("learned")
    ).collect()
    for conv in {r[0] for r in rows}:
        want = sorted((t, role, text or "") for c, t, role, text, _ in rows if c == conv)
        mine = sorted((w for w in read if w.conv_id == conv), key=lambda w: w.window)
        assert [(t.role, t.text) for w in mine for t in w.turns] == [x[1:] for x in want]
        assert [t for w in mine for t in w.learned] == [text for _, role, text in want if role == "assistant"]
        assert all(w.text.count(END) == w.n_context + w.n_turns and len(w.turns) == w.n_turns for w in mine)
        if want[0][1] == "system":
            assert all(w.text.startswith("<s>system[text]") for w in mine)
    assert sum(w.n_context for w in read) > 20 and len(read) > 40


def test_empty_table(spark):
    assert format_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_budget_fill_and_long_system_turns(spark):
    """Conversations made up for the test: Chinese, short turns, and a system turn beyond the budget."""
    role = lambda turn: ("user", "assistant")[turn % 2]
    rows = [(1, t, role(t), "\u4f60\u597d\u5417" * 100) for t in range(20)]
    rows += [(2, t, role(t), " ".join(["word"] * 20)) for t in range(400)]
    rows += [(3, 0, "system", "rule " * 1_200)] + [(3, t, role(t), "a few words") for t in range(1, 41)]
    rows += [(4, 0, "system", "rule " * 100)] + [(4, t, role(t), " ".join(["word"] * 20)) for t in range(1, 400)]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = F.transform(F.split("text", END), lambda piece: F.substring_index(piece, "[text]", -1))
    tokens = windows.select("conv_id", "window", F.explode(texts).alias("piece")).where("piece != ''").groupBy("conv_id", "window")
    used: dict[int, list[int]] = {}
    for row in tokens.agg(F.sum(token_estimate(F.col("piece"))).alias("n")).orderBy("conv_id", "window").collect():
        used.setdefault(row.conv_id, []).append(row.n)
    assert len(used[1]) >= 7 and max(used[1]) <= 1024
    for conv in (2, 4):
        assert max(used[conv]) <= 1024 and min(used[conv][1:-1]) >= 950
    assert len(used[3]) == 1
