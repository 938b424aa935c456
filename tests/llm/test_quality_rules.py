"""Text counts against plain Python, and the cascade against all rules in any order."""

from __future__ import annotations

import random
import re

from tabaudit.llm.quality_rules import DEFAULT_RULES, apply_rules, count_text, few_distinct_words, order_rules


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def made_up_texts() -> list[str | None]:
    rng = random.Random(6)
    parts = ["a", "b", "É", "漢🙂", "#", "|x", "\t", "\x1c", "　", "\n", "\n", " ", "A"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(150))) for _ in range(150)]
    return [None, "", " \n ", "UPPER CASE WORDS ONLY HERE", "a | b | c", "same\n" * 20, "w " * 60, *texts, "a b c d e f g h i\n" * 3]


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(made_up_texts())], "doc_id long, text string, counts int")
    for row in count_text(docs).collect():
        assert tuple(row["counts"]) == plain_counts(row.text or ""), row.text


def test_cascade_equals_all_rules(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in apply_rules(docs, sample_rows=20).collect():
        assert row.rejected == any(rule.rejects(row.text or "") for rule in DEFAULT_RULES)
    assert set(order_rules(DEFAULT_RULES, [])) == set(DEFAULT_RULES)
    assert apply_rules(docs.limit(0)).collect() == []


def test_few_distinct_words_at_every_length():
    rng = random.Random(9)
    junk = [f"w{i}" for i in range(30)]
    for n in (500, 4_999, 5_000, 50_000):
        assert few_distinct_words(" ".join(rng.choice(junk) for _ in range(n)))
        assert not few_distinct_words(" ".join(f"w{rng.randrange(600)}" for _ in range(n)))
