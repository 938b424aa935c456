"""Quality rules as a short-circuit cascade.

Each rule rejects a text or lets it pass.  The cost and the rejections of
every rule are measured on a bounded sample; then the rules run over all texts
in the order of rejections per cost, and a text that one rule rejects is not
shown to the others.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabaudit.llm.words import WordHashes

ASCII_SPACE = " \t\n\v\f\r"
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_WORD_CHAR = np.ones(256, np.int64)  # first bytes of characters that belong to words
_WORD_CHAR[[9, 10, 11, 12, 13, 32]] = 0
_WORD_CHAR[0x80:0xC0] = 0

COUNTS_SCHEMA = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long>"


class Rule(NamedTuple):
    """A named test of a text; ``rejects`` gives true for a text to drop."""

    name: str
    rejects: Callable[[str], bool]


def _share(part: int, whole: int) -> float:
    return part / whole if whole else 0.0


def mostly_upper(text: str) -> bool:
    """More than half of the characters are upper-case letters."""
    return len(text) >= 20 and _share(len(re.findall(r"[A-Z]", text)), len(text)) > 0.5


def mostly_symbols(text: str) -> bool:
    """More symbols of markup and tables than half the number of words."""
    return sum(map(text.count, "#*$%&|<>")) > 0.5 * len(text.split())


def few_distinct_words(text: str) -> bool:
    """A text of 50 words or more in which fewer than one in twelve is new.

    Long texts repeat their words more than short ones, so words count as new
    again in every stretch of 2,000.
    """
    words = text.split()
    new = sum(len(set(words[low : low + 2_000])) for low in range(0, len(words), 2_000))
    return len(words) >= 50 and new * 12 < len(words)


def repeated_lines(text: str) -> bool:
    """More than half of ten or more lines with words are copies of earlier ones."""
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return len(lines) >= 10 and 2 * len(set(lines)) < len(lines)


DEFAULT_RULES = (
    Rule("mostly_upper", mostly_upper),
    Rule("mostly_symbols", mostly_symbols),
    Rule("few_distinct_words", few_distinct_words),
    Rule("repeated_lines", repeated_lines),
)


def order_rules(rules: Sequence[Rule], texts: Sequence[str]) -> list[Rule]:
    """The rules by rejections per second on ``texts``, most first."""
    gain = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sum(rule.rejects(text) for text in texts)
        gain[rule.name] = rejected / max(time.perf_counter() - start, 1e-9)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def repeat_words(windows: np.ndarray, k: int) -> int:
    """Words that lie in a window of ``k`` words which occurs twice or more."""
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    equal = windows[order][1:] == windows[order][:-1]
    if not equal.any():
        return 0
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    change = np.zeros(len(windows) + k, np.int64)
    at = np.flatnonzero(repeated)
    change[at] += 1
    change[at + k] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_counts(texts: Sequence[str | None]) -> pd.DataFrame:
    """The counts of :data:`COUNTS_SCHEMA` for each text."""
    words = WordHashes(texts, lower=False)
    by_text = words.byte_first[:-1]
    dup_lines = []
    for text in texts:
        lines = [line for line in (text or "").split("\n") if line.strip(ASCII_SPACE)]
        dup_lines.append(len(lines) - len(set(lines)))
    none = np.zeros(0, np.int64)
    return pd.DataFrame(
        {
            "n_words": np.diff(words.first),
            "word_chars": np.add.reduceat(_WORD_CHAR[words.data], by_text) if len(by_text) else none,
            "n_symbols": np.add.reduceat(_SYMBOL[words.data], by_text) if len(by_text) else none,
            "n_dup_lines": np.array(dup_lines, np.int64),
            "n_repeat_words": np.array([repeat_words(w, 8) for w in words.shingles(8, short=False)], np.int64),
        }
    )


def count_text(docs: DataFrame, text_col: str = "text", counts_col: str = "counts") -> DataFrame:
    """``docs`` with word, symbol and repetition counts of every whole text; null counts as empty."""

    @pandas_udf(COUNTS_SCHEMA)
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            parts = [text_counts(batch.iloc[low : low + 500].tolist()) for low in range(0, len(batch), 500)]
            yield pd.concat(parts, ignore_index=True) if parts else text_counts([])

    return docs.withColumn(counts_col, counts(F.col(f"`{text_col}`")))


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_col: str = "text",
    rejected_col: str = "rejected",
    sample_rows: int = 500,
) -> DataFrame:
    """``docs`` with a column that tells whether any rule rejects the text.

    ``sample_rows`` bounds the texts on which the order of the rules is
    estimated.  Null counts as the empty text.  Every row gives one row and
    keeps its columns; one already named ``rejected_col`` is replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    sample = [row[0] for row in docs.select(text).limit(sample_rows).collect()]
    cascade = order_rules(rules, sample)

    @pandas_udf("boolean")
    def rejected(texts: pd.Series) -> pd.Series:
        return pd.Series([any(rule.rejects(t) for rule in cascade) for t in texts], dtype=bool)

    return docs.withColumn(rejected_col, rejected(text))
