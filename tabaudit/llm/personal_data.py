r"""Personal data in texts: exact rules, and a classifier for what they miss.

The exact rules find e-mail addresses, IP addresses, card numbers and phone
numbers, each with its check (parts up to 255, Luhn's formula, number of
digits).  Generators of high recall propose further, overlapping spans of the
same kinds: numbers in other groupings, addresses written out.  Boosted trees
score them by format, context and the outcome of the check.

The trees learn from the documents themselves.  Exact spans, rewritten in place
into looser forms that the exact rules miss, are real.  Not real are numbers
that fail their check, and dates, amounts, lists and plain words in the same
places.  Half of these examples fit the trees.  The other half, from all
documents, gives each kind the smallest score from which on nearly all are
real.  Of overlapping additions the highest score stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabaudit.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Proposals: looser forms of each kind.
_AT = re.compile(r"(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{2,24}){1,4}")
_NAME = re.compile(r"[\w.+-]{1,64} ?\Z")
_LOOSE = {
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?(?:\.|\[\.\]) ?[0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[\x20./-]{0,2}[0-9]{2,6}){2,5}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+|00)?[\x20(]{0,2}[0-9]{2,4}(?:[\x20()./-]{1,2}[0-9]{2,5}){2,4}(?![0-9])"),
}
# Four digits with no letter and little else between them, without which no number but a phone's is found.
_NEAR_DIGITS = re.compile(r"[0-9](?:[^0-9A-Za-z]{0,5}[0-9]){3}")
_CONTEXT = 40
_BINS = 1_000


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """What the exact rules find: by kind, then by start; ends are exclusive."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, free := match.end()))
    numbers = _NEAR_DIGITS.search(text) is not None
    for match in _IP.finditer(text) if numbers else ():
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text) if numbers else ():
        if 16 <= match.end() - match.start() <= 37 and 16 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Everything that may be personal data, by kind; spans of different kinds overlap."""
    found = []
    for match in _AT.finditer(text):
        low = max(0, match.start() - 65)
        if name := _NAME.search(text[low : match.start()]):
            found.append(("email", low + name.start(), match.end()))
    if _NEAR_DIGITS.search(text):
        found += [(kind, *match.span()) for kind, loose in _LOOSE.items() for match in loose.finditer(text)]
    return found


def passes_check(kind: str, span: str) -> bool:
    """Whether the numbers of a span, in any grouping, can be of its kind."""
    digits = _digits(span)
    if kind == "ip":
        return all(int(part) <= 255 for part in re.findall(r"[0-9]+", span))
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def span_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span, the outcome of its check, and its surroundings."""
    span, before, after = text[start:end], text[max(0, start - _CONTEXT) : start], text[end : end + _CONTEXT]
    digits, groups = _digits(span), re.findall(r"[0-9]+", span)
    features = [
        KINDS.index(kind),
        passes_check(kind, span),
        len(span),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
        span.startswith("+") or before.endswith("+"),
        span.count("(") + span.count("["),
        span.count("."),
        span.count("-") + span.count("/"),
        span.count(" "),
        ". " in span,
        "@" in span,
        len(re.split(r"\W+", span)[-1]),
        sum(c.isdigit() for c in before),
        sum(c.isdigit() for c in after),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before.rstrip()[-1:] in (":", "=", "#"),
        "\n" in before[-2:],
    ]
    return [float(x) for x in features]


def looser_forms(kind: str, span: str) -> list[str]:
    """An exact span as people also write it, in forms that the exact rules miss."""
    groups = re.findall(r"[0-9]+", span)
    if kind == "email":
        name, host = span.rsplit("@", 1)
        return [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host.replace('.', '[dot]')}", f"{name} (at) {host}", f"{name} @ {host}"]
    if kind == "ip":
        return ["[.]".join(groups), ".".join(groups[:3]) + "[.]" + groups[3], " . ".join(groups)]
    if kind == "card":
        fours = re.findall(r"[0-9]{4}(?:[0-9]{1,3}$)?", "".join(groups))
        return [sign.join(fours) for sign in (".", "/", "  ", "--")]
    digits = "".join(groups)
    local = groups[1:] if len(groups) > 3 else [digits[-10:-7], digits[-7:-4], digits[-4:]]
    area, rest = local[0] or groups[0], local[1:]
    return [f"({area}) {'-'.join(rest)}", "-".join([area, *rest]), ".".join([area, *rest]), " ".join([area, *rest]), span.lstrip("+")]


def lookalikes(kind: str, span: str, words: list[str]) -> list[str]:
    """What stands in texts in similar forms and is no personal data."""
    if kind == "email":
        a, b, c = (words * 3)[:3] if words else ("all", "once", "then")
        return [f"{a} (at) {b}. {c}", f"{a} @ {b}. {c}", f"{a} @ {b} . {c}"]
    n = crc32(span.encode())
    year, month, day, hour, minute = 1950 + n % 90, 1 + n % 12, 1 + n % 28, n % 24, n % 60
    date = f"{year}-{month:02}-{day:02}"
    plain = [date, f"{date} {hour:02}:{minute:02}", f"{date} {hour:02}.{minute:02}", f"{day:02}.{month:02}.{year}", f"{month:02}/{day:02}/{year}"]
    plain += [f"{year} {year + 1} {year + 2}", f"{year}-{year + 4}-{year + 9}", f"{10 + n % 90} {n % 1000:03} 000", f"{day}. {day + 1}. {day + 2}. {day + 3}"]
    if kind == "ip":
        plain.append("[.]".join(str(256 + (n >> 8 * i) % 700) for i in range(4)))
    if kind == "card":
        wrong = span[:-1] + str((int(span[-1]) + 1 + n % 9) % 10)  # another last digit never passes
        plain += [wrong, *looser_forms(kind, wrong)]
    return plain


def labelled_spans(text: str, half: int, most: int | None = None) -> list[tuple[list[float], bool]]:
    """Features and labels of the examples that one half of a text's spans gives.

    Each exact span gives one looser form and one lookalike, and each proposal
    that fails its check is an example as it stands.  Hashes of the spans and
    their surroundings choose the half, the form and, if there are more than
    ``most`` spans of a kind, those to use.
    """
    exact = base_spans(text)
    taken = sorted(s[1:] for s in exact)
    starts, ends = np.array([s for s, _ in taken]), np.maximum.accumulate([e for _, e in taken] or [0])
    found: dict[str, list[tuple[int, int, int, bool]]] = {kind: [] for kind in KINDS}
    failed = [s for s in proposals(text) if not passes_check(s[0], text[s[1] : s[2]])]
    for spans, real in ((exact, True), (failed, False)):
        for kind, start, end in spans:
            before = 0 if real else int(np.searchsorted(starts, end))
            if not (before and ends[before - 1] > start):
                key = crc32(text[max(0, start - _CONTEXT) : end + _CONTEXT].encode("utf-8", "replace"))
                if key % 2 == half:
                    found[kind].append((key // 2, start, end, real))
    out = []
    for kind, spans in found.items():
        for key, start, end, real in sorted(spans)[:most]:
            if not real:
                out.append((span_features(text, kind, start, end), False))
                continue
            before, after = text[max(0, start - _CONTEXT) : start], text[end : end + _CONTEXT]
            forms = looser_forms(kind, text[start:end])
            others = lookalikes(kind, text[start:end], re.findall(r"[^\W\d_]{2,}", before + after))
            for form, label in ((forms[key % len(forms)], True), (others[key // 8 % len(others)], False)):
                changed, at = before + form + after, len(before)
                for k, s, e in proposals(changed):
                    if s < at + len(form) and at < e:
                        out.append((span_features(changed, k, s, e), label and k == kind))
    return out


def _overlaps(start: int, end: int, taken: list[tuple[int, int]]) -> bool:
    return any(start < e and s < end for s, e in taken)


class SpanModel(NamedTuple):
    """Trees that score proposals, and the least score of each kind to accept."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_spans(docs: DataFrame, text_col: str = "text", sample_rows: int = 20_000, precision: float = 0.99, seed: int = 7) -> SpanModel:
    """Fit the classifier on examples from the documents, see :func:`labelled_spans`.

    The trees are fitted on about ``sample_rows`` documents, with 20 spans of a
    kind from each at most.  The thresholds come from all documents, as counts
    of scores: from its threshold on, ``precision`` of a kind's examples are
    real.  A kind that the exact rules find nowhere adds nothing.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [example for text in batch["text"] for example in labelled_spans(text, half=0, most=20)]
            yield pd.DataFrame(out, columns=["x", "real"])

    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where("text is not null")
    sample = texts.sample(min(1.0, sample_rows / max(1, texts.count())), seed=seed)
    found = sorted((tuple(r.x), r.real) for r in sample.mapInPandas(examples, "x array<double>, real boolean").collect())
    width = len(span_features("", KINDS[0], 0, 0))
    trees = BoostedTrees(np.array([f[0] for f in found], float).reshape(-1, width), np.array([f[1] for f in found], float))

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [example for text in batch["text"] for example in labelled_spans(text, half=1)]
            if held:
                x = np.array([h[0] for h in held])
                bins = np.floor(trees.probability(x) * _BINS).astype(int)
                yield pd.DataFrame({"kind": x[:, 0].astype(int), "bin": bins, "real": [int(h[1]) for h in held]})

    counts = texts.mapInPandas(scores, "kind int, bin int, real int").groupBy("kind", "bin").agg(F.sum("real").alias("real"), F.count("*").alias("n"))
    thresholds, seen = dict.fromkeys(KINDS, 2.0), dict.fromkeys(KINDS, (0, 0))
    for row in sorted(counts.collect(), key=lambda r: -r.bin):  # a row for each kind and bin at most
        kind = KINDS[row.kind]
        seen[kind] = (seen[kind][0] + row.real, seen[kind][1] + row.n)
        if row.real and seen[kind][0] >= precision * seen[kind][1]:
            thresholds[kind] = row.bin / _BINS
    return SpanModel(trees, thresholds)


def all_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """Spans of the exact rules and accepted additions, by kind and start."""
    base = base_spans(text)
    taken = sorted(s[1:] for s in base)
    starts = np.array([s for s, _ in taken])
    ends = np.maximum.accumulate([e for _, e in taken]) if taken else np.zeros(0)
    new = []
    for kind, start, end in proposals(text) if min(model.thresholds.values()) <= 1 else ():
        before = int(np.searchsorted(starts, end))  # spans that start before this one ends
        if model.thresholds[kind] <= 1 and not (before and ends[before - 1] > start):
            new.append((kind, start, end))
    spans = [(*s, True) for s in base]
    if new:
        score = model.trees.probability(np.array([span_features(text, *s) for s in new]))
        accepted: list[tuple[int, int]] = []
        for i in np.argsort(-score, kind="stable"):
            kind, start, end = new[i]
            if score[i] >= model.thresholds[kind] and not _overlaps(start, end, accepted):
                accepted.append((start, end))
                spans.append((kind, start, end, False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """``docs`` with the spans of personal data in every whole text.

    Spans are in code points with exclusive ends, ordered by kind as in
    :data:`KINDS` and then by start; ``base`` marks those of the exact rules.
    Null and empty texts have none.  Every row gives one row with its columns;
    one already named ``spans_col`` is replaced.
    """

    @pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        name = ("kind", "start", "end", "base")
        return pd.Series([[dict(zip(name, s, strict=True)) for s in all_spans(t or "", model)] for t in texts], dtype=object)

    return docs.withColumn(spans_col, spans(F.col(f"`{text_col}`")))


def redact(found: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """``found`` with every span of its texts replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced together under the kind that starts first.
    Null texts stay null.
    """

    @pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans, strict=True):
            parts, at = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in own) if text else ():
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            out.append(text if text is None else "".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    return found.withColumn(text_col, replaced(F.col(f"`{text_col}`"), F.col(f"`{spans_col}`")))
