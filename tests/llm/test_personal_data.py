"""Personal data: the exact rules against their plain patterns, additions and redaction."""

from __future__ import annotations

import random
import re

from tabaudit.llm import personal_data as pd_

# Addresses and numbers made up for the test.
PARTS = ["a.b@mail.example.com", "@x.y", "x@y@z.w", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "0001.02.3.255", "4111 1111 1111 1111"]
PARTS += ["4111111111111111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+49 30 1", "+1++2 3456789 0", " ", "\n", "é", "12", "-", ".", "+"]


def plain(text: str) -> list[tuple[str, int, int]]:
    def luhn(d: str) -> bool:
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub(r"\D", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, good) in rules.items() for m in re.finditer(pattern, text) if good(m)]


def test_exact_rules_equal_plain_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(9)))
        assert pd_.base_spans(text) == plain(text), text
    assert pd_.base_spans("a" * 300_000 + "1" * 300_000) == []


def test_additions_and_redaction(spark):
    rng = random.Random(1)
    number = lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [None, "", "plain words", *(f"call {number()} or mail a{i}@example.com now" for i in range(600))]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, personal_data int")
    model = pd_.fit_spans(docs)
    found = pd_.find_personal_data(docs, model)
    for row in found.collect():
        base = [(s.kind, s.start, s.end) for s in row.personal_data if s.base]
        assert base == pd_.base_spans(row.text or "")
    redacted = [r.text for r in pd_.redact(found).collect()]
    assert redacted[:3] == texts[:3] and set(redacted[3:]) == {"call [PHONE] or mail [EMAIL] now"}
    none = pd_.fit_spans(docs.limit(0))
    assert set(none.thresholds.values()) == {2.0}
    assert pd_.find_personal_data(docs.limit(0), none).collect() == []


def test_forms_that_the_exact_rules_miss(spark):
    """Fitted on exact forms only; the looser ones, made up for the test, stand in other texts."""
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice("we met them after the long talk about new plans and old maps".split()) for _ in range(n))
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    octet = lambda: str(rng.randrange(1, 256))

    def card() -> str:
        body = "4" + digits(14)
        return next(body + str(d) for d in range(10) if pd_.passes_check("card", body + str(d)))

    exact = {
        "email": lambda: f"{rng.choice('abcdef')}{digits(2)}@example.org",
        "ip": lambda: ".".join(octet() for _ in range(4)),
        "card": card,
        "phone": lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
    }
    loose = {
        "email": lambda: f"bob{digits(1)} (at) example (dot) org",
        "ip": lambda: "[.]".join(octet() for _ in range(4)),
        "card": lambda: ".".join(re.findall("....", card())),
        "phone": lambda: f"({digits(3)}) 555-{digits(4)}",
    }
    clean = [lambda: "2021-03-04 10:20", lambda: "12 500 000", lambda: "home (at) last. Then", lambda: "1999 2003 2007", lambda: "4" * 15 + "1"]
    place = lambda made: f"{words(rng.randrange(3, 30))} {made} {words(rng.randrange(3, 30))}"
    fit = [(place(exact[kind]()),) for kind in exact for _ in range(300)]
    model = pd_.fit_spans(spark.createDataFrame(fit, "text string"))
    rare = pd_.fit_spans(spark.createDataFrame(fit[:910] + [(words(20),)] * 500, "text string"))
    assert rare.thresholds["phone"] <= 1  # ten numbers in the whole corpus still set a threshold
    for kind, made in loose.items():
        texts = [place(made()) for _ in range(200)]
        assert not any(pd_.base_spans(t) for t in texts)
        hits = sum(any(s[0] == kind for s in pd_.all_spans(t, model)) for t in texts)
        assert hits >= 180, (kind, hits)
    wrong = sum(bool(pd_.all_spans(place(made()), model)) for made in clean for _ in range(40))
    assert wrong <= 10, wrong
