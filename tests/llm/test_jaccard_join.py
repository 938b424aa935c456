"""The Jaccard join against all pairs of small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tabaudit.llm import components, jaccard_join
from tabaudit.llm.jaccard_join import RangeKeys, jaccard_components, keep_representatives

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label, strict=True):
        least[x] = min(least.get(x, doc_id), doc_id)
    return sorted((doc_id, len(s), least[x] if s else doc_id) for (doc_id, _), s, x in zip(rows, sets, label, strict=True))


def made_up_rows(seed: int) -> list[tuple[int, str | None]]:
    """Originals with exact copies, near copies, chains of edits and a common passage."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op qr st uv wx Yz É ß".split()) + str(rng.randrange(40))
    passage = [word() for _ in range(12)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "two one", "a b c", "A b\nc"]
    for _ in range(12):
        text = [word() for _ in range(rng.randrange(4, 90))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(text))
            if rng.random() < 0.7:
                text = text[:]
                text[rng.randrange(len(text))] = word()
        texts.append(" ".join([*text[:20], *passage]))
    rng.shuffle(texts)
    return [(1000 - 3 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("seed", "words", "percent", "block"), [(1, 4, 85, 2_000_000), (2, 5, 80, 60), (3, 4, 60, 200)])
def test_components_equal_all_pairs(spark, seed, words, percent, block):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string")
    out = jaccard_components(docs, words=words, percent=percent, block_shingles=block).collect()
    assert sorted(map(tuple, out)) == brute_force(rows, words, percent)


def test_repeated_and_null_ids_and_empty_table(spark):
    text = "a b c d e f g h i j k l m n o p q r s t"
    rows = [(None, text), (7, text), (7, text), (7, "other words here now"), (5, text + " u"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(map(tuple, jaccard_components(docs).collect()), key=str)
    assert out == sorted([(None, 16, 5), (7, 16, 5), (7, 16, 5), (7, 1, 7), (5, 17, 5), (None, 0, None)], key=str)
    assert jaccard_components(docs.limit(0)).collect() == []


def test_one_row_of_each_component_stays(spark):
    rows = made_up_rows(4) * 2 + [(None, "ab cd ef"), (None, None)]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, class int")
    kept = keep_representatives(docs)
    assert kept.columns == docs.columns
    with_words = [(i, t) for i, t in rows if t and t.split()]
    expected = {c for i, _, c in brute_force([r for r in with_words if r[0] is not None], 5, 80)}
    out = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(str(i) for i, t in out if t and t.split()) == sorted(map(str, [*expected, None]))
    assert len([1 for _, t in out if not (t and t.split())]) == len(rows) - len(with_words)


@pytest.mark.parametrize("family", [0, 1])
@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_linked_sets_share_a_key(percent, family):
    rng, of = np.random.default_rng(percent), RangeKeys(percent, family)
    for n in [*range(1, 60), *rng.integers(60, 3000, 150).tolist()]:
        both = rng.integers(0, 2**64, n, dtype=np.uint64)
        spare = 100 * n // percent - n  # shingles outside the intersection, dealt to the two sets
        left = int(rng.integers(0, spare + 1))
        extra = rng.integers(0, 2**64, spare, dtype=np.uint64)
        a, b = (np.unique(np.concatenate([both, part])) for part in (extra[:left], extra[left:]))
        assert len(np.intersect1d(of.keys(a), of.keys(b)))


@pytest.mark.parametrize("percent", [80, 85])
def test_no_more_keys_than_differences_ask_for(percent):
    """Two size levels at most, each with one key more than linked sets can have differences."""
    rng, of = np.random.default_rng(7), RangeKeys(percent)
    for n in rng.integers(200, 3000, 100).tolist():
        found = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        levels = {of.level(n), of.level(n * 100 // percent)}
        assert len(of.keys(found)) == len(levels) * (n * (100 - percent) // percent + 1)


def test_unlike_texts_chained_by_common_passages_are_parted(spark, monkeypatch):
    """Made-up texts, each with half of the next one's words: no two link, and no large cluster goes on to the comparison."""
    rng = random.Random(6)
    parts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(400)]
    docs = spark.createDataFrame([(i, f"{a} {b}") for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))], "doc_id long, text string")
    compared = []
    keep = jaccard_join.stored_table
    monkeypatch.setattr(jaccard_join, "stored_table", lambda df, name: compared.append(keep(df, name)) or compared[-1])
    out = jaccard_components(docs, block_shingles=200).collect()
    assert all(r.component_id == r.doc_id for r in out) and len(out) == 399
    largest = [max((r["count"] for r in members.groupBy("root").count().collect()), default=0) for members in compared]
    assert largest[0] > 5 and largest[-1] < largest[0] / 2


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_sketches_allow_every_link_and_few_others(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 140), *rng.integers(140, 3000, 100).tolist()]:
        both = rng.integers(0, 2**64, n, dtype=np.uint64)
        spare = rng.integers(0, 2**64, 100 * n // percent - n, dtype=np.uint64)  # shingles outside the intersection
        left = int(rng.integers(0, len(spare) + 1))
        sets = [np.concatenate([both, spare[:left]]), np.concatenate([both, spare[left:]]), rng.integers(0, 2**64, n, dtype=np.uint64)]
        a, b, unlike = ({len(s): s[None] for s in jaccard_join.parity_sketches(x, percent)} for x in sets)
        linked = lambda x, y, i, j: [w for w in x.keys() & y.keys() if jaccard_join.possible_links(x[w], [len(sets[i])], y[w], np.array([len(sets[j])]), percent)]
        assert a.keys() & b.keys() == set(linked(a, b, 0, 1)) != set()
        assert percent < 80 or n < 60 or not linked(a, unlike, 0, 2)


def test_only_near_copies_of_chained_texts_are_compared(spark, monkeypatch):
    """Made-up texts, each with two thirds of the next one's words, and near copies of a few."""
    rng = random.Random(8)
    parts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(302)]
    rows = [(i, " ".join(parts[i : i + 3])) for i in range(300)]
    rows += [(1000 + i, f"{text} again") for i, text in rows[:20]]
    compared = []
    keep = jaccard_join.stored_table
    monkeypatch.setattr(jaccard_join, "stored_table", lambda df, name: compared.append(keep(df, name)) or compared[-1])
    out = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), block_shingles=200).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: i % 1000 for i, _ in rows}
    assert max(r["count"] for r in compared[0].groupBy("root").count().collect()) > 20
    assert max(r["count"] for r in compared[-1].groupBy("root").count().collect()) == 2


def test_components_write_few_files(spark, monkeypatch):
    """Two chains, with more shuffle partitions than so few links need."""
    written = []
    monkeypatch.setattr(components, "stored", lambda df, stored=components.stored: written.append(stored(df)) or written[-1])
    settings = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        links = spark.createDataFrame([(i, i + 2) for i in range(200)], "a long, b long")
        found = components.connected_components(links, 2)
        assert sorted(map(tuple, found.collect())) == [(i, i % 2) for i in range(202)]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(df.rdd.getNumPartitions() for df in written) <= 2
