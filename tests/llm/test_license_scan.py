"""License texts found in documents, against exact containment of every place."""

from __future__ import annotations

import random

from tabaudit.llm.license_scan import find_licenses, template_words
from tabaudit.llm.license_texts import LICENSE_TEXTS, TELLING_WORDS


def contained(text: str | None, template: str, telling: list[str]) -> bool:
    words, wanted = template_words(text or ""), template_words(template)
    grams = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    need = grams(wanted)
    told = {tuple(run.split()) for run in telling}
    places = (grams(words[i : i + len(wanted)]) for i in range(max(1, len(words))))
    return any(len(need & place) >= 0.8 * len(need) and told <= place for place in places)


def test_licenses_equal_exact_containment(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choice(["the", "license", "software", "work", "free", "é", "copy"]) for _ in range(n))
    texts = [None, "", "license", filler(300)]
    for template in LICENSE_TEXTS.values():
        for _ in range(6):
            words = template.split()
            if len(words) > 30 and rng.random() < 0.5:
                words[rng.randrange(len(words))] = "changed"
            texts.append(f"{filler(rng.randrange(60))}\n{' '.join(words).upper()}\n{filler(rng.randrange(60))}")
        texts.append(" ".join(template.split()[: len(template.split()) // 2]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = {(r.doc_id, r.license) for r in find_licenses(docs.union(docs.limit(30))).collect()}
    want = {(i, name) for i, t in enumerate(texts) for name, template in LICENSE_TEXTS.items() if contained(t, template, TELLING_WORDS.get(name, []))}
    assert want <= got and len(want) >= 60
    assert len(got - want) <= 3  # a window is longer than the template: a few scattered shingles may add up
    assert find_licenses(docs.limit(0)).collect() == []


def test_neighbouring_licenses(spark):
    """Excerpts of license notices: each names its own license only."""
    gnu = "redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    head = "This {} is free software{} you can "
    binary = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. "
    )
    third = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission. "
    )
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    texts = {
        "GPL-2.0": head.format("program", ";") + gnu.format("General Public", ";", "2"),
        "GPL-3.0": head.format("program", ":") + gnu.format("General Public", ",", "3"),
        "AGPL-3.0": head.format("program", ":") + gnu.format("Affero General Public", ",", "3"),
        "LGPL-2.1": head.format("library", ";") + gnu.format("Lesser General Public", ";", "2.1"),
        "GPL-2.0/notice": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0/notice": "This work is licensed under the GNU General Public License, version 3.",
        "BSD-2-Clause": binary + disclaimer,
        "BSD-3-Clause": binary + third + disclaimer,
        "MIT/licensed": "Licensed under the MIT License",
        "CC-BY-SA-4.0/notice": "Licensed under CC BY-SA 4.0",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    }
    around = "Some words before the notice. {} And some after it, about other things."
    docs = spark.createDataFrame([(name, around.format(text)) for name, text in texts.items()], "doc_id string, text string")
    assert sorted(tuple(r)[:2] for r in find_licenses(docs).collect()) == sorted((name, name) for name in texts)


def test_licenses_in_very_long_texts(spark):
    """A notice across the edge of two slices, and one near the end of a long text."""
    notice = LICENSE_TEXTS["GPL-3.0"]
    texts = [f"{'word ' * before}{notice}{' word' * 50_000}" for before in (8_150, 8_191, 8_192, 300_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_licenses(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license, r.containment) for r in found] == [(i, "GPL-3.0", 1.0) for i in range(4)]
