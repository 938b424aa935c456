"""Word hashes across slice borders and for single huge words."""

from __future__ import annotations

import numpy as np

from tabaudit.llm.words import WordHashes


def test_equal_words_have_equal_hashes_anywhere():
    words = [f"Word{i % 977}é" for i in range(150_000)]
    long = WordHashes([" ".join(words), None, "x" * 3_000_000 + " word0É word0é"])
    assert np.diff(long.first).tolist() == [150_000, 0, 3]
    alone = WordHashes([w.lower() for w in words[:977]]).hashes
    assert len(np.unique(alone)) == 977
    assert (long.hashes[:150_000] == np.resize(alone, 150_000)).all()
    assert long.hashes[-1] == alone[0] != long.hashes[-2]
