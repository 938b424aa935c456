"""Hashes of words and word shingles for a batch of texts, as numpy arrays.

Words are runs of characters other than the ASCII white space (space and
``\\t`` to ``\\r``).  A word's 64-bit hash is a polynomial of its UTF-8 bytes;
a shingle's hash combines those of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20_240_117))  # fixed: hashes agree between tasks
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_SPACE_OR_MARK = np.zeros(256, bool)
_IS_SPACE_OR_MARK[:128] = [not chr(b).isalnum() for b in range(128)]
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[_IS_SPACE] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_PLACE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 19
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base modulo 2**64, and those of its inverse."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, _SLICE + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        if size > 4 * _SLICE:
            return made[0], made[1]  # one huge word: not kept
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]


def _slices(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of about half a megabyte that end at white space."""
    at = 0
    while at < len(data):
        end = min(at + _SLICE, len(data))
        while end < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[max(at, end - 4096) : end]])
            if len(spaces):
                end = max(at, end - 4096) + int(spaces[-1]) + 1
                break
            end = min(end + 4096, len(data))
        yield at, data[at:end]
        at = end


class WordHashes:
    """Word hashes of several texts: those of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""

    def __init__(self, texts: Sequence[str | None], lower: bool = True, marks: bool = True):
        """Without ``marks``, ASCII punctuation separates words as white space does."""
        encoded = [(t or "").encode() for t in texts]
        self.data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        sizes = np.array([len(e) + 1 for e in encoded], np.int64)
        self.byte_first = np.concatenate([[0], np.cumsum(sizes)])
        table = _BYTE_LOWER if lower else _BYTE
        between = _IS_SPACE if marks else _IS_SPACE_OR_MARK
        table = np.where(between, np.uint64(0), table)
        hashes, starts = [], []
        for at, part in _slices(self.data):
            edges = np.flatnonzero(np.diff(np.concatenate([[True], between[part], [True]])))
            begin, end = edges[::2], edges[1::2]
            powers, inverse = _powers(len(part) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[part] * powers[: len(part)], dtype=np.uint64)])
            hashes.append(mix((sums[end] - sums[begin]) * inverse[begin]))
            starts.append(begin + at)
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.first = np.searchsorted(self.starts, self.byte_first)

    def __len__(self) -> int:
        return len(self.first) - 1

    def shingles(self, k: int, short: bool = True) -> Iterator[np.ndarray]:
        """For each text the hashes of its ``k``-word shingles, in order, repeats included.

        With ``short``, a text of fewer words counts as one shingle; without
        words there is none.
        """
        total = max(0, len(self.hashes) - k + 1)
        sums = np.zeros(total, np.uint64)
        for j in range(k):
            sums += self.hashes[j : j + total] * _PLACE[j]
        sums = mix(sums)
        for i in range(len(self)):
            a, b = int(self.first[i]), int(self.first[i + 1])
            if b - a >= k:
                yield sums[a : b - k + 1]
            elif b > a and short:
                part = (self.hashes[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64)
                yield mix(np.array([part + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
