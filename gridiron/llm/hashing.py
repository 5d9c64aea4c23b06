"""Vectorised 64-bit hashes of words and word sequences.

A word is a run of bytes other than the six ASCII white-space characters. All words
of many texts are hashed with a few numpy passes over their bytes, without a Python
object per word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, _SEGMENT_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def combine(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Hash of a sequence from the hashes of two parts that together cover it."""
    x = left * np.uint64(0xBF58476D1CE4E5B9) + right * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    edge = np.diff(np.concatenate(([True], _IS_SPACE[data], [True])).view(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def hash_words(texts: Sequence[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin among them.

    Text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``; a null text has no words.
    ``lower`` folds the letters A to Z.
    """
    raw = [t or b"" for t in texts]
    joined = b" ".join(raw)
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    starts, ends = word_spans(data)
    offsets = np.cumsum([0, *(len(t) + 1 for t in raw)])
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SEGMENT_BYTES, side="right")))
        low, n = starts[i], int(ends[j - 1] - starts[i])
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low : low + n]] * _powers_of(_BASE, n), out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = (sums[e] - sums[s]) * _powers_of(pow(_BASE, -1, 2**64), n)[s]
        i = j
    return combine(hashes, (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, by doubling shorter hashes."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    have, hashes = 1, words
    while have < length:
        step = min(have, length - have)
        hashes = combine(hashes[: len(hashes) - step], hashes[step:])
        have += step
    return hashes
