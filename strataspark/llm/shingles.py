"""Hashes of word shingles, worked out for a whole text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of the base and of its inverse, extended as longer texts come up."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = 1 << (n - 1).bit_length()
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)]) for base in (_BASE, _INVERSE))
        return self.up, self.down


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; a one-to-one mapping."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_shingle_hashes(text: str | bytes, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words (of all words, if there are fewer).

    Words are separated by ASCII white space. A word's hash is the difference of two prefix
    sums over the bytes, shifted back to the start of the text.
    """
    data = np.frombuffer(text if isinstance(text, bytes) else text.encode(), np.uint8)
    inside = np.r_[False, (data != 32) & ((data < 9) | (data > 13)), False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _POWERS.to(len(data))
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])]
    words = mix((sums[ends] - sums[starts]) * down[starts])
    size = min(size, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(_BASE) + words[i : len(words) - size + 1 + i]
    return mix(hashes)
