"""A minimal perfect hash: distinct 64-bit keys to the slots 0 .. n-1, without the keys."""

from __future__ import annotations

import numpy as np

from strataspark.llm.shingles import mix

_WORD = 64


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Tables for ``slots``. Each level keeps a bit for keys alone in their place; the others
    move on to the next level, about a fifth to a half of them each time."""
    left, words, sizes = np.unique(keys.astype(np.uint64)), [], []
    while len(left):
        size = -(-2 * len(left) // _WORD) * _WORD
        place = _place(left, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size)
        left = left[~alone[place]]
    bits = np.concatenate(words) if words else np.empty(0, "<u8")
    ranks = np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)]
    return {"hash_bits": bits, "hash_ranks": ranks, "hash_sizes": np.array(sizes, np.int64)}


def slots(tables: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; for a key that was not built in, -1 or any slot."""
    keys = keys.astype(np.uint64)
    found, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(tables["hash_sizes"].tolist()):
        place = _place(keys[left], level, size)
        word, bit = base + place // _WORD, (place % _WORD).astype(np.uint64)
        held = tables["hash_bits"][word]
        here = (held >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(held & ((np.uint64(1) << bit) - np.uint64(1)))
        found[left[here]] = (tables["hash_ranks"][word] + below)[here]
        left, base = left[~here], base + size // _WORD
    return found
