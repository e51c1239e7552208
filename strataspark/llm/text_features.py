"""Numbers that describe how a text is written, whatever its language."""

from __future__ import annotations

import zlib

import numpy as np

#: Classes of bytes: lower case, upper case, digits, spaces, line feeds, sentence marks, quotes
#: and brackets, other signs, and bytes beyond ASCII.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:", "!?", "'\"()[]{}", "-_/\\@=+~`^", "#*$%&<>|"]
_TABLE = bytes(next((i for i, c in enumerate(_CLASSES) if chr(b) in c), len(_CLASSES) + (b >= 128)) for b in range(256))
_N = len(_CLASSES) + 2

N_FEATURES = _N + 9


def text_features(text: str | None) -> np.ndarray:
    """``N_FEATURES`` numbers of moderate size; an empty or null text has defined ones too."""
    data = (text or "").encode()
    words = data.split()
    n, k = max(1, len(data)), max(1, len(words))
    shares = np.bincount(np.frombuffer(data.translate(_TABLE), np.uint8), minlength=_N) / n
    lines = data.split(b"\n")
    distinct = len(set(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return np.r_[
        np.sqrt(shares),
        np.log1p(len(words)) / 5,
        distinct / k,
        np.log1p(distinct) / np.log1p(k + 1),
        np.minimum(lengths.mean(), 40) / 10,
        np.minimum(lengths.std(), 40) / 10,
        repeats / k,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)) / 5,
        # How far it packs, over a stretch that grows with the text: copies of passages show.
        min(len(zlib.compress(data, 1)) / n, 1.5),
    ]
