"""Token ids of whole texts from a tokenizer file, reusing the ids of words seen before.

A tokenizer library spends nearly all its time on words it has met already. The encoder
here cuts a text at places where no token can reach across, looks each piece up, and asks
the library only for pieces that are new to this worker. The ids are those of the library.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np

#: Pieces of a text for byte-level tokenizers that split words before merging. Cuts lie
#: between a letter or digit and another character, or before a space and a word. Letters stay
#: with an apostrophe before them, which may open a contraction, and with white space before
#: them that is more than one character, since its last one counts apart only before a word.
_WORD_PIECES = re.compile(r" ?[^\W_]+|[\W_]*?(?:'|\s[^\S ])[^\W_]+|[\W_]+?(?= ?[^\W_]|\Z)")


def word_pieces(text: str) -> list[str]:
    """Pieces of ``text`` that a byte-level tokenizer encodes independently."""
    return _WORD_PIECES.findall(text)


def spaced_pieces(text: str) -> list[str]:
    """Pieces for tokenizers that compose characters, drop white space and part words from punctuation."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
    return text.replace("\n", " ").split(" ")


PIECES = {"words": word_pieces, "spaces": spaced_pieces}

_PUNCTUATION = ".,;:!?"

#: Longer pieces are encoded each time instead of being remembered.
_LONGEST_KEPT = 64


class _Known(dict):
    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        # No token reaches from a letter to a punctuation mark, so a word is asked for only once,
        # whatever follows it. Some other letters turn into a letter and an accent in lower case.
        word = piece.rstrip(_PUNCTUATION)
        apart = word != piece and word[-1:].isascii() and word[-1:].isalpha()
        ids = self[word] + self[piece[len(word) :]] if apart else self.encode(piece)
        if len(piece) <= _LONGEST_KEPT:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``definition`` is the text of a tokenizer file, ``pieces`` a key of ``PIECES``. At most
    ``remember`` pieces are held, so the memory of a worker stays bounded.
    """

    def __init__(self, definition: str, pieces: str, remember: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.largest_id = max(self.library.get_vocab(with_added_tokens=True).values(), default=0)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.pieces, self.remember = PIECES[pieces], remember
        self.known = _Known(self._ask)

    def _ask(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.special):
            return self._ask(text)
        ids = b"".join(map(self.known.__getitem__, self.pieces(text)))
        if len(self.known) > self.remember:
            self.known.clear()
        return ids


@lru_cache(maxsize=2)
def worker_encoder(definition: str, pieces: str) -> TextEncoder:
    """The encoder of this Python worker, made once for all its tasks."""
    return TextEncoder(definition, pieces)


def read_definition(path: str) -> str:
    """The tokenizer file at ``path``, read by the driver and shipped with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
