"""Byte-pair encoding by automaton, and decoding from its arc labels.

The pre-split words of a batch form a deterministic automaton over bytes (a tree whose paths
are the words). The merges of the tokenizer are then compiled into it one by one, in their
order. A merge of ``u`` and ``v`` acts where a ``u`` arc leads to a state with a ``v`` arc:
that state's ``v`` branch moves up and hangs on one arc for the merged token. What other words
need of the old path stays. After the last merge each word has exactly one path, and the arcs
along it are its tokens. Decoding writes out the labels of the arcs again.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataspark.llm.encoding import read_definition, word_pieces


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte: itself where it
    is printable, else the next letter from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and split rule of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        import regex

        model, letters = json.loads(definition), byte_letters()
        ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.labels = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.labels |= {i: token.encode() for token, i in self.special.items()}
        #: The labels in the order of their ids.
        self.table = pa.array(map(self.labels.get, range(max(self.labels) + 1)), pa.binary())
        self.bytes = [0] * 256
        for letter, byte in letters.items():
            self.bytes[byte] = ids[letter]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        #: (left token, right token) -> (order, merged token)
        self.order = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.merges = {(a, b): (i, merged) for i, (a, b, merged) in enumerate(self.order)}
        #: The order of the merge of each two bytes, or -1.
        self.byte_merges = np.array([[self.merges.get((a, b), (-1,))[0] for b in self.bytes] for a in self.bytes])
        # How byte-level tokenizers split words: contractions, letters, numbers, other signs
        # (each with one space before), and white space up to the last before a word.
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None


class WordAutomaton:
    """The automaton of a set of words after all merges. ``up`` and ``token`` hold, for each
    state, where its only incoming arc starts and the token on it; ``final`` the state of
    each word."""

    def __init__(self, words: list[bytes], vocabulary: Vocabulary):
        """``words`` are distinct and in ascending order, so each shares its longest known path
        with the word before it."""
        up, read, branches, final = [0], bytearray(1), defaultdict(list), {}
        before, path = b"", [0]
        for word in words:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            start, first = path[shared], len(up)
            new = range(first, first + len(word) - shared)
            if new:
                up.append(start)
                up.extend(new[:-1])
                read += word[shared:]
                # A state's first branch is the state after it and is not listed.
                if start and start + 1 != first:
                    branches[start].append(first)
            path[shared + 1 :] = new
            final[word], before = path[-1], word
        letters = np.frombuffer(read, np.uint8)
        self.up, self.token, self.final = up, np.array(vocabulary.bytes)[letters].tolist(), final
        self._merge(branches, self._first_merges(letters, vocabulary), vocabulary)

    def _first_merges(self, letters: np.ndarray, vocabulary: Vocabulary) -> defaultdict[int, list[int]]:
        """The states that end a pair of bytes with a merge, by the order of that merge."""
        up = np.array(self.up)
        orders = np.where(up > 0, vocabulary.byte_merges[letters[up], letters], -1)
        states = np.argsort(orders, kind="stable")[np.count_nonzero(orders < 0) :]
        found, starts = np.unique(orders[states], return_index=True)
        edges, states = [*starts.tolist(), len(states)], states.tolist()
        return defaultdict(list, {order: states[a:b] for order, a, b in zip(found.tolist(), edges, edges[1:], strict=False)})

    def _merge(self, below: defaultdict[int, list[int]], due: defaultdict[int, list[int]], vocabulary: Vocabulary) -> None:
        """Compile the merges in order. A merge can only make way for later ones. States are
        numbered from the root outwards, so those of one merge run from left to right."""
        up, token, merge = self.up, self.token, vocabulary.merges.get
        last = len(up) - 1
        for order, (left, right, merged) in enumerate(vocabulary.order):
            for state in sorted(due.pop(order, ())):
                middle = up[state]
                if token[middle] != left or token[state] != right:
                    continue  # another merge took one of the two arcs
                start = up[state] = up[middle]
                token[state] = merged
                if start:
                    if found := merge((token[start], merged)):
                        due[found[0]].append(state)
                    below[start].append(state)
                if state < last and up[state + 1] == state and (found := merge((merged, token[state + 1]))):
                    due[found[0]].append(state + 1)
                for other in below.get(state, ()):
                    # Branches that have moved up since are still listed; their start tells.
                    if up[other] == state and (found := merge((merged, token[other]))):
                        due[found[0]].append(other)

    def tokens(self, word: bytes) -> list[int]:
        """The arcs from the root to the word's state."""
        state, path = self.final[word], []
        while state:
            path.append(self.token[state])
            state = self.up[state]
        return path[::-1]


class AutomatonEncoder:
    """Encodes and decodes texts; words compiled before are remembered, up to a bound."""

    def __init__(self, definition: str, remember: int = 800_000):
        self.vocabulary, self.remember, self.known = Vocabulary(definition), remember, {}

    def _compile(self, words: set[str]) -> None:
        raw = {word: word.encode() for word in words}
        automaton = WordAutomaton(sorted(raw.values()), self.vocabulary)
        self.known |= {word: np.array(automaton.tokens(data), "<u4").tobytes() for word, data in raw.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the texts' new words are compiled together."""
        v = self.vocabulary
        # Pieces between safe cuts are remembered whole; only new ones are split by the rule.
        parts = [v.specials.split(t) if v.specials and any(s in t for s in v.special) else [t] for t in texts]
        pieces = [[p if p in v.special else word_pieces(p) for p in part] for part in parts]
        known = self.known
        new = set().union(*(p for part in pieces for p in part if isinstance(p, list))).difference(known)
        split = {piece: v.words(piece) for piece in new}
        if words := {w for found in split.values() for w in found if w not in known}:
            self._compile(words)
        self.known |= {piece: b"".join(map(self.known.__getitem__, found)) for piece, found in split.items() if len(found) > 1}
        ids = [
            np.frombuffer(b"".join(np.array([v.special[p]], "<u4").tobytes() if isinstance(p, str) else b"".join(map(self.known.__getitem__, p)) for p in part), "<u4")
            for part in pieces
        ]
        if len(self.known) > self.remember:
            self.known.clear()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        labels = self.vocabulary.table.take(pa.array(ids))
        if labels.null_count:
            raise ValueError("an id is not in the vocabulary")
        # Arrow keeps the labels one after the other, which is the text.
        return str(labels.buffers()[2] or b"", "utf-8", "replace")


@lru_cache(maxsize=1)
def _worker(definition: str) -> AutomatonEncoder:
    return AutomatonEncoder(definition)


#: Texts of a batch are compiled together, up to so many characters (or one text).
_BATCH_CHARS = 4_000_000


def _groups(texts: pa.Array):
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > _BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_column(docs: DataFrame, tokenizer: str):
    """A column function from texts to arrays of token ids. A null text counts as empty.

    ``tokenizer`` is the path of a byte-level tokenizer file; special tokens in a text are
    recognised, none are added.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoded = [ids for group in _groups(texts) for ids in _worker(shipped.value).encode(group)]
        ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*encoded, np.empty(0, "<u4")]).astype(np.int32))

    return encode


def decode_column(docs: DataFrame, tokenizer: str):
    """A column function from arrays of token ids to texts; null gives null."""
    shipped = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _worker(shipped.value)
        return pa.array([coder.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else None for row in ids], pa.string())

    return decode
