"""Token counts by a finite-state transducer over bytes.

The tokenizer is compiled into states and byte transitions, each marked with the number of
tokens it adds. A state stands for what has been read of a word, and knows the last token of
its encoding. Two tokens can stand side by side only if merging leaves the border between
them alone; so the last token after one more byte is the longest one that ends there and gets
on with the state before it. A transition may add less than nothing, when a byte joins tokens
that were apart. States are compiled when a text first needs them.

A chunk of text acts on whatever comes before it as a map: up to its first word border it
continues the word that is open, then it adds a fixed count and leaves its own last word
open. Such maps compose, in any grouping, so long texts are counted chunk by chunk.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataspark.llm.bpe_automaton import Vocabulary
from strataspark.llm.encoding import read_definition, word_pieces

_NEVER = 1 << 60


class CountingTransducer:
    """States with their byte transitions. State 0 is the start of a word; ``states``
    bounds their number, ``remember`` that of counted pieces."""

    def __init__(self, definition: str, states: int = 400_000, remember: int = 800_000):
        self.vocabulary = v = Vocabulary(definition)
        self.states, self.remember = states, remember
        self.ids = {label: i for i, label in v.labels.items() if i not in v.special.values()}
        self.longest = max(map(len, self.ids))
        made = {new: (order, a, b) for (a, b), (order, new) in v.merges.items()}
        #: Order in which each token comes up, with its two parts; single bytes are there first.
        self.born = {i: made.get(i, (-1, i, i)) for i in self.ids.values()}
        self.beside: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, int] = {}
        self.restart()

    def restart(self) -> None:
        self.next: dict[int, int] = {}
        self.last, self.before, self.count = [-1], [0], [0]

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether the encoding of token ``a`` followed by token ``b`` is just the two."""
        if (known := self.beside.get((a, b))) is None:
            if len(self.beside) > self.states:
                self.beside.clear()
            known = self.beside[a, b] = self._stay_apart(a, b)
        return known

    def _stay_apart(self, a: int, b: int) -> bool:
        # Undo the merges from the last one back. At each time the tokens on both sides of the
        # border must not be a pair that merges before either of them becomes part of a longer one.
        until = _NEVER
        while True:
            found = self.vocabulary.merges.get((a, b))
            if found and found[0] < until:
                return False
            (at, _, right), (bt, left, _) = self.born[a], self.born[b]
            if at < 0 and bt < 0:
                return True
            if at > bt:
                a, until = right, at
            else:
                # Of equal merges the left one comes first, so the border counts at that time too.
                b, until = left, bt + 1

    def step(self, state: int, byte: int, word: bytes, size: int) -> int:
        """The state after ``byte``, compiled on first use; ``word[:size]`` is all read by then."""
        there = self.next.get(state << 8 | byte)
        if there is None:
            there = self.next[state << 8 | byte] = len(self.last)
            trail, states = state, []
            for _ in range(min(size, self.longest)):
                states.append(trail)
                trail = self.before[trail]
            for width in range(len(states), 0, -1):
                token, entry = self.ids.get(word[size - width : size]), states[width - 1]
                if token is not None and (not entry or self.stay_apart(self.last[entry], token)):
                    self.last.append(token)
                    self.count.append(self.count[entry] + 1)
                    break
            self.before.append(state)
        return there

    def word(self, word: bytes) -> int:
        """Tokens of one pre-split word: the sum of the marks along its transitions."""
        state = total = 0
        for size, byte in enumerate(word, 1):
            there = self.step(state, byte, word, size)
            total += self.count[there] - self.count[state]
            state = there
        return total

    def closed(self, text: str) -> int:
        """Tokens of a text that stands between two word borders."""
        total, known = 0, self.pieces
        for piece in word_pieces(text):
            if (count := known.get(piece)) is None:
                count = known[piece] = sum(self.word(w.encode()) for w in self.vocabulary.words(piece))
            total += count
        if len(known) > self.remember:
            known.clear()
        if len(self.last) > self.states:
            self.restart()
        return total


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the open word before it. ``tail`` is None if the chunk has no word
    border, so that all of it (``head``) continues that word."""

    head: str
    count: int = 0
    tail: str | None = None


#: A border that shows in two characters, whatever stands around them: after a letter or digit
#: comes something else.
_BORDER = re.compile(r"(?<=[^\W_])(?=[\W_])")


def chunk_map(transducer: CountingTransducer, chunk: str) -> ChunkMap:
    first = _BORDER.search(chunk)
    if not first:
        return ChunkMap(chunk)
    # The last border: behind the last letter or digit that something else follows.
    back = re.match(r"[^\W_]*[\W_]+(?=[^\W_])", chunk[::-1])
    last = len(chunk) - back.end() if back else first.start()
    return ChunkMap(chunk[: first.start()], transducer.closed(chunk[first.start() : last]), chunk[last:])


def compose(transducer: CountingTransducer, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The map of chunk ``a`` followed by chunk ``b``."""
    if a.tail is None:
        joined = chunk_map(transducer, a.head + b.head)
        if b.tail is None:
            return joined
        if joined.tail is None:
            return ChunkMap(joined.head, b.count, b.tail)
        return ChunkMap(joined.head, joined.count + transducer.closed(joined.tail) + b.count, b.tail)
    if b.tail is None:
        joined = chunk_map(transducer, a.tail + b.head)
        if joined.tail is None:
            return ChunkMap(a.head, a.count, joined.head)
        return ChunkMap(a.head, a.count + transducer.closed(joined.head) + joined.count, joined.tail)
    return ChunkMap(a.head, a.count + transducer.closed(a.tail + b.head) + b.count, b.tail)


def scan(transducer: CountingTransducer, maps: list[ChunkMap]) -> list[ChunkMap]:
    """Maps of all prefixes, by doubling: round ``i`` joins maps ``2**i`` apart, independently."""
    step = 1
    while step < len(maps):
        maps = maps[:step] + [compose(transducer, a, b) for a, b in zip(maps, maps[step:], strict=False)]
        step *= 2
    return maps


def count_tokens(transducer: CountingTransducer, text: str, chunk_chars: int) -> int:
    """Tokens of a whole text. Special tokens count as one each."""
    v = transducer.vocabulary
    if v.specials and any(s in text for s in v.special):
        parts = v.specials.split(text)
        return sum(1 if p in v.special else count_tokens(transducer, p, chunk_chars) for p in parts if p)
    if len(text) <= chunk_chars:
        return transducer.closed(text)
    chunks = [chunk_map(transducer, text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
    whole = scan(transducer, chunks)[-1]
    return transducer.closed(whole.head) + whole.count + transducer.closed(whole.tail or "")


@lru_cache(maxsize=1)
def _worker(definition: str) -> CountingTransducer:
    return CountingTransducer(definition)


def count_column(docs: DataFrame, tokenizer: str, chunk_chars: int = 65_536):
    """A column function: the number of tokens of each text, without added special tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file. Null and empty texts have none.
    Longer texts than ``chunk_chars`` are counted in chunks, with the same result.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        transducer = _worker(shipped.value)
        return pa.array(np.array([count_tokens(transducer, t.as_py() or "", chunk_chars) for t in texts], np.int64))

    return count
