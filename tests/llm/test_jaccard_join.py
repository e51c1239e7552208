from __future__ import annotations

import random
import re

import pytest

from strataspark.llm.jaccard_join import similar_documents


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts(rng):
    """Unrelated texts, families of near copies, and texts that share a long passage."""
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    prose = lambda n: [word() for _ in range(n)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "a b c d e f", *[" ".join(prose(rng.randint(3, 300))) for _ in range(40)]]
    for size in (8, 30, 60, 120, 250, 800):
        base = prose(size)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + size // 60)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: len(copy) - rng.randint(0, size // 8)]))
    passage = prose(90)
    texts += [" ".join(prose(rng.randint(0, 60)) + passage + prose(rng.randint(0, 60))) for _ in range(50)]
    return texts + texts[40:50]


@pytest.mark.parametrize("costly", [0, 3, 64])
def test_same_groups_as_comparing_all(spark, costly):
    texts = made_up_texts(random.Random(4))
    sets, ids = [shingles(t) for t in texts], range(10, 10 + len(texts))
    root = dict(zip(ids, ids, strict=True))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in zip(ids, sets, strict=True):
        for j, b in zip(ids, sets, strict=True):
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    docs = spark.createDataFrame([*zip(ids, texts, [1] * len(texts), strict=True)], "doc_id long, text string, n int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, costly=costly).collect()}
    assert got == {i: (len(s), top(i)) for i, s in zip(ids, sets, strict=True)}


def test_repeated_and_null_ids(spark):
    rows = [(2, "a b c d e f g"), (2, "a b c d e f g"), (None, "a b c d e f g"), (None, "x y"), (1, None), (1, "")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(2, 3, 2), (2, 3, 2), (None, 3, 2), (None, 1, None), (1, 0, 1), (1, 0, 1)], key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
