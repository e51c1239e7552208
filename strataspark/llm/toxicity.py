"""Toxicity by nearest labelled examples, found by block-max search.

A text is compared only through the terms that mark toxic examples: words and beginnings of
words. The similarity is the TF-IDF cosine over these terms, not over all words of the texts:
the many others would drown the few that tell. A text without any gets a constant score.
The examples lie in an inverted index whose lists are cut into blocks. The largest weight in a
block bounds what its examples can score, so blocks that cannot reach the nearest examples
found so far are left out, and the examples found are still the nearest.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataspark.plans.stored import store

_WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of words that count as terms, in letters.
_STEMS = range(4, 9)
_BLOCK = 64
NEIGHBOURS = 15


@lru_cache(maxsize=200_000)
def _terms(chunk: str) -> tuple[str, ...]:
    """The terms of a part of a text without spaces; stems end in a star."""
    return tuple(t for w in _WORD.findall(chunk.lower()) for t in (w, *(w[:n] + "*" for n in _STEMS if n < len(w))))


@F.arrow_udf(T.ArrayType(T.StringType()))
def distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array([list({t for part in set((x.as_py() or "").split()) for t in _terms(part)}) for x in texts], pa.list_(pa.string()))


def telling_terms(texts: DataFrame, most: int = 2_000, least_toxic: int = 4, least_ratio: float = 6.0) -> list[str]:
    """The terms that occur much more often in toxic ``texts`` (``text``, ``toxic``)."""
    totals = texts.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")).first()
    found = texts.select("toxic", F.explode(distinct_terms("text")).alias("term")).groupBy("term")
    counts = found.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")).where(f"toxic >= {least_toxic}")
    ratio = ((F.col("toxic") + 0.5) / (totals.toxic + 1)) / ((F.col("other") + 0.5) / (totals.other + 1))
    best = counts.withColumn("ratio", ratio).where(f"ratio >= {least_ratio}").orderBy(F.desc(F.col("toxic") * F.log("ratio")), "term").limit(most)
    return sorted(r.term for r in best.collect())


def count_column(vocabulary: list[str]):
    """A column function: the terms of ``vocabulary`` in a text, as numbers, once per occurrence."""
    number = {term: i for i, term in enumerate(vocabulary)}
    known: dict[str, tuple[int, ...]] = {}

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            parts = (text.as_py() or "").split()
            for part in {p for p in parts if p not in known}:
                known[part] = tuple(number[t] for t in _terms.__wrapped__(part) if t in number)
            rows.append([i for found in filter(None, map(known.__getitem__, parts)) for i in found])
            if len(known) > 800_000:
                known.clear()
        return pa.array(rows, pa.list_(pa.int32()))

    return count


class BlockMaxIndex:
    """Labelled examples by term. ``rows`` are (doc_id, toxic, terms), ``weights`` the inverse
    document frequency of each term."""

    def __init__(self, rows: list[tuple[int, int, list[int]]], weights: np.ndarray):
        self.weights = weights
        plain = [toxic for _, toxic, terms in rows if not terms]
        #: Score of a text that shares no term with any example.
        self.base = (sum(plain) + 0.5) / (len(plain) + 10)
        # Examples with the same leading terms come to lie in the same blocks.
        rows = sorted((self._vector(terms), toxic, doc_id) for doc_id, toxic, terms in rows if terms)
        self.ids, self.toxic = np.array([r[2] for r in rows], np.int64), np.array([r[1] for r in rows], float)
        self.blocks = -(-len(rows) // _BLOCK)
        lists: dict[int, list[tuple[int, float]]] = {}
        for at, (vector, _, _) in enumerate(rows):
            for term, weight in vector:
                lists.setdefault(term, []).append((at, weight))
        self.lists = {}
        for term, found in lists.items():
            at, weight = np.array([f[0] for f in found]), np.array([f[1] for f in found])
            starts = np.searchsorted(at, np.arange(self.blocks + 1) * _BLOCK)
            most = np.zeros(self.blocks)
            np.maximum.at(most, at // _BLOCK, weight)
            self.lists[term] = at, weight, starts, most
        self.cache: dict[tuple, tuple[float, list[int]]] = {}
        self.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        if rows:
            self._calibrate([r[0] for r in rows])

    def _vector(self, terms: list[int]) -> tuple[tuple[int, float], ...]:
        raw = {t: (1 + np.log(n)) * self.weights[t] for t, n in Counter(terms).items()}
        norm = sum(w * w for w in raw.values()) ** 0.5
        return tuple(sorted(((t, float(w / norm)) for t, w in raw.items()), key=lambda x: (-x[1], x[0])))

    def nearest(self, vector: tuple, k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of the highest cosine (ties: the first in the index), best first."""
        lists = [(w, *self.lists[t]) for t, w in vector if t in self.lists]
        if not lists:
            return []
        bounds = sum(w * most for w, _, _, _, most in lists)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == k and bounds[block] < -best[-1][0] - 1e-12:
                break
            scores = np.zeros(_BLOCK)
            for w, at, weight, starts, _ in lists:
                a, b = starts[block], starts[block + 1]
                scores[at[a:b] - block * _BLOCK] += w * weight[a:b]
            hits = np.flatnonzero(scores)
            best = sorted(best + [(-round(float(scores[h]), 12), block * _BLOCK + int(h)) for h in hits])[:k]
        return [(-s, at) for s, at in best]

    def _vote(self, found: list[tuple[float, int]]) -> float:
        total = sum(s for s, _ in found)
        return (sum(s * self.toxic[at] for s, at in found) + self.base) / (total + 1)

    def _calibrate(self, vectors: list[tuple]) -> None:
        """Map votes to observed shares of toxic examples, each voted on by the others."""
        memo: dict[tuple, list[tuple[float, int]]] = {}
        votes = []
        for own, vector in enumerate(vectors):
            if vector not in memo:
                memo[vector] = self.nearest(vector, NEIGHBOURS + 1)
            votes.append(self._vote([f for f in memo[vector] if f[1] != own][:NEIGHBOURS]))
        # Pool neighbours until the shares rise with the votes.
        pools: list[list[float]] = []
        for i in np.argsort(votes, kind="stable"):
            pools.append([votes[i], self.toxic[i], 1])
            while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
        self.levels = np.array([p[0] / p[2] for p in pools]), np.array([(p[1] + self.base) / (p[2] + 1) for p in pools])

    def score(self, terms: list[int]) -> tuple[float, list[int]]:
        """The calibrated score of a text and the ids of its nearest examples."""
        if not terms:
            return self.base, []
        vector = self._vector(terms)
        if (known := self.cache.get(vector)) is None:
            found = self.nearest(vector, NEIGHBOURS)
            score = float(np.interp(self._vote(found), *self.levels)) if found else self.base
            known = self.cache[vector] = (score, [int(self.ids[at]) for _, at in found[:3]])
            if len(self.cache) > 100_000:
                self.cache.clear()
        return known


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 10_000) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) by the rows of ``labels`` (``doc_id``, ``toxic``).

    Returns ``doc_id``, ``score`` (0 to 1) and ``evidence`` (the ``doc_id`` of up to three
    nearest examples). About ``examples`` labelled texts, chosen by a hash of their id, are
    indexed; the bound keeps the index small enough to ship to every task. Document
    frequencies are counted over all documents. Null and empty texts get the share of toxic
    examples among those without telling terms. Repeated rows are scored alike. Without labels
    all scores are the same.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, examples / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    learned = store(texts.join(chosen, "doc_id"))
    vocabulary = telling_terms(learned)
    terms = store(texts.select("doc_id", count_column(vocabulary)("text").alias("terms")))
    seen = terms.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count().collect()  # a row per term
    total, weights = terms.count(), np.ones(len(vocabulary))
    for row in seen:
        weights[row.term] = np.log(1 + total / row["count"])
    rows = terms.join(learned.select("doc_id", "toxic"), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "toxic", "terms").collect()
    index = spark.sparkContext.broadcast(BlockMaxIndex([tuple(r) for r in rows], weights))

    @F.arrow_udf("struct<score double, evidence array<long>>")
    def score(found: pa.Array) -> pa.Array:
        scored = [index.value.score(t) for t in found.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], pa.list_(pa.int64()))], ["score", "evidence"])

    return terms.select("doc_id", score("terms").alias("s")).select("doc_id", "s.score", "s.evidence")
