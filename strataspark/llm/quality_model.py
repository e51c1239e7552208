"""A quality classifier learned from good examples and unlabelled web text.

Only texts known to be good are needed as labels. The unlabelled text is a mixture of good and
bad in an unknown proportion: first the share of good text (the class prior) is estimated, then
a small network minimises the non-negative unbiased estimate of the classification risk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataspark.plans.stored import store
from strataspark.llm.text_features import N_FEATURES, text_features

_HIDDEN, _STEPS, _BATCH, _RATE = 24, 1500, 512, 0.01


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def features(texts: pa.Array) -> pa.Array:
    """``text_features`` of a text column."""
    rows = [text_features(t.as_py()) for t in texts]
    flat = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES, flat)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Network:
    """One hidden layer, trained by Adam on given slopes of the loss."""

    def __init__(self, inputs: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.w = [rng.normal(0, inputs**-0.5, (inputs, _HIDDEN)), np.zeros(_HIDDEN), rng.normal(0, _HIDDEN**-0.5, _HIDDEN), np.zeros(1)]
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.w]
        self.steps = 0

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.w[0] + self.w[1]) @ self.w[2] + self.w[3]

    def learn(self, x: np.ndarray, slopes: np.ndarray) -> None:
        hidden = np.tanh(x @ self.w[0] + self.w[1])
        back = slopes[:, None] * self.w[2] * (1 - hidden**2)
        self.steps += 1
        for i, g in enumerate((x.T @ back, back.sum(0), hidden.T @ slopes, slopes.sum(keepdims=True))):
            g = g + 1e-4 * self.w[i]
            m, v = self.moments[i] = (0.9 * self.moments[i][0] + 0.1 * g, 0.99 * self.moments[i][1] + 0.01 * g * g)
            self.w[i] = self.w[i] - _RATE * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8)


def _batches(good: np.ndarray, mixed: np.ndarray):
    """Random batches for training: ``_BATCH`` good rows, then as many of the mixture."""
    rng = np.random.default_rng(1)
    for _ in range(_STEPS):
        yield np.r_[good[rng.integers(0, len(good), _BATCH)], mixed[rng.integers(0, len(mixed), _BATCH)]]


class Scale:
    """Brings each feature to a common range, as seen in ``rows``."""

    def __init__(self, rows: np.ndarray):
        self.mean, self.spread = (rows.mean(0), rows.std(0) + 1e-3) if len(rows) else (np.zeros(N_FEATURES), np.ones(N_FEATURES))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows.reshape(-1, N_FEATURES) - self.mean) / self.spread, -8, 8)


_CUTS = np.linspace(0, 0.8, 81)


class Separation:
    """Finds the share of good text in the mixture (the class prior).

    A classifier tells good examples from the mixture as well as it can. Above any of its scores
    the mixture holds at least its good share of the good examples, so the least ratio of the two
    bounds that share. Rows belong to one of two halves (0 or 1). Each half has a network that
    learned from samples of the other, so every row can be counted by one that never saw it.
    """

    def __init__(self, good: np.ndarray, good_half: np.ndarray, mixed: np.ndarray, mixed_half: np.ndarray):
        self.nets, self.cuts = [], []
        own = np.repeat([1.0, 0.0], _BATCH)
        self.known = all(len(set(half.tolist())) == 2 for half in (good_half, mixed_half))
        if not self.known:
            return
        for half in (0, 1):
            net = Network(good.shape[1])
            for x in _batches(good[good_half != half], mixed[mixed_half != half]):
                net.learn(x, (_sigmoid(net(x)) - own) / len(x))
            self.nets.append(net)
            self.cuts.append(np.quantile(net(good[good_half == half]), _CUTS))
        self.good = np.bincount(self.levels(good, good_half), minlength=len(_CUTS) + 1)

    def levels(self, rows: np.ndarray, half: np.ndarray) -> np.ndarray:
        """How many of the cuts, which divide the good examples evenly, each row reaches."""
        found = np.zeros(len(rows), np.int64)
        for i, (net, cuts) in enumerate(zip(self.nets, self.cuts, strict=True)):
            found[half == i] = np.searchsorted(cuts, net(rows[half == i]), side="right")
        return found

    def prior(self, mixed: np.ndarray) -> float:
        """The share, from the number of rows of the mixture at each level."""
        if not self.known or not mixed.sum():
            return 0.5
        above_a, above_b = (1 - np.cumsum(n)[:-1] / n.sum() for n in (self.good, mixed))
        slack = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(self.good.sum()) + 1 / np.sqrt(mixed.sum()))
        best = np.argmin((above_b + slack) / above_a)
        return float(np.clip(above_b[best] / above_a[best], 0.05, 0.98))


class QualityModel:
    """A fitted classifier; ``prior`` is the share of good text in the mixture."""

    def __init__(self, good: np.ndarray, mixed: np.ndarray, prior: float, scale: Scale):
        self.prior, self.scale, self.net = prior, scale, Network(N_FEATURES)
        if not len(good) or not len(mixed):
            return
        p, n = prior, _BATCH
        for x in _batches(scale(good), scale(mixed)):
            out = self.net(x)
            share = _sigmoid(out)
            # Risk of taking bad text for good: that of all text, less what good text adds to it.
            bad_risk = _softplus(out[n:]).mean() - p * _softplus(out[:n]).mean()
            as_bad = np.r_[-p * share[:n], share[n:]] / n
            if bad_risk >= 0:
                self.net.learn(x, as_bad + np.r_[p * (share[:n] - 1) / n, np.zeros(n)])
            else:
                self.net.learn(x, -as_bad)  # an estimate below zero is over-fitted: step back

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.net(self.scale(rows)))

    def column(self):
        """A column function: the probability that a text is good. Null counts as empty."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            rows = [text_features(t.as_py()) for t in texts]
            return pa.array(self.scores(np.array(rows))) if rows else pa.array([], pa.float64())

        return score


def _numbers(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    return np.array(rows.flatten(), float).reshape(-1, N_FEATURES)


def _sample(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``x`` and ``half`` of about ``most`` rows chosen by a hash of ``doc_id``, whatever their order."""
    share = min(1.0, most / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = chosen.select("doc_id", "half", "x").toArrow().sort_by("doc_id")
    return _numbers(found.column("x")), np.array(found.column("half"), np.int64)


def _count_levels(measured: DataFrame, separation: Separation, scale: Scale) -> np.ndarray:
    """The number of rows of ``measured`` at each level of the separation."""

    @F.arrow_udf("int")
    def level(rows: pa.Array, half: pa.Array) -> pa.Array:
        return pa.array(separation.levels(scale(_numbers(rows)), np.array(half, np.int64)), pa.int32())

    counts = np.zeros(len(_CUTS) + 1, np.int64)
    for row in measured.select(level("x", "half").alias("level")).groupBy("level").count().collect():  # a row per level
        counts[row.level] = row["count"]
    return counts


def fit(docs: DataFrame, labels: DataFrame, examples: int = 15_000) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and the rows of ``labels`` (``doc_id``,
    ``quality``) that say 1. Other labels are not used.

    The networks learn from about ``examples`` good texts and as many unlabelled ones; the bound
    keeps the fit on the driver small at any size of the corpus. The class prior is counted over
    all ``docs``. Rows without a ``doc_id`` are not learned from. Without examples every text
    scores about 0.5.
    """
    half = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(2)).cast("int").alias("half")
    measured = store(docs.where("doc_id is not null").select("doc_id", half, features(F.col("text").cast("string")).alias("x")))
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    good, good_half = _sample(measured.join(trusted, "doc_id", "left_semi"), examples)
    mixed, mixed_half = _sample(measured, examples)
    scale = Scale(np.r_[good, mixed])
    separation = Separation(scale(good), good_half, scale(mixed), mixed_half)
    prior = separation.prior(_count_levels(measured, separation, scale)) if separation.known else 0.5
    return QualityModel(good, mixed, prior, scale)
