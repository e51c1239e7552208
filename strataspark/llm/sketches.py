"""Document fingerprints: the hashes of a text's word shingles below a fixed threshold.

The threshold is the same for all texts. So a shingle is in every sketch of a text that holds it
or in none, the sketch of a union is the union of sketches, and the share of a text found within
another can be told however short the one and long the other.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataspark.llm.shingles import word_shingle_hashes

SHINGLE_WORDS = 5

#: Share of the hash space below the threshold. Half keeps texts of ten words comparable.
KEPT_SHARE = 0.5


def sketch(text: str | None, words: int = SHINGLE_WORDS, share: float = KEPT_SHARE) -> np.ndarray:
    """The distinct 32-bit shingle hashes of a text below ``share`` of their range, ascending.

    A text of fewer than ``words`` words is one shingle itself, found only in its own copies.
    Where no hash of a text is below the threshold, its smallest one stands for it, so that only
    texts without words have an empty sketch. Such a text is found in its copies, but not in
    longer texts: with half of the range, this happens to one in 2**n texts of n shingles.
    """
    return _below(np.unique((word_shingle_hashes(text or "", words) >> np.uint64(32)).astype(np.uint32)), share)


def _below(hashes: np.ndarray, share: float) -> np.ndarray:
    return hashes[: max(1, np.searchsorted(hashes, share * 2**32))]


def merge(a: np.ndarray, b: np.ndarray, share: float = KEPT_SHARE) -> np.ndarray:
    """The sketch of two texts taken together (without shingles that span both)."""
    return _below(np.union1d(a, b), share)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller text's shingles found in the other, from 0 to 1, by their sketches.

    Two empty sketches are alike (1); an empty and another are not (0).
    """
    least = min(len(a), len(b))
    if not least:
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / least


def encode(hashes: np.ndarray) -> str:
    """A sketch as text; equal sketches give equal texts."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def decode(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) out in ascending ranges, each with its successor.

    Returns ``part``, ``visitor``, ``doc_id`` and ``text``, sorted within each task. The first
    document of every range is also sent, as a visitor, to the end of the range before it
    (from the first range to the last), so each task sees the successor of its last document.
    Texts are shuffled once. A null ``doc_id`` comes first; ties go by text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("at"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    # The lower bounds of the ranges, one number for each shuffle partition at most.
    found = rows.agg(F.min("at").alias("low"), F.percentile_approx("at", shares).alias("cuts")).first()
    bounds = np.array(sorted({found.low, *(found.cuts or [])} - {None}), np.int64)

    @F.arrow_udf("int")
    def part(at: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, at.to_numpy(zero_copy_only=False), "right").astype(np.int32) - 1)

    own = rows.select(part("at").alias("part"), F.lit(0).alias("visitor"), "at", "doc_id", "text")
    heads = rows.where(F.col("at").isin(bounds.tolist()))
    before = F.pmod(part("at") + F.lit(len(bounds) - 1), F.lit(max(1, len(bounds)))).cast("int")
    visitors = heads.select(before.alias("part"), F.lit(1).alias("visitor"), "at", "doc_id", "text")
    dealt = own.union(visitors).repartitionById(max(1, len(bounds)), F.col("part"))
    return dealt.sortWithinPartitions("visitor", "at", "text").select("part", "visitor", "doc_id", "text")


def compare_in_order(docs: DataFrame, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to every document and its successor in ascending ``doc_id``.

    ``compare`` takes ``(doc_id, text, sketch)`` of the two and returns a tuple of ``schema``.
    Each text is sketched once, besides the visitors. The successor of the last document is
    the first, and a single document succeeds itself. Null texts count as empty.
    """
    names = [field.strip().split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, done = None, False, []
        for batch in batches:
            for _, visitor, doc_id, text in zip(*batch.columns, strict=True):
                if last:
                    break
                last = bool(visitor.as_py())
                row = (doc_id.as_py(), text.as_py() or "")
                row = (*row, sketch(row[1]))
                if held:
                    done.append(compare(held, row))
                held = row
                if len(done) >= 500:
                    yield _batch(done, names, schema)
                    done = []
        if done:
            yield _batch(done, names, schema)

    return in_order_with_next(docs).mapInArrow(run, schema)


_TYPES = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}


def _batch(rows: list[tuple], names: list[str], schema: str) -> pa.RecordBatch:
    types = [_TYPES[field.split()[1]] for field in schema.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
