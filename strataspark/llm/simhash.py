"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Fingerprints of 64 bits link when they differ in few bits. Cut into distance / 2 + 1 segments,
two such fingerprints agree in one segment up to a single bit. So each segment is indexed once
per bit with that bit struck out, equal variants are joined, and the whole fingerprints are then
compared. Of a large corpus, many fingerprints share a segment by chance. There the cuts are finer
and several segments together make a longer key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataspark.plans.components import connected_components
from strataspark.plans.stored import store

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``; 0 if it has no word."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, _SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-shingle] + 1).tolist()]
        hashes = [digest(joined[a:b], _SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist(), strict=True)]
    # How often each byte value stands in each of the eight places gives the bit counts.
    places = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(shingle: int):
    """A column function: the fingerprint of a text column as a 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return simhash


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _masks(cuts: int, joined: int) -> list[int]:
    """The bits of every choice of ``joined`` out of ``cuts`` segments."""
    edges = [64 * i // cuts for i in range(cuts + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(segments, joined)]


def layouts(distance: int) -> list[tuple[int, int]]:
    """(segments, how many of them make a key) for which linked fingerprints have a key that
    differs in one bit at most: on average over all keys, they differ in less than two."""
    return [(joined * distance // 2 + 1, joined) for joined in (1, 2, 3)] if distance > 1 else [(2, 1)]


def _cheapest(distance: int, prints: int) -> tuple[int, int]:
    """The layout with the fewest index rows and candidates for this many fingerprints.

    Longer keys take more rows each but bring fewer strangers together.
    """

    def cost(layout: tuple[int, int]) -> float:
        masks = _masks(*layout)
        return sum(m.bit_count() * (1 + prints / 2 ** m.bit_count()) for m in masks)

    return min(layouts(distance), key=cost)


def similar_fingerprints(prints: DataFrame, distance: int, layout: tuple[int, int] | None = None) -> DataFrame:
    """Links ``a`` < ``b`` between distinct values of ``prints.print`` within ``distance`` bits.

    ``layout`` is one of ``layouts``; all give the same links. By default it follows the number
    of fingerprints.
    """
    masks = _masks(*(layout or _cheapest(distance, prints.count())))
    struck = [_signed(m & ~(1 << i)) for m in masks for i in range(64) if m >> i & 1]
    variant = lambda value, mask: F.xxhash64(value.bitwiseAND(mask), mask)
    indexed = prints.select("print", F.explode(F.lit(struck)).alias("mask")).select("print", variant(F.col("print"), F.col("mask")).alias("variant"))
    a, b = indexed.alias("a"), indexed.alias("b")
    differ = F.col("a.print").bitwiseXOR(F.col("b.print"))
    # Several variants can bring the same two together: only the first of them counts. That is
    # the first key with one differing bit at most, with this bit, or else its lowest, struck out.
    first: Column = F.lit(None).cast("long")
    for mask in reversed(masks):
        mine, lowest = differ.bitwiseAND(F.lit(_signed(mask))), F.lit(_signed(mask & -mask))
        first = F.when(F.bit_count(mine) <= 1, F.lit(_signed(mask)).bitwiseXOR(F.when(mine == 0, lowest).otherwise(mine))).otherwise(first)
    same = (F.col("a.variant") == F.col("b.variant")) & (F.col("a.print") < F.col("b.print"))
    # Each fingerprint has dozens of index rows, which size estimates don't know of: without the
    # hint, Spark could send the whole index through the driver to broadcast it.
    links = a.join(b.hint("merge"), same & (F.bit_count(differ) <= distance) & (F.col("a.variant") == variant(F.col("a.print"), first)))
    return links.select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """``prints``, one row for each ``print``, with the ``component`` of linked fingerprints."""
    prints = store(prints)
    groups = store(connected_components(similar_fingerprints(prints.select("print"), distance)))
    return prints.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose fingerprints are linked, directly or not.

    Returns ``doc_id``, ``fingerprint`` (64-bit integer) and ``component_id``, the smallest
    ``doc_id`` of the group, for each row. A text without words, empty or null, has
    fingerprint 0 and is linked like any other. Repeated rows stay and share their group; a
    row with a null ``doc_id`` is grouped by its text but never names a group unless the
    whole group has none. Other columns are ignored. An empty table gives no rows.

    Texts are read once. Equal fingerprints collapse before links are sought, so copies cost
    one row however many there are.
    """
    marked = store(docs.select(F.col("doc_id").cast("long"), fingerprints(shingle)(F.col("text").cast("string")).alias("print")))
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    named = _components(prints, distance)
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(least, "component").select("print", "component_id")
    return marked.join(members, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: that of the smallest ``doc_id``.

    Rows are told apart by a stored number, not by ``doc_id``, so one of several rows with the
    same ``doc_id`` stays. A row with a null ``doc_id`` stays only if its group has no other.
    All columns are returned.
    """
    row = "_row"
    while row in {n.lower() for n in docs.columns}:
        row = "_" + row
    numbered = store(docs.withColumn(row, F.monotonically_increasing_id()), compression="zstd")
    marked = store(numbered.select(F.col("doc_id").cast("long"), F.col(row).alias("row"), fingerprints(shingle)(F.col("text").cast("string")).alias("print")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    groups = _components(marked.groupBy("print").agg(first), distance)
    kept = groups.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)
