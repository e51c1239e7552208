"""Hard negatives for contrastive training, by exact search with coordinate pruning.

Vectors are dealt into buckets of similar length, and large buckets into tiles. A tile keeps the
values of each coordinate in sorted lists. A vector whose inner product with an anchor reaches a
threshold lies within a certain angle of it, which bounds each of its coordinates. So for the
anchor's largest coordinates, its focus, the lists give ranges of feasible candidates. Only those
in all ranges are multiplied out in full.

Every anchor meets every tile, in tasks of one tile and one block of anchors each. Their best
results are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strataspark.plans.stored import store

#: Vectors in a tile and anchors in a block: what one task holds at a time.
TILE, BLOCK = 16_384, 4_096
#: Coordinates of an anchor that are looked up in the sorted lists.
FOCUS = 4


class Tile:
    """Vectors of similar length with sorted lists of their coordinates, after scaling to length 1."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        self.lengths = np.sqrt((rows * rows).sum(1))
        self.longest = self.lengths.max(initial=0.0)
        self.unit = rows / np.maximum(self.lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _sorted(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = np.argsort(self.unit[:, coordinate])
            self.lists[coordinate] = order, self.unit[order, coordinate]
        return self.lists[coordinate]

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """The places of all vectors whose product with ``anchor`` can be ``least`` or more."""
        length = np.sqrt(anchor @ anchor)
        if least <= 0 or not length:
            return np.arange(len(self.ids)) if least <= 0 else np.empty(0, np.int64)
        cosine = least / (length * self.longest) if self.longest else 2.0
        if cosine > 1 + 1e-9:
            return np.empty(0, np.int64)
        # A little slack keeps rounding from losing a vector on the edge of its range.
        angle = np.arccos(min(1.0, cosine)) + 1e-7
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        away = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        lows, highs = np.cos(np.minimum(np.pi, away + angle)) - 1e-9, np.cos(np.maximum(0, away - angle)) + 1e-9
        ranges = []
        for f, low, high in zip(focus.tolist(), lows, highs, strict=True):
            order, values = self._sorted(f)
            a, b = np.searchsorted(values, low, "left"), np.searchsorted(values, high, "right")
            ranges.append((b - a, f, order[a:b], low, high))
        ranges.sort(key=lambda r: r[0])
        found = ranges[0][2]
        for _, f, _, low, high in ranges[1:]:
            values = self.unit[found, f]
            found = found[(values >= low) & (values <= high)]
        return found

    def best(self, anchor: np.ndarray, allowed: np.ndarray, n: int, least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Places and products of the first ``n`` ``allowed`` vectors whose products lie from
        ``least`` to ``most``; higher products come first, then smaller ids."""
        found = self.candidates(anchor, least)
        found = found[allowed[found]]
        products = self.rows[found] @ anchor
        return self.first(found, products, n, least, most)

    def first(self, found: np.ndarray, products: np.ndarray, n: int, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        inside = (products >= least) & (products <= most)
        found, products = found[inside], products[inside]
        if len(found) > n:
            enough = products >= np.partition(products, len(products) - n)[len(products) - n]
            found, products = found[enough], products[enough]
        order = np.lexsort((self.ids[found], -products))[:n]
        return found[order], products[order]


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    return np.array(column.combine_chunks().flatten(), np.float64).reshape(n, -1)


def _tile(table: pa.Table) -> Tile:
    ids, labels = (np.array(table.column(c)) for c in ("id", "label"))
    return Tile(ids, labels, _matrix(table.column("vector"), len(ids)))


def _dealt(vectors: DataFrame, anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``vectors`` with ``tile`` and ``anchors`` with ``block``, each sent to where it is needed.

    Tiles hold vectors of one dimension and similar length.
    """
    bucket = [F.size("vector").alias("dimension"), F.floor(F.log(F.greatest(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)"), F.lit(1.0))) * 5).alias("bucket")]
    marked = vectors.select("*", *bucket)
    # One row for each length and dimension: these grow with the range of lengths, not with the rows.
    sizes = marked.groupBy("dimension", "bucket").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    before = F.sum("tiles").over(W.partitionBy("dimension").orderBy("bucket").rowsBetween(W.unboundedPreceding, 0)) - F.col("tiles")
    numbered = store(sizes.select("dimension", "bucket", "tiles", before.alias("base")))
    blocks = max(1, -(-anchors.count() // BLOCK))
    tile = (F.col("base") + F.pmod(F.xxhash64("id"), F.col("tiles"))).alias("tile")
    rows = marked.join(F.broadcast(numbered), ["dimension", "bucket"]).select("dimension", tile, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), *vectors.columns)
    tiles = numbered.groupBy("dimension").agg(F.sum("tiles").alias("tiles"))
    asked = anchors.withColumn("dimension", F.size("vector")).join(F.broadcast(tiles), "dimension")
    spread = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    # New names: both sides come from one table.
    return rows, asked.select(F.col("dimension").alias("dimension"), spread, block, *[F.col(c).alias(c) for c in anchors.columns])


_KEY = ["dimension", "tile", "block"]


def _searched(vectors: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """``search(tile, anchor row)`` for each anchor and tile; it yields rows of ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(tile_rows: pa.Table, anchor_rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if tile_rows.num_rows and anchor_rows.num_rows:
            tile, rows = _tile(tile_rows), _matrix(anchor_rows.column("vector"), anchor_rows.num_rows)
            others = anchor_rows.drop_columns(["vector"]).to_pylist()
            for anchor, vector in zip(others, rows, strict=True):
                found += search(tile, anchor, vector)
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})

    rows, asked = _dealt(vectors, anchors)
    return rows.groupBy(*_KEY).cogroup(asked.groupBy(*_KEY)).applyInArrow(run, schema)


def _ranked(found: DataFrame, by: list[str], item: str, score: str, n: int) -> DataFrame:
    order = W.partitionBy(*by).orderBy(F.desc(score), F.asc(item))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other
    labels that come close to that positive's score without passing it.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of whole numbers; ``is_anchor`` is
    a condition on it. Scores are inner products, exact while they stay below 2**53; higher ones
    come first, then smaller ids. An anchor's positives are its first ``positives`` other rows.
    The negatives of a positive score from ``least`` to ``most`` percent of its score. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; a positive without negatives gives no row.

    Rows with a null in ``id``, ``label``, ``vector`` or its values take no part, and vectors
    meet only those of their own dimension. Of rows with the same id, one counts. An empty table
    gives no rows. Other columns are ignored.
    """
    whole = vectors.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = store(whole.withColumn("is_anchor", is_anchor).select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), "is_anchor").dropDuplicates(["id"]))
    every, anchors = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")

    def nearest(tile: Tile, anchor: dict, vector: np.ndarray):
        own = (tile.labels == anchor["label"]) & (tile.ids != anchor["id"])
        # The best of a few give a threshold for all.
        few = np.flatnonzero(own)[: 16 * positives]
        _, products = tile.first(few, tile.rows[few] @ vector, positives, -np.inf, np.inf)
        at, products = tile.best(vector, own, positives, products[-1] if len(products) == positives else -np.inf)
        return zip([anchor["id"]] * len(at), tile.ids[at].tolist(), products.astype(np.int64).tolist(), strict=True)

    found = _searched(every, anchors, nearest, "anchor_id long, positive_id long, positive_score long")
    pairs = store(_ranked(found, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"))
    # With a score below zero, no other lies between its shares.
    wanted = pairs.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))

    def close(tile: Tile, anchor: dict, vector: np.ndarray):
        scores, others = anchor["scores"], tile.labels != anchor["label"]
        lows = [-(-least * s // 100) for s in scores]
        at = tile.candidates(vector, float(lows[0]))
        at = at[others[at]]
        products = tile.rows[at] @ vector
        for score, low in zip(scores, lows, strict=True):
            places, values = tile.first(at, products, negatives, low, most * score // 100)
            yield from zip([anchor["id"]] * len(places), [score] * len(places), tile.ids[places].tolist(), values.astype(np.int64).tolist(), strict=True)

    found = _searched(every, anchors.join(wanted, "id"), close, "anchor_id long, positive_score long, negative_id long, negative_score long")
    best = _ranked(found, ["anchor_id", "positive_score"], "negative_id", "negative_score", negatives)
    return pairs.join(best, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
