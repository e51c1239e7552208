"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

The universe of shingles is partitioned: a hash deals them into segments, the same for all
documents of a band of sizes. Two similar sets differ in few shingles, at most ``H``, so of any
``H + 1`` segments they agree in one. The sets are indexed by what they hold in each segment, and
only sets that meet there are compared, first by small sketches, then by all shingles.

Some segments are cheap to look up and others are shared by many sets, such as those that hold a
common passage and nothing else. There are more segments than ``H + 1``, so a set can leave out a
few costly ones. A set with too many of these looks up one-deletion neighbourhoods instead: a
segment that is matched up to one shingle counts for two. It takes the segments and neighbourhoods
that cost least until they add up to ``H + 1``.

Sets that are linked already, directly or not, need no comparison. So a large group of copies is
joined in a few rounds, each comparing its members with a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strataspark.plans.components import connected_components
from strataspark.llm.shingles import mix, word_shingle_hashes
from strataspark.plans.stored import store

#: A segment is costly if it would bring together a set and more others than this.
COSTLY = 64

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Hashes of the distinct shingles of ``words`` words, in ascending order, A-Z as a-z."""
    return np.unique(word_shingle_hashes((text or "").encode().translate(_LOWER), words))


@lru_cache(maxsize=4)
def _bands(percent: int) -> list[int]:
    """The least size of each band: sets can only be similar within a band or to the next."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(100 * starts[-1] // percent + 1)
    return starts


def scheme(size: int, percent: int, larger: bool) -> tuple[int, int, int] | None:
    """How a set of ``size`` is cut to meet sets of its own band, or as the ``larger`` one those
    of the band before: (band, segments that must be looked up, segments)."""
    starts = _bands(percent)
    band = int(np.searchsorted(starts, size, "right")) - 1 - larger
    if band < 0:
        return None
    small = starts[band + 1] - 1
    needed = (small + 100 * small // percent) * (100 - percent) // (100 + percent) + 1
    return band, needed, needed + max(10, needed // 6)


def segment_places(shingles: np.ndarray, band: int, n: int) -> np.ndarray:
    """Which of the ``n`` segments of a band each shingle belongs to."""
    return ((mix(shingles + np.uint64(band + 1)) >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


class Segments:
    """The shingles of one set by segment. ``sums`` identify what a segment holds, and taking a
    shingle out of a segment takes its own number off the sum."""

    def __init__(self, shingles: np.ndarray, band: int, n: int):
        place = segment_places(shingles, band, n)
        order = np.argsort(place, kind="stable")
        self.place, self.numbers, self.band = place[order], mix(shingles[order]), band
        self.starts = np.flatnonzero(np.r_[True, self.place[1:] != self.place[:-1]])
        self.sums = np.add.reduceat(self.numbers, self.starts)

    def keys(self, places: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return mix(sums + mix(places + np.uint64(self.band << 32))).view(np.int64)

    def whole(self) -> np.ndarray:
        return self.keys(self.place[self.starts], self.sums)

    def shortened(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the segments of two shingles or more with one taken out, and their places."""
        sizes = np.diff(np.r_[self.starts, len(self.place)])
        some = np.repeat(sizes > 1, sizes)
        return self.keys(self.place[some], (np.repeat(self.sums, sizes) - self.numbers)[some]), self.place[some]


#: Numbers of 64 bits in a sketch.
_SKETCH = 8


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of shingles fall on them. Each shingle that only one
    of two sets has changes one bit, so the sets differ in at least as many as their sketches."""
    counts = np.bincount((mix(~shingles) >> np.uint64(55)).astype(np.int64), minlength=64 * _SKETCH)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _can_be_similar(percent: int) -> Column:
    """Whether the sketches and sizes of rows ``a`` and ``b`` leave room for a similar pair."""
    differ = sum((F.bit_count(F.get("a.sketch", F.lit(i)).bitwiseXOR(F.get("b.sketch", F.lit(i)))) for i in range(_SKETCH)), F.lit(0))
    far = F.greatest(differ, F.abs(F.col("a.n") - F.col("b.n")))
    return far * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)


def _described(words: int, percent: int):
    """Column function: the set of a text by its hash, its size, its sketch and, for both roles,
    how many filled segments it has beyond those needed. No set for a text without words."""

    @F.arrow_udf("struct<set_id: long, n: long, spare: int, spare_larger: int, sketch: array<long>>")
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            shingles = shingle_set(text.as_py(), words)
            spare = []
            for larger in (False, True):
                cut = scheme(len(shingles), percent, larger) if len(shingles) else None
                spare.append(np.count_nonzero(np.bincount(segment_places(shingles, cut[0], cut[2]).astype(np.int64))) - cut[1] if cut else None)
            set_id = int(mix(mix(shingles).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None
            rows.append((set_id, len(shingles), *spare, sketch(shingles)))
        types = {"set_id": pa.int64(), "n": pa.int64(), "spare": pa.int32(), "spare_larger": pa.int32(), "sketch": pa.list_(pa.int64())}
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))

    return describe


def _indexed(words: int, percent: int):
    """Column function: the set's hash and the keys of its segments in both roles."""

    @F.arrow_udf("struct<set_id: long, own: array<long>, larger: array<long>>")
    def index(texts: pa.Array) -> pa.Array:
        ids, keys = [], ([], [])
        for text in texts:
            shingles = shingle_set(text.as_py(), words)
            ids.append(int(mix(mix(shingles).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None)
            for larger in (False, True):
                cut = scheme(len(shingles), percent, larger) if len(shingles) else None
                keys[larger].append(Segments(shingles, cut[0], cut[2]).whole() if cut else np.empty(0, np.int64))
        lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, k)]).astype(np.int32), pa.array(np.concatenate([np.empty(0, np.int64), *k]))) for k in keys]
        return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), *lists], ["set_id", "own", "larger"])

    return index


def _members(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The sets that share a segment ``key`` with another: ``key``, ``set_id``, ``larger`` (its
    role) and the ``low``est set of the key. Equal sets count once."""
    found = docs.select(_indexed(words, percent)(F.col("text")).alias("s")).select("s.*")
    roles = F.explode(F.array(F.struct(F.lit(False).alias("larger"), F.col("own").alias("keys")), F.struct(F.lit(True).alias("larger"), F.col("larger").alias("keys"))))
    rows = found.select("set_id", roles.alias("role")).select("set_id", "role.larger", F.explode("role.keys").alias("key"))
    # Frames that only run forward: a key with very many rows is read as a stream.
    order = W.partitionBy("key").orderBy("set_id")
    seen = rows.withColumns({"next": F.lead("set_id").over(order), "low": F.first("set_id").over(order.rowsBetween(W.unboundedPreceding, 0))})
    return seen.where("next <> set_id or (next is null and low <> set_id)").drop("next")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One stored text of each ``wanted`` set (``set_id``, ``spot`` of a document).

    Texts take less room than the hashes of their shingles, which are worked out where needed.
    """
    found = docs.select("spot", "text").join(store(wanted), "spot")
    return store(found.dropDuplicates(["spot"]).select("set_id", "text"), compression="zstd")


def _worth_comparing(members: DataFrame, roles: DataFrame) -> DataFrame:
    """The ``members`` that can have a similar set, with what their role has to ``spare``.

    Two similar sets differ in fewer segments than must be looked up, so they share all others
    that are filled. A set that shares fewer with all the rest together is left out.
    """
    counted = members.groupBy("set_id", "larger").agg(F.count("*").alias("n"))
    likely = roles.join(counted, ["set_id", "larger"]).where("n > spare").drop("n")
    left = members.select("set_id", "larger", "key").join(likely, ["set_id", "larger"])
    lows = left.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high").drop("high")
    return store(left.join(lows, "key"))


#: Partners that a set is compared with in one group; one with more has several groups.
_PARTNERS = 256
#: Shingles that a task keeps for further comparisons.
_REMEMBERED = 4_000_000


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) of sets that are similar, by counting what they share."""
    distinct = store(pairs.where("a <> b").distinct())
    shares = distinct.groupBy("a").agg(F.ceil(F.count("*") / _PARTNERS).alias("shares"))
    dealt = distinct.join(shares, "a").select("a", F.pmod(F.xxhash64("b"), "shares").alias("share"), "b")
    # The first row of each group brings the set that the others are compared with.
    rows = store(dealt.select("a", "share", "b", F.col("b").alias("set_id")).union(dealt.select("a", "share", F.lit(None).cast("long"), "a").distinct()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, known, size = None, {}, 0
        for batch in batches:
            found = []
            for a, b, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                set_id = a if b is None else b
                if set_id not in known:
                    if size > _REMEMBERED:
                        known, size = {}, 0
                    known[set_id] = shingle_set(text, words)
                    size += len(known[set_id])
                own = known[set_id]
                if b is None:
                    centre = own
                    continue
                both = np.concatenate([centre, own])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    ready = texts.join(rows, "set_id").select("a", "share", "b", "text").repartition("a", "share").sortWithinPartitions("a", "share", "b")
    return store(ready.mapInArrow(compare, "a long, b long"))


def _closest(pairs: DataFrame) -> DataFrame:
    """Of all partners ``a`` of each set ``b``, the one that it shares most keys with."""
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n")).groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b")


def _clustered(members: DataFrame, links: DataFrame) -> DataFrame:
    """The ``members`` of keys that hold several clusters of linked sets, with their ``cluster``,
    whether it is the key's ``main`` one, and the number of ``others`` outside of that."""
    known = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    marked = members.select("key", "set_id", "larger", "spare").join(known, "set_id", "left").withColumn("cluster", F.coalesce("cluster", "set_id"))
    sizes = marked.groupBy("key", "cluster").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max_by("cluster", F.struct("n", "cluster")).alias("top"), (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    return store(marked.join(mixed, "key").select("key", "set_id", "larger", "spare", "cluster", (F.col("cluster") == F.col("top")).alias("main"), "others"))


def _across(mixed: DataFrame, skipped: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different clusters that share as many keys as similar sets do.

    ``skipped`` counts the keys of a set and role that ``mixed`` leaves out.
    """
    role = ["set_id", "larger"]
    rows = mixed.join(skipped, role, "left").join(sketches, "set_id").withColumn("least", F.col("spare") + 1 - F.coalesce("skipped", F.lit(0)))
    a, b = rows.where("not main").alias("a"), rows.alias("b")
    pairs = a.join(b, F.expr("a.key = b.key and a.cluster <> b.cluster and (b.main or a.set_id < b.set_id)") & _can_be_similar(percent))
    flipped = F.col("a.set_id") > F.col("b.set_id")
    sides = [F.greatest("a.set_id", "b.set_id").alias("a"), F.least("a.set_id", "b.set_id").alias("b"), F.when(flipped, F.col("a.larger")).otherwise(F.col("b.larger")).alias("role_a"), F.when(flipped, F.col("b.larger")).otherwise(F.col("a.larger")).alias("role_b")]
    shared = pairs.select(*sides, F.greatest("a.least", "b.least").alias("least")).groupBy("a", "b", "role_a", "role_b").agg(F.count("*").alias("n"), F.max("least").alias("least"))
    return shared.where("n >= least").select("a", "b")


def _heads(mixed: DataFrame, turn: int) -> DataFrame:
    """Sets outside the main cluster of their key, each with a member of it; another each ``turn``."""
    heads = mixed.where("main").groupBy("key").agg(F.min_by("set_id", F.xxhash64("set_id", F.lit(turn))).alias("a"))
    return _closest(mixed.where("not main").join(heads, "key").select("a", F.col("set_id").alias("b")))


def _neighbourhoods(words: int, percent: int):
    """Column function: all keys of a set in one role, whole segments and one-deletion ones."""

    @F.arrow_udf("array<struct<needed: int, segment: long, key: long, shortened: boolean>>")
    def keys(texts: pa.Array, roles: pa.Array) -> pa.Array:
        found = []
        for text, larger in zip(texts, roles, strict=True):
            shingles = shingle_set(text.as_py(), words)
            cut = scheme(len(shingles), percent, larger.as_py())
            if not cut:
                found.append([])
                continue
            parts = Segments(shingles, cut[0], cut[2])
            short, places = parts.shortened()
            rows = [*zip(parts.place[parts.starts].tolist(), parts.whole().tolist(), [False] * len(parts.starts), strict=True), *zip(places.tolist(), short.tolist(), [True] * len(short), strict=True)]
            if len(parts.starts) + len(np.unique(places)) < cut[1]:
                rows.append((-1, cut[0], False))  # too few are filled: such sets all meet
            found.append([{"needed": cut[1], "segment": s, "key": k, "shortened": d} for s, k, d in rows])
        return pa.array(found, pa.list_(pa.struct([("needed", pa.int32()), ("segment", pa.int64()), ("key", pa.int64()), ("shortened", pa.bool_())])))

    return keys


def _by_neighbourhoods(heavy: DataFrame, costly: DataFrame, texts: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of ``heavy`` sets (``set_id``, ``larger``, ``cluster``) that meet in the cheapest
    lookups which suffice for each to find all sets similar to it; none of one cluster.

    Whole segments count, but only those with ``costly`` keys are looked up again."""
    found = heavy.join(texts, "set_id").select("set_id", "larger", "cluster", F.explode(_neighbourhoods(words, percent)("text", "larger")).alias("k"))
    rows = store(found.select("set_id", "larger", "cluster", "k.*"))
    counts = rows.groupBy("key").agg(F.count_if(~F.col("shortened")).alias("whole"), F.count_if("shortened").alias("short"))
    role = ["set_id", "larger", "segment"]
    first = F.sum(F.when(F.col("shortened"), 0).otherwise(F.col("whole")))
    second = F.sum(F.col("whole") + F.when(F.col("shortened"), 0).otherwise(F.col("short")))
    costs = rows.join(counts, "key").groupBy(*role).agg(F.max("needed").alias("needed"), first.alias("first"), F.when(F.count_if("shortened") > 0, second).alias("second"))
    steps = costs.select(*role, "needed", F.posexplode(F.array("first", "second")).alias("step", "cost")).where("cost is not null")
    cheapest = W.partitionBy("set_id", "larger").orderBy("cost", "step", "segment")
    chosen = steps.withColumn("rank", F.row_number().over(cheapest)).where("rank <= needed").groupBy(*role).agg(F.max("step").alias("step"))
    # A whole segment meets whole ones, and in the second step shortened ones too.
    wanted = F.when(F.col("step") == 0, F.when(~F.col("shortened"), F.array(F.lit(False)))).when(F.col("shortened"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    met = costly.select("key").distinct().withColumn("costly", F.lit(True))
    asked = rows.join(chosen, role).join(met, "key", "left").select("set_id", "cluster", "key", "segment", "costly", F.col("shortened").alias("own"), F.explode(wanted).alias("shortened"))
    asked = asked.where("own or shortened or costly or segment < 0").join(sketches, "set_id").alias("a")
    index = rows.select("set_id", "cluster", "key", "shortened").join(sketches, "set_id").alias("b")
    pairs = asked.join(index, F.expr("a.key = b.key and a.shortened = b.shortened and a.cluster <> b.cluster") & _can_be_similar(percent))
    return pairs.select(F.greatest("a.set_id", "b.set_id").alias("a"), F.least("a.set_id", "b.set_id").alias("b"))


def _links(docs: DataFrame, sets: DataFrame, words: int, percent: int, costly: int) -> DataFrame:
    """Links that join all similar sets, directly or not."""
    both = F.explode(F.array(F.struct(F.lit(False).alias("larger"), "spare"), F.struct(F.lit(True).alias("larger"), F.col("spare_larger").alias("spare"))))
    roles = sets.select("set_id", both.alias("r")).select("set_id", "r.*").where("spare is not null")
    members = _worth_comparing(_worth_comparing(store(_members(docs, words, percent)), roles), roles)
    wanted = members.select("set_id").union(roles.where("spare < 0").select("set_id")).distinct()
    sketches = sets.select("set_id", "n", "sketch")
    texts = _texts_of(docs, sets.join(wanted, "set_id", "left_semi").select("set_id", "spot"))
    links = _similar(_closest(members.select(F.col("low").alias("a"), F.col("set_id").alias("b")).where("a <> b")), texts, words, percent)
    mixed, turn, worthwhile = _clustered(members, links), 0, True
    while worthwhile:
        turn += 1
        # The first turn spares most comparisons within families of copies.
        pairs = store(_heads(mixed if turn == 1 else mixed.where(F.col("others") > costly), turn))
        found = _similar(pairs, texts, words, percent)
        n = found.count()
        worthwhile = 10 * n > pairs.count()
        if n:
            links = links.union(found)
            mixed = _clustered(mixed, links)
    skipped = store(mixed.where(F.col("others") > costly).groupBy("set_id", "larger").agg(F.count("*").alias("skipped")))
    links = links.union(_similar(_across(mixed.where(F.col("others") <= costly), skipped, sketches, percent), texts, words, percent))
    heavy = store(roles.join(skipped, ["set_id", "larger"], "left").where("coalesce(skipped, 0) > spare").select("set_id", "larger"))
    if heavy.isEmpty():
        return links
    known = mixed.groupBy("set_id").agg(F.min("cluster").alias("cluster"))
    marked = heavy.join(known, "set_id", "left").withColumn("cluster", F.coalesce("cluster", "set_id"))
    return links.union(_similar(_by_neighbourhoods(marked, mixed.where(F.col("others") > costly), texts, sketches, words, percent), texts, words, percent))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, costly: int = COSTLY) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by the Jaccard similarity of their word shingles.

    Documents are linked if they share at least ``percent`` of all distinct shingles of the two.
    Words are what ASCII white space separates, with A-Z as a-z; a text of fewer than ``words``
    words is one shingle itself. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` linked directly or not, for each row. No link is missed, whatever
    ``costly`` is: it only moves work between lookups.

    An empty or null text has no shingles and is linked with nothing. Rows with repeated ids are
    grouped by their texts; a null ``doc_id`` never names a group unless the group has no other.
    Other columns are ignored. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("spot"))
    marked = store(rows.select("doc_id", "spot", _described(words, percent)(F.col("text")).alias("s")).select("doc_id", "spot", "s.*"))
    sets = marked.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), *[F.min(c).alias(c) for c in ("spot", "n", "spare", "spare_larger", "sketch")])
    sets = store(sets)
    groups = connected_components(_links(rows, sets, words, percent, costly)).withColumnRenamed("node", "set_id")
    named = sets.select("set_id", "first_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(least, "component").select("set_id", "component_id")
    return marked.join(members, "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
