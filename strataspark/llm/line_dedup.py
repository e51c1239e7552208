"""Removing repeated and nearly repeated lines across a corpus.

Distinct lines get MinHash signatures of all their character shingles. Lines that agree in a
band of the signature form a bucket, whose lines are compared by exact Jaccard similarity. Links
are joined into components, and one line of each component stays: the first in the document with
the smallest ``doc_id``. Shingles are hashed and compared as arrays inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strataspark.plans.components import connected_components
from strataspark.llm.shingles import mix
from strataspark.plans.stored import store

SHINGLE_CHARS = 7
SIMILARITY = 0.8
#: Lines of similarity 0.8 share one of 6 bands of 4 hashes with 96 % probability, those of 0.9
#: with 99.8 %; most near copies have several relatives, and so more chances.
BANDS, ROWS = 6, 4
#: Lines that are compared in one go; larger buckets are dealt out in blocks of about this size.
BLOCK = 256

_LAST = (1 << 63) - 1
#: Fixed points spread over the hash range. The shingle hash nearest to one (by exclusive or) is
#: as likely shared by two lines as their Jaccard similarity.
_ANCHORS = (np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B1)).astype(np.uint32)


def _lines(docs: DataFrame) -> DataFrame:
    """Each line that has a word: its document's ``place`` in the order and ``row_id``, its
    ``pos`` and its hash ``line_id``."""
    split = F.posexplode(F.split("text", "\n")).alias("pos", "line")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"), F.xxhash64("doc_id", "text").alias("row_id"), "text")
    lines = rows.select("place", "row_id", split).where(F.col("line").rlike(r"\S"))
    return lines.select("place", "row_id", "pos", "line", F.xxhash64("line").alias("line_id"))


#: Where a line stands, as one number: of equal lines, one is read again for its text.
_SPOT = "xxhash64(row_id, pos) as spot"


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all shingles, line after line, and the place where each line's begin.

    A line shorter than a shingle is one itself.
    """
    gap = "\0" * (SHINGLE_CHARS - 1)
    codes = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    hashes = np.zeros(len(codes) - len(gap), np.uint64)
    for i in range(SHINGLE_CHARS):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += codes[i : len(hashes) + i]
    counts = np.maximum(lengths - len(gap), 1)
    starts = np.cumsum(counts) - counts
    # Shingles that reach into the gap after a line are left out.
    own = np.arange(counts.sum()) + np.repeat(np.cumsum(lengths + len(gap)) - lengths - len(gap) - starts, counts)
    return (mix(hashes[own]) >> np.uint64(32)).astype(np.uint32), starts


def band_hashes(lines: list[str]) -> np.ndarray:
    """The hash of each band of each line's signature: a row for each band."""
    hashes, starts = shingle_hashes(lines)
    least = [np.minimum.reduceat(hashes ^ anchor, starts) for anchor in _ANCHORS]
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(lines), axis=1)
    for row in range(ROWS):
        bands = mix(bands + np.array(least[row::ROWS], np.uint64) + np.uint64(1))
    return bands.view(np.int64)


def _read(lines: pa.Array) -> list[str]:
    return [line.decode(errors="replace") for line in lines.cast(pa.binary()).to_pylist()]


def _portions(lines: list[str], chars: int = 1 << 16) -> Iterator[list[str]]:
    """``lines`` in runs of about ``chars`` characters, whose arrays stay small."""
    run, size = [], 0
    for line in lines:
        run.append(line)
        size += len(line)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


_BAND_NAMES = [f"band{i}" for i in range(BANDS)]


def _signed(lines: DataFrame) -> DataFrame:
    """The distinct lines: ``place`` of the first, one ``spot``, their number ``n`` and band hashes.

    Texts are not shuffled.
    """

    @F.arrow_udf(f"struct<{','.join(f'{name}: long' for name in _BAND_NAMES)}>")
    def signature(texts: pa.Array) -> pa.Array:
        found = [band_hashes(run) for run in _portions(_read(texts))]
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate([np.empty((BANDS, 0), np.int64), *found], axis=1)], _BAND_NAMES)

    marked = lines.select("line_id", "place", F.expr(_SPOT), signature("line").alias("s")).select("line_id", "place", "spot", "s.*")
    # Equal lines have equal bands.
    found = marked.groupBy("line_id").agg(F.min("place").alias("place"), F.min("spot").alias("spot"), F.count("*").alias("n"), *[F.min(b).alias(b) for b in _BAND_NAMES])
    return found.select("line_id", "place", "spot", "n", F.array(*_BAND_NAMES).alias("bands"))


#: Bits of one map, and the most maps sent to the tasks (4 KB each, so 32 MB).
_MAP_BITS, _MOST_MAPS = 32_768, 8_192


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the ``wanted`` distinct lines (``line_id``, ``spot``).

    Bit maps of the wanted ids sort out most other lines before the join, so that their texts
    need no shuffle. With more lines than the maps can hold, more pass on to the join.
    """
    maps = min(_MOST_MAPS, 1 + 8 * wanted.count() // _MAP_BITS)
    place = f"pmod(line_id, {maps * _MAP_BITS}L) + 1"
    bits = wanted.groupBy(F.expr(f"bitmap_bucket_number({place})").alias("map")).agg(F.expr(f"bitmap_construct_agg(bitmap_bit_position({place}))").alias("bits"))
    at = f"bitmap_bit_position({place})"
    is_set = F.expr(f"shiftright(cast(conv(hex(substring(bits, cast({at} div 8 + 1 as int), 1)), 16, 10) as int), cast({at} % 8 as int)) & 1 = 1")
    likely = lines.select("line_id", F.expr(_SPOT), "line", F.expr(f"bitmap_bucket_number({place})").alias("map")).join(F.broadcast(bits), "map").where(is_set)
    # Rows repeated in full share a spot.
    return likely.join(wanted, ["line_id", "spot"], "left_semi").select("line_id", "line").dropDuplicates(["line_id"])


def similar_lines(lines: list[str], components: list[int]) -> list[tuple[int, int]]:
    """Links that join all similar ``lines`` (by place), directly or not.

    Every two lines are compared unless they are in one component already, be it one of the
    given ``components`` or one that the links found so far have made.
    """
    hashes, starts = shingle_hashes(lines)
    n, labels = len(lines), np.unique(components, return_inverse=True)[1]
    owners = np.repeat(np.arange(n, dtype=np.uint64), np.diff(np.r_[starts, len(hashes)]))
    distinct = np.unique(owners << np.uint64(32) | hashes)
    sizes = np.bincount((distinct >> np.uint64(32)).astype(np.int64), minlength=n)
    starts = np.cumsum(sizes) - sizes
    values, numbers = np.unique(distinct.astype(np.uint32), return_inverse=True)
    links, has = [], np.zeros(len(values), np.int64)
    for i in range(n - 1):
        if (labels == labels[0]).all():
            break
        if (labels[i + 1 :] == labels[i]).all():
            continue
        mine, rest = numbers[starts[i] : starts[i] + sizes[i]], starts[i + 1]
        has[mine] = 1
        shared = np.add.reduceat(has[numbers[rest:]], starts[i + 1 :] - rest)
        has[mine] = 0
        for j in i + 1 + np.flatnonzero(shared >= SIMILARITY * (sizes[i] + sizes[i + 1 :] - shared)):
            if labels[j] != labels[i]:
                links.append((i, int(j)))
                labels[labels == labels[j]] = labels[i]
    return links


def _compared(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar lines of each group (``key``, ``line_id``, ``component``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: list, ids: list, components: list, lines: list) -> pa.RecordBatch:
            edges = [0, *(np.flatnonzero(np.diff(np.array(keys, np.int64))) + 1).tolist(), len(keys)] if keys else [0]
            found = [(ids[a + i], ids[a + j]) for a, b in zip(edges, edges[1:], strict=False) if b > a + 1 for i, j in similar_lines(lines[a:b], components[a:b])]
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        held: list[list] = [[], [], [], []]
        for batch in batches:
            columns = [*(c.to_pylist() for c in batch.columns[:3]), _read(batch.column(3))]
            held = [a + b for a, b in zip(held, columns, strict=True)]
            # The last group may go on in the next batch.
            whole = held[0].index(held[0][-1]) if held[0] else 0
            if whole:
                yield links(*(c[:whole] for c in held))
                held = [c[whole:] for c in held]
        yield links(*held)

    rows = groups.join(texts, "line_id").select("key", "line_id", "component", "line")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _buckets(signed: DataFrame) -> DataFrame:
    """Each ``bucket`` of two lines or more: its number of lines ``n``, and two of them.

    Of buckets that hold the same lines, one is returned.
    """
    members = signed.select("line_id", F.explode("bands").alias("bucket"))
    sums = [F.count("*").alias("n"), F.min("line_id").alias("low"), F.max("line_id").alias("high"), F.bit_xor(F.xxhash64("line_id")).alias("mixed")]
    found = members.groupBy("bucket").agg(*sums).where("n > 1")
    return found.groupBy("n", "low", "high", "mixed").agg(F.min("bucket").alias("bucket")).drop("mixed")


def _links(signed: DataFrame, lines: DataFrame) -> DataFrame:
    """Links that join all similar distinct lines that meet in a band, directly or not.

    A large bucket is first compared in blocks, each of which also gets two lines common to all.
    That joins most copies. Then its lines of different components are compared, see ``_rest``.
    """
    buckets = store(_buckets(signed))
    members = store(signed.select("line_id", F.explode("bands").alias("bucket")).join(buckets.select("bucket", "n"), "bucket"))
    wanted = store(signed.join(members.select("line_id").distinct(), "line_id", "left_semi").select("line_id", "spot"))
    texts = store(_texts(lines, wanted))
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = members.select("bucket", F.pmod(F.xxhash64("line_id"), blocks).alias("block"), "line_id")
    common = buckets.where(F.col("n") > BLOCK).select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), F.array("low", "high").alias("both"))
    groups = dealt.union(common.select("bucket", "block", F.explode("both"))).select(F.xxhash64("bucket", "block").alias("key"), "line_id", F.col("line_id").alias("component"))
    found = store(_compared(groups, texts))
    large = members.where(F.col("n") > BLOCK)
    if large.isEmpty():
        return found
    known = store(connected_components(found))
    return known.toDF("a", "b").union(store(_compared(_rest(large, known), texts)))


def _rest(members: DataFrame, known: DataFrame) -> DataFrame:
    """Groups in which all lines of a bucket meet that are in different ``known`` components.

    Lines are dealt out in blocks by component, and every two blocks of a bucket make a group,
    but for two blocks of the same single component. So a large group of copies meets only the
    other lines of its bucket.
    """
    known = known.withColumnRenamed("node", "line_id")
    members = store(members.select("bucket", "line_id").join(known, "line_id", "left").withColumn("component", F.coalesce("component", "line_id")))
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("size")).withColumn("only", F.when(F.col("size") >= BLOCK // 2, F.col("component")))
    shares = sizes.groupBy("bucket", "only").agg(F.ceil(F.sum("size") / BLOCK).alias("blocks"))
    # Small components stay whole in a block, large ones have blocks of their own.
    salt = F.pmod(F.when(F.col("m.only").isNull(), F.xxhash64("component")).otherwise(F.xxhash64("line_id")), F.col("blocks"))
    large = sizes.where("only is not null").select("bucket", "component", "only")
    dealt = members.join(large, ["bucket", "component"], "left").alias("m").join(shares.alias("s"), F.expr("m.bucket = s.bucket and m.only <=> s.only"))
    dealt = store(dealt.select("m.bucket", "line_id", "component", "m.only", F.xxhash64(F.coalesce("m.only", F.lit(0)), F.col("m.only").isNull(), salt).alias("block")))
    blocks = dealt.select("bucket", "only", "block").distinct()
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = a.join(b, F.expr("a.bucket = b.bucket and a.block <= b.block and not coalesce(a.only = b.only, false)"))
    key = F.xxhash64("a.bucket", "a.block", "b.block").alias("key")
    sides = pairs.select(F.col("a.bucket").alias("bucket"), key, F.explode(F.array_distinct(F.array("a.block", "b.block"))).alias("block"))
    return dealt.join(sides, ["bucket", "block"]).select("key", "line_id", "component")


def _removed(docs: DataFrame) -> DataFrame:
    """The positions of the lines to remove, for each document that has any."""
    lines = _lines(docs)
    signed = store(_signed(lines))
    groups = store(connected_components(_links(signed, lines)).withColumnRenamed("node", "line_id"))
    grouped = signed.select("line_id", "place", "n").join(groups, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))
    keeper = store(grouped.groupBy("component").agg(F.min("place").alias("keeper"), F.sum("n").alias("n")).where("n > 1").drop("n"))
    repeated = store(grouped.join(keeper, "component").select("line_id", "component", "keeper"))
    found = lines.drop("line").join(repeated, "line_id")
    # Windows hold the lines that one document has of one component.
    first = F.min("pos").over(W.partitionBy("row_id", "component"))
    gone = found.select("row_id", "pos", ((F.col("place") != F.col("keeper")) | (F.col("pos") > first)).alias("gone")).where("gone")
    return gone.groupBy("row_id").agg(F.collect_set("pos").alias("gone"))


def without_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` with each repeated or nearly repeated line removed from ``text``, but for one.

    Needs ``doc_id`` and ``text``; all columns are returned, and ``removed`` names one more
    with the number of lines taken out. Lines are what line feeds separate. Lines without a
    visible character stay. No row is dropped: a text may become empty, and a null text stays
    null. Documents with a null ``doc_id`` come last in the order of which line stays. Rows
    repeated in full keep the same lines. Lines are compared whole, whatever their length.
    """
    names = ["_row_id", "_gone"]
    while {n.lower() for n in docs.columns} & set(names):
        names = ["_" + n for n in names]
    key, gone = names
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    drops = _removed(source).select(F.col("row_id").alias(key), F.col("gone").alias(gone))
    keyed = docs.withColumn(key, F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string")))
    kept = F.expr(f"""transform(array(split(text, '\\n')), l -> array_join(
        transform(array_except(sequence(0, size(l) - 1), {gone}), i -> l[i]), '\\n'))[0]""")
    text: Column = F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept)
    result = keyed.join(drops, key, "left").withColumn("text", text)
    if removed:
        result = result.withColumn(removed, F.coalesce(F.size(gone), F.lit(0)).cast("long"))
    return result.select(*docs.columns, *([removed] if removed else []))
