"""Packing documents into training sequences: concatenate all token ids and cut.

Two passes of prefix sums place every document. While encoding, each partition numbers
the tokens of its documents from zero. The totals of the partitions, summed up in order,
then shift these to global offsets. Fixed windows over the offsets are the sequences; a
document that crosses a window border leaves one piece in each window it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strataspark.llm.encoding import read_definition, worker_encoder
from strataspark.plans.stored import store

_ENCODED = "doc_id long, block int, block_start long, doc_tokens long, ids binary"


def encode_blocks(docs: DataFrame, definition: str, pieces: str, end_id: int | None) -> DataFrame:
    """Ids of each text, with its offset among the tokens of its partition (``block``)."""
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, at = worker_encoder(shipped.value, pieces), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [encoder(text.as_py()) + end for text in rows.column(1)]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                ends = at + np.cumsum(sizes)
                at = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), block, np.int32)), pa.array(ends - sizes), pa.array(sizes), pa.array(ids, pa.binary())],
                    ["doc_id", "block", "block_start", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, _ENCODED)


def cut_sequences(encoded: DataFrame, length: int) -> DataFrame:
    """Pieces of sequences of ``length`` tokens from documents placed in blocks."""
    before = W.orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    # One row for each partition that encoded documents, so it is small enough for one task
    # and for a broadcast at any size of the corpus.
    blocks = encoded.groupBy("block").agg(F.sum("doc_tokens").alias("total"))
    blocks = blocks.select("block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(blocks), "block").where("doc_tokens > 0").withColumn("at", F.expr("base + block_start"))
    pieces = f"""transform(sequence(at div {length}, (at + doc_tokens - 1) div {length}), w -> named_struct(
        'sequence_id', w,
        'start', greatest(w * {length} - at, 0L),
        'stop', least((w + 1) * {length} - at, doc_tokens)))"""
    cut = placed.select("doc_id", "doc_tokens", "at", F.expr(f"""inline(transform({pieces}, p -> named_struct(
        'sequence_id', p.sequence_id,
        'start', p.start,
        'length', p.stop - p.start,
        'ids', substring(ids, cast(4 * p.start + 1 as int), cast(4 * (p.stop - p.start) as int)))))"""))
    offset = F.expr(f"(at + start) % {length}").alias("offset")
    return cut.select("doc_id", "start", "length", "doc_tokens", "sequence_id", offset, "ids")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int | None = 2, pieces: str = "spaces") -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``length`` tokens.

    Returns one row per piece of a document: ``start`` and ``length`` within the document's
    ``doc_tokens`` ids, its place (``sequence_id``, ``offset``) and ``ids`` as little-endian
    unsigned 32-bit integers. Sequences are full, except for the last one.

    A null text counts as empty. Every row is packed, also one whose ``doc_id`` is null or
    repeated. A document without any token (empty and no ``end_id``) has no piece. Other
    columns are ignored. An empty table gives no rows.

    ``tokenizer`` is the path of a tokenizer file, ``pieces`` says how it splits texts (see
    ``encoding.PIECES``). The ids are encoded once and kept in the shared scratch folder.
    """
    encoded = store(encode_blocks(docs, read_definition(tokenizer), pieces, end_id), compression="zstd")
    return cut_sequences(encoded, length)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its ids, and the ``doc_id`` and offset of every piece in it.

    Groups are bounded, since a sequence holds no more pieces than tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.expr("aggregate(parts, cast('' as binary), (ids, p) -> concat(ids, p.ids))").alias("ids"),
        F.expr("transform(parts, p -> struct(p.doc_id, p.offset))").alias("pieces"),
    )
