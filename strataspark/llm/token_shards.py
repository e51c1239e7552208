"""Token ids in binary shards, with constant-time access by document key.

A folder of shards holds, for each range of documents in ascending key order:

``tokens-*.bin``  the ids of its documents one after another, little-endian and unsigned, in 16
                  bits where the vocabulary fits in them, else in 32
``tokens-*.npz``  the index: the bytes of an id, the keys and token offsets of the documents in
                  file order, and a minimal perfect hash from a key to the position of its
                  document. A stored fingerprint of each key tells keys that are not in the shard.
``manifest``      a Parquet table naming the shards that count, in order. A task that is run
                  again writes new files; what its lost attempt left is in no manifest.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strataspark.llm import perfect_hash
from strataspark.llm.encoding import read_definition, worker_encoder
from strataspark.llm.shingles import mix

_MANIFEST = "shard int, name string, first_key long, last_key long, n_docs long, n_tokens long"
_READ_BYTES = 8 << 20


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _index(keys: list[int | None], ends: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of an index file. Documents without a key come first and are not hashed;
    of documents that share a key, the hash gives the first."""
    nulls = keys.count(None)
    known, first = np.unique(np.array(keys[nulls:], np.int64), return_index=True)
    tables = perfect_hash.build(known.view(np.uint64))
    slot = perfect_hash.slots(tables, known.view(np.uint64))
    position, prints = np.zeros(len(known), np.int64), np.zeros(len(known), np.uint32)
    position[slot], prints[slot] = first + nulls, _fingerprints(known.view(np.uint64))
    return tables | {"keys": np.array([k or 0 for k in keys], np.int64), "nulls": np.array(nulls), "offsets": np.r_[0, ends], "position": position, "fingerprint": prints}


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 2, pieces: str = "words") -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write them as shards in ``folder``.

    Returns the manifest. ``end_id`` closes every document; a null text counts as empty. Rows
    with a null or repeated ``doc_id`` are all written. An empty table gives an empty
    manifest. There are as many shards as shuffle partitions with rows. ``folder`` must be
    new, on storage that all executors reach, as a path or URI that pyarrow can open.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(read_definition(tokenizer))
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, keys, sizes = worker_encoder(shipped.value, pieces), TaskContext.get().partitionId(), [], []
        name, out = f"tokens-{shard:06d}-{uuid.uuid4().hex}", None
        width = 2 if max(encoder.largest_id, end_id or 0) < 1 << 16 else 4
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}.bin")
            for key, text in zip(*batch.columns, strict=True):
                ids = np.frombuffer(encoder(text.as_py()) + end, "<u4")
                out.write(ids.astype(f"<u{width}").tobytes())
                keys.append(key.as_py())
                sizes.append(len(ids))
        if out is None:
            return
        out.close()
        ends = np.cumsum(np.array(sizes, np.int64))
        with store.open_output_stream(f"{path}/{name}.npz") as file:
            np.savez(packed := io.BytesIO(), width=np.array(width), **_index(keys, ends))
            file.write(packed.getvalue())
        named = [k for k in keys if k is not None] or [None]
        row = {"shard": shard, "name": name, "first_key": named[0], "last_key": named[-1], "n_docs": len(keys), "n_tokens": int(ends[-1])}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("name", pa.string()), *((n, pa.int64()) for n in ("first_key", "last_key", "n_docs", "n_tokens"))]))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class Shard:
    """An open shard: finds documents by key and reads their ids."""

    def __init__(self, folder: str, name: str):
        self.store, path = fs.FileSystem.from_uri(folder)
        self.payload = f"{path}/{name}.bin"
        with self.store.open_input_file(f"{path}/{name}.npz") as file:
            self.index = dict(np.load(io.BytesIO(file.read())))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of the first document with each key, or -1."""
        raw = keys.astype(np.int64).view(np.uint64)
        slot = perfect_hash.slots(self.index, raw)
        if not len(self.index["position"]):
            return slot
        known = (slot >= 0) & (self.index["fingerprint"][slot] == _fingerprints(raw))
        position = np.where(known, self.index["position"][slot], -1)
        return np.where(self.index["keys"][position] == keys, position, -1)

    def read(self, positions: Iterable[int]) -> Iterator[tuple[int, bytes]]:
        """The ids at ascending positions, in 32 bits; neighbours are read together."""
        offsets, width, run = self.index["offsets"], int(self.index["width"]), []
        with self.store.open_input_file(self.payload) as file:
            def flush():
                base = int(offsets[run[0]])
                data = np.frombuffer(file.read_at(width * (int(offsets[run[-1] + 1]) - base), width * base), f"<u{width}").astype("<u4")
                return [(p, data[int(offsets[p]) - base : int(offsets[p + 1]) - base].tobytes()) for p in run]

            for p in positions:
                if run and (p != run[-1] + 1 or 4 * (offsets[p] - offsets[run[0]]) > _READ_BYTES):
                    yield from flush()
                    run = []
                run.append(p)
            if run:
                yield from flush()


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the shards in ``folder``: ``doc_id``, ``start`` (tokens before it in
    all shards), ``n_tokens`` and ``ids``. Each shard is one task's work."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)  # a row per shard
    shards = manifest.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard = Shard(folder, name)
                keys, offsets, nulls = shard.index["keys"], shard.index["offsets"], int(shard.index["nulls"])
                # Through the hash, as a reader by key goes; copies of a key follow its first document.
                at = np.r_[np.arange(nulls), shard.find(keys[nulls:])].astype(np.int64)
                repeats = np.arange(len(at)) - np.searchsorted(at, at)
                rows, held = [], 0
                for p, ids in shard.read((at + repeats).tolist()):
                    rows.append((None if p < nulls else int(keys[p]), base + int(offsets[p]), len(ids) // 4, ids))
                    held += len(ids)
                    if held > _READ_BYTES:
                        yield _rows(rows)
                        rows, held = [], 0
                if rows:
                    yield _rows(rows)

    return shards.repartition(max(1, manifest.count())).mapInArrow(scan, "doc_id long, start long, n_tokens long, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "start", "n_tokens", "ids"])


def read_documents(spark: SparkSession, folder: str, keys: list[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents by key, as a data loader fetches them; unknown keys are left out."""
    found: dict[int, np.ndarray] = {}
    for row in spark.read.parquet(f"{folder}/manifest").collect():
        asked = np.array(sorted(k for k in set(keys) - set(found) if row.first_key is not None and row.first_key <= k <= row.last_key), np.int64)
        if len(asked):
            shard = Shard(folder, row.name)
            positions = shard.find(asked)
            read = dict(shard.read(sorted(positions[positions >= 0].tolist())))
            found |= {int(k): np.frombuffer(read[p], "<u4") for k, p in zip(asked, positions.tolist(), strict=True) if p >= 0}
    return found
