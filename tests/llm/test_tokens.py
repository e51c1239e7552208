from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strataspark.llm import bpe_automaton, packing, perfect_hash, token_counts, token_shards
from strataspark.llm.encoding import TextEncoder, read_definition

BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts(n: int) -> list[str]:
    """Made-up texts of characters that tokenizers treat in special ways."""
    rng = random.Random(5)
    parts = [*"aaeest .,_-$#01\n\t'", "'s", " the", "é", "é", "²", "中文", "😀", "\r\n", "  ", "<|endoftext|>", "\x00", "İ", "ß"]
    return ["", "a" * 3000, "\n" * 50 + " x"] + ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(n)]


@pytest.mark.parametrize(("path", "pieces"), [(BYTE, "words"), (WORD, "spaces")])
def test_encoder_gives_the_ids_of_the_library(path, pieces):
    encoder, texts = TextEncoder(read_definition(path), pieces, remember=500), odd_texts(3000)
    for text, want in zip(texts, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder(text), "<u4").tolist() == want.ids, repr(text)


def test_automaton_and_transducer_agree_with_the_library():
    library, texts = Tokenizer.from_file(BYTE), odd_texts(3000)
    definition = read_definition(BYTE)
    coder, counter = bpe_automaton.AutomatonEncoder(definition), token_counts.CountingTransducer(definition, states=2000)
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, repr(text)
        assert coder.decode(ids) == library.decode(want, skip_special_tokens=False)
        for chunk in (7, 1 << 16):
            assert token_counts.count_tokens(counter, text, chunk) == len(want), repr(text)


def test_automaton_keeps_words_apart_that_begin_alike():
    vocabulary = bpe_automaton.Vocabulary(read_definition(BYTE))
    words = sorted({w[:n].encode() for w in ("internationalisation", "interest", "interests", "inner", "\u00e9t\u00e9s") for n in range(1, len(w) + 1)})
    automaton, library = bpe_automaton.WordAutomaton(words, vocabulary), Tokenizer.from_file(BYTE)
    assert [automaton.tokens(w) for w in words] == [library.encode(w.decode(), add_special_tokens=False).ids for w in words]
    # Each path is stored once.
    assert len(automaton.up) == 1 + len({w[:n] for w in words for n in range(1, len(w) + 1)})


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    tables = perfect_hash.build(keys)
    assert sorted(perfect_hash.slots(tables, np.unique(keys)).tolist()) == list(range(len(np.unique(keys))))
    assert len(perfect_hash.slots(perfect_hash.build(keys[:0]), keys)) == len(keys)


def test_packing_places_every_token_once(spark):
    texts = [None, "", "one two three", *odd_texts(40)]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    pieces = packing.pack_documents(docs, WORD, length=64).collect()
    encoder = TextEncoder(read_definition(WORD), "spaces")
    want = {(i if i else None): encoder(t) + np.array([2], "<u4").tobytes() for i, t in enumerate(texts)}
    for doc_id, ids in want.items():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        assert b"".join(part for _, part in own) == ids
    at = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert [a for a, _ in at] == np.cumsum([0, *[n for _, n in at[:-1]]]).tolist()


@pytest.mark.parametrize(("end_id", "width"), [(2, 2), (70_000, 4)])
def test_shards_read_back_in_order_and_by_key(spark, scratch_dir, end_id, width):
    texts = odd_texts(30)
    keys = [None, 7, 7, *range(20, 20 + len(texts) - 3)]
    docs = spark.createDataFrame([*zip(keys, texts, strict=True)], "doc_id long, text string")
    written = token_shards.write_shards(docs, f"{scratch_dir}/shards", BYTE, end_id)
    rows = token_shards.read_shards(spark, f"{scratch_dir}/shards").orderBy("start").collect()
    encoder, end = TextEncoder(read_definition(BYTE), "words"), np.array([end_id], "<u4").tobytes()
    assert sum(os.path.getsize(p) for p in glob.glob(f"{scratch_dir}/shards/*.bin")) == width * sum(r.n_tokens for r in written.collect())
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows[:-1]]]).tolist()
    assert [r.doc_id for r in rows] == sorted(keys, key=lambda k: -1 if k is None else k)
    assert sorted(zlib.crc32(bytes(r.ids)) for r in rows) == sorted(zlib.crc32(encoder(t) + end) for t in texts)
    found = token_shards.read_documents(spark, f"{scratch_dir}/shards", [25, 7, 10**9])
    assert set(found) == {7, 25} and found[25].tobytes() == encoder(texts[8]) + end


def test_count_column_takes_nulls(spark):
    docs = spark.createDataFrame([(None,), ("",), ("the cat",)], "text string")
    assert [r.n for r in docs.select(token_counts.count_column(docs, BYTE)(F.col("text")).alias("n")).collect()] == [0, 0, 2]


def test_words_are_asked_for_once_whatever_follows():
    encoder = TextEncoder(read_definition(WORD), "spaces")
    library, asked = encoder.known.encode, []
    encoder.known.encode = lambda piece: asked.append(piece) or library(piece)
    text = "straße straße, straße. it's it's! 3. 'tis, x'. ?! a\u0301; e.g., e.g."
    assert encoder(text) == library(text)
    assert asked.count("straße") == 1 and not {"straße,", "straße.", "it's!"} & set(asked)
