"""The whole corpus pipeline over a small folder of tables."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np

from strataspark.llm import jobs, quality_rules
from strataspark.llm.encoding import TextEncoder, read_definition


def test_stages_remove_bad_and_repeated_documents_and_pack_the_rest(spark, scratch_dir):
    rng = random.Random(8)
    # Made-up prose in which about one word in seven is a common one.
    words = [*["the", "of", "and", "to", "in"] * 100, *("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000))]
    texts = [". ".join(" ".join(rng.choices(words, k=12)) for _ in range(12)) for _ in range(60)]
    short, copies = ["too short", None, ""], [texts[0], texts[0], texts[1]]
    every = [*texts, *short, *copies]
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(every)], "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    assert {r.doc_id for r in quality_rules.passing(docs).collect()} == {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()} == {*range(60), 63, 64, 65}

    pieces = corpus_pipeline.run(spark, scratch_dir).orderBy("doc_id", "start").collect()
    kept = {p.doc_id for p in pieces}
    # The classifier was shown no bad text to tell apart. Copies lose all their lines, and of the
    # texts emptied so, which are alike, the first stays.
    assert kept <= {*range(60), 63} and len(kept) > 50
    every[63] = ""
    encoder, end = TextEncoder(read_definition(jobs.tokenizer_file("word_bpe_49k.json")), "spaces"), np.array([2], "<u4").tobytes()
    for doc_id in kept:
        assert b"".join(bytes(p.ids) for p in pieces if p.doc_id == doc_id) == encoder(every[doc_id]) + end
