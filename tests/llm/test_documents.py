from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import xxhash

from strataspark.llm import jobs, line_dedup, quality_model, quality_rules, simhash, sketches, toxicity
from strataspark.plans.components import connected_components


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_similar_fingerprints_finds_all_links(spark):
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    values = {v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in seeds for k in (0, 1, 3, 4, 5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {(r.a, r.b) for r in simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "print long"), 4).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    for distance in (0, 1, 3, 4):
        linked = sorted((a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
        for layout in simhash.layouts(distance):
            assert sorted(map(tuple, simhash.similar_fingerprints(prints, distance, layout).collect())) == linked


def test_index_of_fingerprints_is_not_broadcast(spark, capsys):
    simhash.similar_fingerprints(spark.range(1000).toDF("print"), 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_keys_get_longer_with_the_number_of_fingerprints():
    few, many = (simhash._cheapest(4, n) for n in (100_000, 100_000_000))
    assert (few, many) == ((3, 1), (5, 2))


def test_one_row_of_each_group_of_documents_stays(spark):
    rng = random.Random(3)
    a, b, c = (prose(rng, 60) for _ in range(3))
    # Made-up rows: delivered twice, without ids, and copies of each other.
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, prose(rng, 60))]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (None, b), *rows[6:]])


def test_quality_measures_against_plain_counting(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b", *["\n".join(rng.choices([prose(rng, 12), prose(rng, 3), "# a | b", ""], k=6)) for _ in range(25)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _words_of_text string")
    for row in quality_rules.judge(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert set(quality_rules.passing(docs).columns) == set(docs.columns)


def test_sketches_estimate_containment():
    rng = random.Random(6)
    short, rest = prose(rng, 800), prose(rng, 9000)
    a, b = sketches.sketch(short), sketches.sketch(short + " " + rest)
    assert sketches.containment(a, b) > 0.9 and sketches.containment(a, sketches.sketch(rest)) < 0.1
    assert np.isin(sketches.merge(a, sketches.sketch(rest)), b).mean() > 0.99
    assert sketches.containment(sketches.sketch(None), sketches.sketch(" ")) == 1 and len(sketches.sketch("one")) == 1
    assert np.array_equal(sketches.decode(sketches.encode(a)), a)


def test_short_texts_are_found_in_long_ones():
    rng = random.Random(7)
    words = prose(rng, 5000).split()
    whole, every = (sketches.sketch(" ".join(words), share=share) for share in (sketches.KEPT_SHARE, 1.0))
    missed = []
    for n in range(5, 31):
        for at in rng.sample(range(len(words) - n), 20):
            text = " ".join(words[at : at + n])
            assert sketches.containment(sketches.sketch(text, share=1.0), every) == 1
            found = sketches.containment(sketches.sketch(text), whole)
            assert found in (0, 1)
            missed += [n] * (found == 0)
        assert sketches.containment(sketches.sketch(prose(rng, n)), whole) < 0.1
    # Half of the texts of one shingle have no hash below the threshold, and ever fewer longer ones.
    assert len(missed) < 40 and max(missed) < 16


def test_sketches_merge_like_texts():
    rng = random.Random(9)
    for n, m in [(0, 0), (0, 7), (5, 5), (6, 900), (400, 300)]:
        a, b = prose(rng, n), prose(rng, m)
        hashes = np.union1d(sketches.sketch(a, share=1.0), sketches.sketch(b, share=1.0))
        kept = hashes[hashes < 2**31]
        assert np.array_equal(sketches.merge(sketches.sketch(a), sketches.sketch(b)), kept if len(kept) else hashes[:1])


def test_each_document_is_compared_with_its_edited_copy_and_successor(spark, tmp_path):
    rng = random.Random(10)
    texts = [prose(rng, rng.randint(0, 300)) for _ in range(60)] + [None, "", "a", "\U0001f600 wide"]
    # Ids made up for the test, with gaps and in no order.
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.document_fingerprints(spark, str(tmp_path)).collect()}
    ordered = [(i, t or "") for i, t in sorted(rows)]
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        edited, row = text[: len(text) - half] + after[:half], got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert np.array_equal(sketches.decode(row.fingerprint), sketches.sketch(text))
        assert row.near_edited == sketches.containment(sketches.sketch(text), sketches.sketch(edited))
        assert row.near_next == sketches.containment(sketches.sketch(text), sketches.sketch(after))


def test_one_line_of_each_group_stays(spark):
    rng = random.Random(8)
    line, other = prose(rng, 40), prose(rng, 40)
    near = line.replace(line.split()[5], "changed", 1)
    texts = [(3, f"{near}\nown words here"), (1, f"{other}\n{line}\n{line}"), (2, None), (4, f"{line}\n\n{other}"), (5, "")]
    docs = spark.createDataFrame([(i, t, 9) for i, t in texts], "doc_id long, text string, _gone int")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: f"{other}\n{line}", 2: None, 3: "own words here", 4: "", 5: ""}


def test_near_copies_of_many_lines_are_found(spark):
    rng = random.Random(12)
    # Made-up lines, each with a copy in which one word differs.
    lines = [prose(rng, rng.randint(25, 60)).capitalize() for _ in range(300)]
    copies = [" ".join("changed" if i == 7 else w for i, w in enumerate(line.split())) for line in lines]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(copies)), (3, prose(rng, 50))], "doc_id long, text string")
    got = {r.doc_id: r.n for r in line_dedup.without_repeated_lines(docs, removed="n").collect()}
    assert got[1] == got[3] == 0 and got[2] >= 0.97 * len(lines)


def test_lines_that_differ_in_numbers_dates_or_names_are_found(spark):
    rng = random.Random(14)
    changes = {
        "number": lambda: str(rng.randrange(10**9, 10**10)),
        "date": lambda: f"{rng.randint(1950, 2020)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
        "name": lambda: f"{prose(rng, 1).title()} {prose(rng, 1).title()}",
    }
    for change in changes.values():
        # Made-up lines of small letters, each with a copy that has another number, date or name.
        lines = [prose(rng, 45).split() for _ in range(300)]
        own, other = ("\n".join(" ".join([*w[:20], change(), *w[20:]]) for w in lines) for _ in range(2))
        docs = spark.createDataFrame([(1, own), (2, other)], "doc_id long, text string")
        got = {r.doc_id: r.n for r in line_dedup.without_repeated_lines(docs, removed="n").collect()}
        assert got[1] == 0 and got[2] >= 0.95 * len(lines)


def test_every_similar_pair_of_a_bucket_counts(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 8)
    rng = random.Random(15)
    # Made-up chains, in which a few words change from each line to the next, and many copies.
    lines = []
    for steps in (30, 30, 5):
        words = prose(rng, 40).split()
        for _ in range(steps):
            words[rng.randrange(40)] = prose(rng, 1)
            lines.append(" ".join(words))
    lines += [lines[0].replace(lines[0].split()[9], prose(rng, 1)) for _ in range(60)]
    lines = sorted(set(lines))
    sets = [{line[i : i + 7] for i in range(len(line) - 6)} for line in lines]
    expected = list(range(len(lines)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                expected = [expected[j] if e == expected[i] else e for e in expected]
    ids = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    signed = ids.selectExpr("line_id", "line_id as spot", "array(7L, 8L) as bands")
    monkeypatch.setattr(line_dedup, "_texts", lambda lines, wanted: lines)
    found = {r.node: r.component for r in connected_components(line_dedup._links(signed, ids)).collect()}
    got = [found.get(i, i) for i in range(len(lines))]
    assert len(set(zip(got, expected, strict=True))) == len(set(got)) == len(set(expected)) > 1


def test_prior_is_estimated_and_bad_text_scores_low():
    rng = np.random.default_rng(3)
    n = quality_model.N_FEATURES
    good, bad = (rng.normal(m, 1, (k, n)) for m, k in ((0, 4000), (1.5, 600)))
    good, mixed = good[:2000], np.r_[good[2000:], bad]
    scale = quality_model.Scale(np.r_[good, mixed])
    halves = [np.arange(len(rows)) % 2 for rows in (good, mixed)]
    separation = quality_model.Separation(scale(good), halves[0], scale(mixed), halves[1])
    prior = separation.prior(np.bincount(separation.levels(scale(mixed), halves[1]), minlength=82))
    assert abs(prior - 2000 / 2600) < 0.1
    model = quality_model.QualityModel(good, mixed, prior, scale)
    assert (model.scores(rng.normal(0, 1, (500, n))) > 0.5).mean() > 0.95 and (model.scores(rng.normal(1.5, 1, (500, n))) < 0.5).mean() > 0.95


def test_quality_is_learned_from_good_examples_alone(spark):
    rng = random.Random(16)
    # Made-up documents: sentences, or strings of signs and numbers; a third of them is bad.
    kinds = [rng.random() < 0.67 for _ in range(900)]
    texts = [". ".join(prose(rng, 12).capitalize() for _ in range(6)) if good else " ".join(rng.choices(["##", "$ 77", "buy", "|||", "0x3f"], k=60)) for good in kinds]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (901, None), (902, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, good in enumerate(kinds) if i % 3 == 0], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    assert abs(model.prior - 0.67) < 0.12
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.column()("text").alias("score")).collect()}
    assert all((scores[i] >= 0.3) == good for i, good in enumerate(kinds)) and scores[901] == scores[902]
    # Without any example or any document there is nothing to learn, and all texts score alike.
    for some_docs, some_labels in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        assert quality_model.fit(some_docs, some_labels).prior == 0.5


def plain_fingerprint(text: str | None, shingle: int = 4) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [words[i : i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_of_near_duplicates_against_all_pairs(spark):
    rng = random.Random(17)
    texts = [None, "", " \n", "One", "one", "a b c", "A B C D", "\u00c9t\u00e9 \u00e9t\u00e9"]
    for _ in range(25):
        words = prose(rng, rng.randint(3, 400)).split()
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Changed"
    ids = rng.sample(range(-300, 3000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, component string")
    prints = [plain_fingerprint(t) for t in texts]
    component = list(ids)
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == set(zip(ids, prints, component, strict=True))
    assert len(set(component)) < len(set(prints)) < len(ids)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_toxicity_follows_the_nearest_examples(spark):
    rng = random.Random(18)
    # Made-up documents; invented words stand for insults.
    insults = ["zargle", "quimbo", "vexnit", "drolk"]
    toxic = [rng.random() < 0.3 for _ in range(500)]
    texts = [" ".join(rng.sample(w := prose(rng, 40).split() + (rng.choices(insults, k=4) if bad else []), len(w))) for bad in toxic]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (902, "plain words")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic) if i % 2], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == len(texts) + 3 and all((got[i].score >= 0.5) == bad for i, bad in enumerate(toxic))
    assert got[900].score == got[901].score == got[902].score < 0.1 and not got[900].evidence
    vocabulary = sorted({w for word in insults for w in (word, *(word[:n] + "*" for n in range(4, len(word))))})
    counts = [[sum(w == v or v[-1] == "*" and len(w) >= len(v) and w.startswith(v[:-1]) for w in t.split()) for v in vocabulary] for t in texts]
    weights = np.log(1 + (len(texts) + 3) / np.count_nonzero(counts, axis=0))
    with np.errstate(divide="ignore"):
        vectors = np.where(np.array(counts) > 0, 1 + np.log(counts), 0) * weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    for i in np.flatnonzero(toxic):
        exact = sorted((vectors[1::2] @ vectors[i]).tolist(), reverse=True)[:3]
        assert np.allclose([vectors[e] @ vectors[i] for e in got[i].evidence], exact)


def test_block_max_search_is_exact():
    rng = random.Random(9)
    rows = [(i, i % 2, rng.choices(range(30), k=rng.randint(0, 6))) for i in range(600)]
    index = toxicity.BlockMaxIndex(rows, np.linspace(1, 3, 30))
    vectors = {i: dict(index._vector(terms)) for i, _, terms in rows if terms}
    for _ in range(40):
        query = index._vector(rng.choices(range(30), k=4))
        exact = sorted((sum(w * vectors[i].get(t, 0) for t, w in query) for i in vectors), reverse=True)[:15]
        assert np.allclose([s for s, _ in index.nearest(query, 15)], exact)
