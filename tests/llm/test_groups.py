"""Similarity operators against brute force, the toxicity chain on held-out rows, and the pipeline as a whole."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from examflow.llm import ngram_join, toxicity, vector_dedup


def components(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def test_similar_documents_against_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "One", "a b c", "a b c d"]
    for size in (6, 30, 90, 300):
        base = rng.choice(words, size)
        for copy in range(12):  # a family of copies with more and more words changed
            own = base.copy()
            own[rng.integers(0, size, copy * size // 150)] = "new"
            texts.append(" ".join(own))
        texts += [texts[-1], texts[-12].upper()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int").repartition(4)
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[j:j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    want = components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, common=3).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_documents_behind_a_common_passage(spark):
    rng = np.random.default_rng(6)
    header, texts = " ".join(f"h{i}" for i in range(60)), []
    for i in range(300):  # own parts from much shorter to longer than the passage; every tenth text has a near copy
        own = [f"w{n}" for n in rng.integers(0, 5000, 5 + i % 90)]
        texts.append(f"{header} {' '.join(own)}")
        if i % 10 == 0:
            texts.append(f"{header} {' '.join(own[:-2])} new")
    sets = [{tuple(t.split()[j:j + 5]) for j in range(len(t.split()) - 4)} for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    want = components(range(len(sets)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, common=8).collect()} == want
    assert len(set(want.values())) > 200


def test_pairs_behind_a_common_passage_grow_with_the_sets(spark):
    def pairs(count):
        grams = [(i, list(range(60)) + [1000 + 100 * (i // 2) + j for j in range(40)]) for i in range(count)]
        frame = spark.createDataFrame(grams, "set long, grams array<long>")
        held = ngram_join.rarest_grams(frame, 8).withColumn("component", F.col("set"))
        return {(r.a, r.b) for r in ngram_join.sharing_rare_grams(held, 8).selectExpr("x.set a", "y.set b").collect()}

    assert pairs(200) == {(i, i + 1) for i in range(0, 200, 2)}


def test_long_unlike_sets_are_told_apart_by_their_bits(spark):
    one, other = np.random.default_rng(8).integers(0, 1 << 63, (2, 4000), dtype=np.uint64)
    near = np.concatenate([one[300:], other[:300]])
    grams = spark.createDataFrame([(i, len(each), ngram_join.parity(each, ngram_join.WIDE_BITS).tolist())
                                   for i, each in enumerate((one, other, near))], "set long, size long, bits array<long>")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(r) for r in ngram_join.within_reach(pairs, grams).collect()] == [(0, 2)]


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_vectors_against_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 16))
    rows = [((centres[i % 6] + rng.normal(scale=0.25, size=16)) * rng.uniform(0.1, 9)).astype(np.float32).tolist() for i in range(150)]
    rows += [rows[0], rows[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0], [float("inf")] + [1.0] * 15]
    labels = [None if i % 29 == 28 else i % 2 for i in range(len(rows))]
    labels[150] = labels[151] = labels[0]
    labels[157] = labels[158] = 0
    frame = spark.createDataFrame([(i, v, l, 0) for i, (v, l) in enumerate(zip(rows, labels))],
                                  "vec_id long, embedding array<float>, label int, n_links int")
    sound = [i for i, v in enumerate(rows) if v and labels[i] is not None and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b))
    links = [(a, b) for a in sound for b in sound if a < b and labels[a] == labels[b] and len(rows[a]) == len(rows[b])
             and cosine(np.float64(rows[a]), np.float64(rows[b])) >= 0.93]
    want = components(range(len(rows)), links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.similar_vectors(frame, tile=16).collect()}
    assert len(links) > 100
    assert got == {i: (sum(i in x for x in links), want[i], want[i] == i) for i in range(len(rows))}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(600):
        rude, threat = i % 5 == 0, i % 10 == 0
        body = [f"w{n}" for n in rng.integers(0, 3000, 60)] + ["grumbly" + "aeiou"[i % 3]] * rude + ["menaceful" + "xyz"[i % 3]] * threat
        rows.append((i, " ".join(rng.permutation(body)), int(rude), int(threat)))  # invented words and labels
    return spark.createDataFrame(rows, "doc_id long, text string, rude int, threat int")


def test_chain_predicts_held_out_rows(spark, labelled):
    docs = labelled.select("doc_id", "text").unionByName(spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string"))
    chain = toxicity.fit_chain(docs, labelled.where("doc_id % 3 != 0").drop("text"), ["rude", "threat"])
    scored = {r.doc_id: r for r in chain.score(docs).collect()}
    assert len(scored) == 602 and max(scored[1000].p_rude, scored[1001].p_threat) < 0.5
    held_out = [r for r in labelled.collect() if r.doc_id % 3 == 0]
    right = [(scored[r.doc_id].p_rude >= 0.5) == r.rude and (scored[r.doc_id].p_threat >= 0.5) == r.threat for r in held_out]
    assert sum(right) >= 0.97 * len(right)
    assert chain.reject(docs, "rude").columns == docs.columns


def test_chain_without_labels(labelled):
    chain = toxicity.fit_chain(labelled.select("doc_id", "text"), labelled.where("false"), ["rude", "threat"])
    assert {(r.p_rude, r.p_threat) for r in chain.score(labelled).collect()} == {(0.5, 0.5)}


@pytest.mark.parametrize("labels", ["cast(null as int) threat", "1 threat", "doc_id + 5000 doc_id, threat"])
def test_untrained_category_rejects_nothing(labelled, labels):
    docs = labelled.select("doc_id", "text")
    chosen = labelled.selectExpr("rude", *(["doc_id"] if "doc_id" not in labels else []), *labels.split(", "))
    chain = toxicity.fit_chain(docs, chosen, ["rude", "threat"])
    assert not chain.is_trained("threat") and chain.reject(docs, "threat").count() == 600


def test_category_learns_from_its_own_labels(labelled):
    docs = labelled.select("doc_id", "text")
    for rude in ("cast(null as int)", "if(doc_id % 4 = 0, null, rude)"):
        chain = toxicity.fit_chain(docs, labelled.selectExpr("doc_id", f"{rude} rude", "threat"), ["rude", "threat"])
        kept = {r.doc_id for r in chain.reject(docs, "threat", threshold=0.5).collect()}
        assert kept == {i for i in range(600) if i % 10}


def test_pipeline(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    kept = pieces.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert pieces.selectExpr("sum(length) = sum(octet_length(ids)) / 4").first()[0]


def test_candidates_are_distinct_pairs_that_can_be_similar(spark):
    bits = spark.createDataFrame([(1, [5] * 16, 80), (2, [5] * 16, 80), (3, [-6] * 16, 80)], "set long, bits array<long>, size long")
    near = spark.createDataFrame([(1, 2), (2, 1), (1, 3)], "x long, y long")
    assert [tuple(pair) for pair in ngram_join._candidates(near, bits).collect()] == [(1, 2)]
