"""The quality classifier on made-up texts: held-out accuracy, odd rows and missing labels."""

import numpy as np
import pytest

from examflow.llm import quality

SYLLABLES = ["ta", "re", "mi", "on", "el", "su", "ka", "no", "ri", "ve"]


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(5)
    word = lambda: "".join(draw.choice(SYLLABLES, draw.integers(1, 4)))
    made = []
    for n in range(600):
        words = [word() for _ in range(draw.integers(20, 80))]
        shout = n % 3 == 0  # every third text is made up as junk
        made.append((n, " ".join(w.upper() + "!!" for w in words) if shout else " ".join(words) + ".", int(not shout)))
    return made


def test_classes_of_words():
    a, b, c = (quality.word_classes(t.encode()) for t in ("one two,two", " one\ntwo , two", "one one"))
    assert a.tolist() == b.tolist() and len(a) == 4
    assert c.tolist() == [a[0], quality.AGAIN]
    long = b"ab cd " * (quality.PART // 3)
    assert quality.word_classes(long).tolist() == quality.word_classes(b"ab cd").tolist() * (quality.PART // 3)
    assert len(quality.word_classes(b"")) == 0


def test_held_out_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, score int").repartition(4)
    labels = docs.select("doc_id", docs.score.alias("quality")).where("doc_id % 5 != 0")
    odd = spark.createDataFrame([(-1, None, 0), (-1, "", 0), (-2, "ta", 0)], docs.schema)
    scores = {(r.doc_id, r.score) for r in quality.fit_quality(docs, labels).score(docs.union(odd)).collect()}
    assert len(scores) == 602 and all(0 <= score <= 1 for _, score in scores)  # the null and the empty text score alike
    assert all((score >= 0.5) == bool(texts[doc][2]) for doc, score in scores if doc >= 0 and doc % 5 == 0)


def test_without_labels(spark, texts):
    docs = spark.createDataFrame(texts[:20], "doc_id long, text string, quality int")
    for labels in (docs.where("false"), docs.selectExpr("doc_id", "cast(null as int) as quality"), docs.selectExpr("-doc_id - 1 as doc_id", "quality")):
        assert {r.score for r in quality.fit_quality(docs, labels).score(docs).collect()} == {0.5}
    one = quality.fit_quality(docs, docs.where("quality = 1").limit(1))
    assert all(r.score > 0.5 for r in one.score(docs).collect())
    assert quality.fit_quality(docs.where("false"), docs).score(docs.where("false")).count() == 0
