"""The whole-table queries and the pipeline's stages on a small odd table: digests worked out by hand, rows kept as they are."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from examflow.llm import decontamination, packing, secret_scans, sharding

PASSAGE = "one two three four five six seven eight nine ten eleven"
# the credential is made up for the test
TEXTS = [None, "", " \n ", f"Well: {PASSAGE.upper()}, and so much more that most of this text stays when the passage goes away again",
         "same words in both of these texts", "same words in both of these texts", 'É password = "abcdefghijkl12" end', "İstanbul. " * 800]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, text, None if n % 2 else "en", "src", None if n == 3 else len(text or "")) for n, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b2", PASSAGE), ("b10", PASSAGE.title()), (None, "?"), ("b3", None), ("b4", "nowhere to be found")],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, None, None), (3, 1, None), (3, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_packed_ids_have_their_checksum(spark, root):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in TEXTS]
    rows = packing.document_sequences(spark, root).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids))
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())


def test_items_have_their_digest(spark, root):
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in decontamination.contaminated_documents(spark, root).collect()}
    count = lambda text: len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or ""))
    digest = lambda items: hashlib.sha256(items.encode()).hexdigest()
    assert got == {n: (count(text), 11, 2, digest("b10,b2"), True) if n == 3 else (count(text), 0, 0, digest(""), False)
                   for n, text in enumerate(TEXTS)}


def test_known_secrets_have_their_digest(spark, root):
    got = {r.doc_id: r for r in secret_scans.document_secrets(spark, root).collect()}
    start, end = TEXTS[6].index("password"), TEXTS[6].index('" end')
    spans = {n: f"assign:{start}:{end}" if n == 6 else "" for n in range(len(TEXTS))}
    assert {n: (r.n_assign, r.n_access, r.n_hex, r.base_sha256, r.spans) for n, r in got.items()} == {
        n: (int(n == 6), 0, 0, hashlib.sha256(each.encode()).hexdigest(), each) for n, each in spans.items()}


def test_shards_hold_every_document(spark, root):
    rows = sharding.document_shards(spark, root).collect()
    assert {r.doc_id: (r["size"], r.text_crc32, r.law) for r in rows} == {
        n: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()), "key") for n, text in enumerate(TEXTS)}
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


#: What each stage changes: documents that go, and texts that become others.
CHANGES = {
    "toxicity": (set(), {}),
    "near_duplicates": ({5}, {}),
    "benchmark_passages": (set(), {3: "Well: and so much more that most of this text stays when the passage goes away again"}),
    "secrets": (set(), {6: "É [secret]\" end"}),
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_on_odd_rows(spark, root, name, stage):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    gone, changed = CHANGES[name]
    kept = stage(spark, docs, root)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {n: changed.get(n, text) for n, text in enumerate(TEXTS) if n not in gone}
    assert stage(spark, docs.where("false"), root).count() == 0


def test_packing_stage_on_odd_rows(spark, root):
    docs, stage = spark.read.parquet(f"{root}/documents.parquet"), corpus_pipeline.STAGES[-1][1]
    assert {r.doc_id for r in stage(spark, docs, root).collect()} == set(range(len(TEXTS)))
    assert stage(spark, docs.where("false"), root).count() == 0
