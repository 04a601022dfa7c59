"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, root), with the raw tables under ``root``, and returns what it keeps. Its
result is written to the shared checkpoint folder and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.decontamination import remove_passages
from examflow.llm.ngram_join import similar_documents
from examflow.llm.packing import pack_documents
from examflow.llm.secret_scans import redact_secrets
from examflow.llm.toxicity import labelled_chain
from examflow.session import new_work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` after a change of the texts."""
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return labelled_chain(spark, root).reject(docs, "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest ``doc_id`` stays."""
    return docs.join(similar_documents(docs).where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _recounted(remove_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _recounted(redact_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the packed pieces."""
    docs, work = spark.read.parquet(f"{root}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{work}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
