"""Text quality: word vectors by random indexing, pooled per document, and a small network that judges them.

Words (runs of letters, of digits or of marks) fall into a fixed number of classes by hash. Each class has a sparse
random index vector; its word vector adds up the index vectors of its neighbours over all documents, so nothing but a
table of fixed size is learnt from the corpus, whatever its vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.arrow_text import utf8

CLASSES, DIMENSIONS, ENTRIES = 2048, 64, 2
#: Two classes of their own: a word that repeats the one before it, and the gap between two texts.
AGAIN, GAP = CLASSES, CLASSES + 1
WINDOW = 2
#: Texts are read in parts of this many bytes, cut at blanks.
PART = 1 << 20
#: Each text is pooled together with this many average words, so that a few words alone decide little.
AVERAGE_WORDS = 4.0
THRESHOLD = 0.3

_random = np.random.default_rng(20240501)
_KIND = np.array([0 if chr(b).isspace() and b < 128 else 1 if b >= 128 or chr(b).isalpha() else 2 if chr(b).isdigit() else 3
                  for b in range(256)], np.int8)
#: A word's hash adds up a random number for each pair of neighbouring bytes.
_PAIR = _random.integers(0, 1 << 32, 1 << 16, dtype=np.uint32)
_AT = np.array([_random.permutation(DIMENSIONS)[:ENTRIES] for _ in range(GAP + 1)])
_SIGN = _random.choice([-1.0, 1.0], (GAP + 1, ENTRIES))
_SIGN[GAP] = 0


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = start + PART
        if end < len(text):
            end = max(text.rfind(b" ", start, end), text.rfind(b"\n", start, end)) + 1 or end
        yield text[start:end]
        start = end


def word_classes(text: bytes) -> np.ndarray:
    """The class of every word of a UTF-8 text, in order."""
    found = []
    for part in _parts(text):
        data = np.frombuffer(part, np.uint8)
        kind = _KIND[data]
        starts = np.flatnonzero(np.diff(kind, prepend=-1))
        pairs = data.astype(np.uint16)
        pairs[1:] += pairs[:-1] << 8
        pairs[starts] = data[starts]
        sums = np.add.reduceat(_PAIR[pairs], starts, dtype=np.uint32)
        found.append(sums[kind[starts] > 0] % CLASSES)
    words = np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)
    words[1:][words[1:] == words[:-1]] = AGAIN
    return words


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One vector of length 1 for each word class, from all texts: where it occurs plus its own index vector.

    Every task sums up the neighbours' index vectors for the classes it meets; Spark adds the tasks' rows. Null and
    empty texts add nothing.
    """
    names = [f"v{n}" for n in range(DIMENSIONS)]

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, gap = np.zeros((GAP + 1) * DIMENSIONS), np.full(WINDOW, GAP)

        def add(texts: list[np.ndarray]) -> None:
            words = np.concatenate(texts)
            for distance in range(1, WINDOW + 1):
                for word, other in ((words[:-distance], words[distance:]), (words[distance:], words[:-distance])):
                    for entry in range(ENTRIES):
                        np.add(total, np.bincount(word * DIMENSIONS + _AT[other, entry], _SIGN[other, entry], len(total)), total)

        for batch in batches:
            texts, held = [], 0
            for data in utf8(batch.column(0)):
                texts += [word_classes(data), gap]
                held += len(data)
                if held >= PART:
                    add(texts)
                    texts, held = [], 0
            if texts:
                add(texts)
        rows = total.reshape(-1, DIMENSIONS)[:GAP].astype(np.int64)
        met = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(column) for column in rows[met].T)], ["class", *names])

    summed = (docs.select(text).mapInArrow(gather, ", ".join(f"{name} long" for name in ["class", *names]))
              .groupBy("class").agg(*[F.sum(name) for name in names]).collect())  # one row for each class
    vectors = np.zeros((GAP, DIMENSIONS))
    for number, *row in summed:
        vectors[number] = row
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    np.add.at(vectors, (np.arange(GAP)[:, None], _AT[:GAP]), _SIGN[:GAP] / np.sqrt(ENTRIES))
    return vectors


def pool(vectors: np.ndarray, text: bytes) -> np.ndarray:
    """The mean vector of a text's words, together with some average ones."""
    words = word_classes(text)
    total = sum((vectors[words[at:at + PART]].sum(axis=0) for at in range(0, len(words), PART)), AVERAGE_WORDS * vectors.mean(axis=0))
    return total / (len(words) + AVERAGE_WORDS)


class Network(NamedTuple):
    """Standardised inputs, one hidden layer and the temperature that its output is divided by."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        layer = np.maximum((rows - self.mean) / self.spread @ self.hidden + self.hidden_bias, 0)
        return (layer @ self.out + self.out_bias) / self.temperature

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows), -30, 30)))


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def fit_network(rows: np.ndarray, labels: np.ndarray, units: int = 32, steps: int = 600, penalty: float = 1e-4) -> Network:
    """Train by full-batch Adam on four fifths of the rows; the rest sets the temperature by its log loss."""
    start, kept_back = np.random.default_rng(7), np.arange(len(rows)) % 5 == 4
    x, y = rows[~kept_back], labels[~kept_back]
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / spread
    width = x.shape[1]
    weights = [start.normal(0, width ** -0.5, (width, units)), np.zeros(units), start.normal(0, units ** -0.5, units), np.zeros(1)]
    slopes, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        layer = np.maximum(x @ weights[0] + weights[1], 0)
        errors = (1 / (1 + np.exp(-np.clip(layer @ weights[2] + weights[3], -30, 30))) - y) / len(y)
        back = np.outer(errors, weights[2]) * (layer > 0)
        gradients = [x.T @ back + penalty * weights[0], back.sum(axis=0), layer.T @ errors + penalty * weights[2], errors.sum(keepdims=True)]
        for weight, slope, square, gradient in zip(weights, slopes, squares, gradients):
            slope += 0.1 * (gradient - slope)
            square += 0.01 * (gradient ** 2 - square)
            weight -= 0.01 * (slope / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    network = Network(mean, spread, *weights)
    if not kept_back.any():
        return network
    logits = network.logits(rows[kept_back])
    return network._replace(temperature=float(min(np.geomspace(0.5, 10, 61), key=lambda t: _log_loss(logits / t, labels[kept_back]))))


class QualityModel(NamedTuple):
    vectors: np.ndarray
    network: Network | None

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Key and ``score`` of every row: the probability of good quality, from 0 to 1. Null texts are read as empty."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors, network = shared.value
            for batch in batches:
                pooled = np.array([pool(vectors, data) for data in utf8(batch.column(1))]).reshape(-1, DIMENSIONS)
                scores = network.probabilities(pooled) if network else np.full(len(pooled), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [key, "score"])

        return docs.select(key, text).mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def _pooled(docs: DataFrame, vectors: Broadcast, text: str, label: str) -> DataFrame:
    def pool_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pool(vectors.value, data).tobytes() for data in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "pooled"])

    return docs.select(F.col(label).cast("double"), text).mapInArrow(pool_all, "label double, pooled binary")


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                max_rows: int = 8_000) -> QualityModel:
    """Learn word vectors from all of ``docs`` and the network from those labelled 1 (good) or 0.

    The network is trained on up to ``max_rows`` labelled documents, chosen by the hash of their key. Of several labels
    of a document the highest counts, null is none. Without any labelled document every score is one half.
    """
    vectors = word_vectors(docs, text)
    chosen = (labels.groupBy(key).agg(F.max(label).alias("_label")).where("_label is not null")
              .orderBy(F.xxhash64(key), key).limit(max_rows))
    # both the broadcast and what is collected are bounded by max_rows
    sample = sorted(_pooled(docs.select(key, text).join(F.broadcast(chosen), key), docs.sparkSession.sparkContext.broadcast(vectors),
                            text, "_label").collect())
    if not sample:
        return QualityModel(vectors, None)
    order = np.random.default_rng(3).permutation(len(sample))
    rows = np.array([np.frombuffer(row.pooled) for row in sample])[order]
    return QualityModel(vectors, fit_network(rows, np.array([row.label for row in sample])[order]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; those whose id has a checksum divisible by five are held out from training."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = fit_quality(docs, labels.where(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
