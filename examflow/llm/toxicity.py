"""Toxicity categories predicted by a chain of linear classifiers over words and word beginnings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.arrow_text import in_parts, utf8

#: ASCII marks and control characters become blanks; A-Z are lower-cased.
_WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Word beginnings catch inflected and compounded forms that training never saw.
STEMS = (4, 5)
#: Toxic documents are rare in training, so probabilities lean low; held-out clean documents stay below 0.31.
THRESHOLD = 0.35
#: Stands for a missing label in training.
NO_LABEL = -1.0


def _words(text: bytes) -> set[bytes]:
    return set(text.translate(_WORDS_ONLY).split())


def _features(word: bytes) -> list[int]:
    return [xxhash.xxh3_64_intdigest(word) >> 1, *(xxhash.xxh3_64_intdigest(word[:n], seed=n) >> 1 for n in STEMS if len(word) >= n)]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Examples:
    """Sparse training rows: how many of a document's distinct words have each feature."""

    def __init__(self, rows: list[np.ndarray], vocabulary: np.ndarray):
        row = np.repeat(np.arange(len(rows)), [len(each) for each in rows])
        each = np.concatenate(rows)
        at = np.minimum(np.searchsorted(vocabulary, each), len(vocabulary) - 1)
        known = vocabulary[at] == each
        self.row, self.column, self.shape = row[known], at[known], (len(rows), len(vocabulary))

    def product(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, errors[self.row], self.shape[1])


def _telling(seen: np.ndarray, positive: np.ndarray, rows: int, positives: float) -> np.ndarray:
    """How strongly having a feature depends on the label: the log-likelihood ratio of the two-by-two table."""
    total = np.zeros(len(seen))
    for part, of, share in ((positive, seen, positives / rows), (seen - positive, seen, 1 - positives / rows),
                            (positives - positive, rows - seen, positives / rows),
                            (rows - positives - seen + positive, rows - seen, 1 - positives / rows)):
        expected = of * share
        total += np.where(part > 0, 2 * part * np.log(np.maximum(part, 1e-300) / np.maximum(expected, 1e-300)), 0)
    return total


class LinearModel(NamedTuple):
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float
    trained: bool = True


def _fit(examples: Examples, earlier: np.ndarray, labels: np.ndarray, use: np.ndarray, penalty: float, steps: int = 120) -> LinearModel:
    """Logistic regression by full-batch Adam on the rows marked in ``use``."""
    features, chain = examples.shape[1], earlier.shape[1]
    theta = np.zeros(features + chain + 1)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    count = max(1.0, use.sum())
    for step in range(1, steps + 1):
        z = examples.product(theta[:features]) + earlier @ theta[features:-1] + theta[-1]
        errors = (_sigmoid(z) - labels) * use / count
        slope = np.concatenate([examples.gradient(errors), errors @ earlier, [errors.sum()]])
        slope[:-1] += penalty * theta[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope * slope
        rate = 0.1 * min(1.0, 2 * (1 - step / (steps + 1)))
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LinearModel(theta[:features], theta[features:-1], float(theta[-1]))


class ToxicityChain:
    """One classifier per category, in order; each also reads the probabilities of the categories before it."""

    def __init__(self, categories: Sequence[str], vocabulary: np.ndarray, models: list[LinearModel]):
        self.categories, self.models = list(categories), models
        weights = np.array([model.weights for model in models]).T
        self.weights = dict(zip(vocabulary.tolist(), weights))

    def is_trained(self, category: str) -> bool:
        """Whether there were labels to learn ``category`` from; otherwise its probability says nothing."""
        return self.models[self.categories.index(category)].trained

    def scorer(self, entries: int = 150_000):
        """A function from text to the categories' probabilities, which remembers the words it has seen."""
        known, none = {}, np.zeros(len(self.models))

        def score(text: bytes) -> list[float]:
            words = _words(text)
            if len(known) > entries:
                known.clear()
            for word in words.difference(known):
                # a word without a known feature adds nothing
                found = [self.weights[f] for f in _features(word) if f in self.weights]
                known[word] = sum(found) if found else None
            total, chain = sum((w for w in map(known.__getitem__, words) if w is not None), none), []
            for z, model in zip(total, self.models):
                chain.append(float(_sigmoid(z + model.earlier @ np.array(chain) + model.intercept)))
            return chain

        return score

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Key and ``p_<category>`` of every row; null and empty texts are scored as texts without words."""
        chain, names = docs.sparkSession.sparkContext.broadcast(self), [key, *(f"p_{c}" for c in self.categories)]

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            of = chain.value.scorer()
            for batch in in_parts(batches):
                found = np.array([of(data) for data in utf8(batch.column(1))]).reshape(-1, len(names) - 1)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column) for column in found.T.copy())], names)

        shape = ", ".join([f"`{key}` {docs.schema[key].dataType.simpleString()}", *(f"`{name}` double" for name in names[1:])])
        return docs.select(key, text).mapInArrow(score, shape)

    def reject(self, docs: DataFrame, category: str, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
        """``docs`` without the rows whose probability of ``category`` is ``threshold`` or more; all rows if it is not trained."""
        if not self.is_trained(category):
            return docs
        chain, at, place = docs.sparkSession.sparkContext.broadcast(self), docs.columns.index(text), self.categories.index(category)

        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            of = chain.value.scorer()
            for batch in in_parts(batches):
                yield batch.filter(pa.array([of(data)[place] < threshold for data in utf8(batch.column(at))], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], key: str = "doc_id", text: str = "text",
              max_rows: int = 6_000, max_features: int = 5_000, least_ratio: float = 20.0, folds: int = 3,
              penalty: float = 1e-3) -> ToxicityChain:
    """Train the chain on documents labelled 0 or 1 in some of ``categories``; null means no label.

    A category's classifier is trained on the documents that have its label, with the earlier categories'
    probabilities as they are predicted for documents not trained on: each fold is scored by a model of the others.
    Training uses up to ``max_rows`` documents labelled in each category, chosen by the hash of their key, and for
    each category the ``max_features`` features that tell most about it, by a log-likelihood ratio of ``least_ratio``
    or more. Of several labels of a document the highest counts. A category without documents of both labels stays
    untrained: its probability is one half, and it rejects nothing.
    """
    labelled = labels.groupBy(key).agg(*[F.max(c).alias(c) for c in categories])
    chosen = reduce(DataFrame.union, [labelled.where(F.col(c).isNotNull()).orderBy(F.xxhash64(key), key).limit(max_rows)
                                      for c in categories]).dropDuplicates([key])
    ys = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(NO_LABEL)) for c in categories]).alias("labels")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [np.array([f for word in _words(data) for f in _features(word)], np.int64).tobytes() for data in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["labels", "features"])

    # the sample is bounded by max_rows for each category
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(ys, text)
    sample = sorted(rows.mapInArrow(extract, "labels array<double>, features binary").collect())
    if not sample:
        return ToxicityChain(categories, np.empty(0, np.int64), [LinearModel(np.empty(0), np.zeros(n), 0.0, False) for n in range(len(categories))])
    features = [np.frombuffer(row.features, np.int64) for row in sample]
    targets = np.array([row.labels for row in sample])
    every, at = np.unique(np.concatenate([np.unique(each) for each in features]), return_inverse=True)
    row = np.repeat(np.arange(len(sample)), [len(np.unique(each)) for each in features])
    usable, chosen = [{0.0, 1.0} <= set(y.tolist()) for y in targets.T], [np.zeros(1, np.int64)]
    for y in targets.T[usable]:
        has = y != NO_LABEL
        seen = np.bincount(at, has[row], len(every))
        ratio = _telling(seen, np.bincount(at, (y * has)[row], len(every)), has.sum(), y[has].sum())
        best = np.argsort(-ratio, kind="stable")[:max_features]
        chosen.append(every[best[ratio[best] >= least_ratio]])
    vocabulary = np.unique(np.concatenate(chosen))
    examples = Examples(features, vocabulary)
    fold, chain, models = np.arange(len(sample)) * 7919 % folds, np.empty((len(sample), 0)), []
    for number in range(len(categories)):
        y, held_out = targets[:, number], np.full(len(sample), 0.5)
        has = y != NO_LABEL
        if usable[number]:
            models.append(_fit(examples, chain, y, has.astype(float), penalty))
        else:
            models.append(LinearModel(np.zeros(len(vocabulary)), np.zeros(number), 0.0, False))
        if number + 1 < len(categories):
            for each in range(folds) if usable[number] else ():
                model = _fit(examples, chain, y, (has & (fold != each)).astype(float), penalty)
                z = examples.product(model.weights) + chain @ model.earlier + model.intercept
                held_out[fold == each] = _sigmoid(z)[fold == each]
            chain = np.column_stack([chain, held_out])
    return ToxicityChain(categories, vocabulary, models)


def labelled_chain(spark: SparkSession, root: str) -> ToxicityChain:
    """The chain learnt from the labelled documents: quality, then toxicity."""
    return fit_chain(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"), ["quality", "toxic"])


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of quality and toxicity for all documents, and whether each is toxic."""
    chain = labelled_chain(spark, root)
    scored = chain.score(spark.read.parquet(f"{root}/documents.parquet"))
    return scored.withColumn("toxic", F.lit(chain.is_trained("toxic")) & (F.col("p_toxic") >= THRESHOLD))
