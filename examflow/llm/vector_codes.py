"""Compression of vectors to short codes: one index into a learnt codebook for each of several equal parts.

The nearest entry of a codebook is found by Orchard's search. Every entry keeps a list of all entries in order of
their distance from it. A search walks the list of the best entry found so far, jumps to the list of a better one as
soon as it meets it, passes over entries that it has measured before, and ends where the list goes beyond twice the
distance of the best entry: by the triangle inequality nothing behind that point can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.session import new_work_dir


class Codebook:
    """The entries of one part (whole numbers) and, for each of them, all entries by distance, in blocks."""

    def __init__(self, entries: np.ndarray, block: int = 32):
        self.entries, size = entries.astype(np.float64), len(entries)
        self.squares = (self.entries ** 2).sum(axis=1)
        gaps = ((self.entries[:, None] - self.entries) ** 2).sum(axis=2)
        order, self.blocks = np.argsort(gaps, axis=1, kind="stable"), -(-size // block)
        # the last block is filled up with the entry itself
        fill = np.broadcast_to(np.arange(size)[:, None], (size, self.blocks * block - size))
        self.lists = np.hstack([order, fill]).reshape(size * self.blocks, block)
        # the gap at which each block ends; nothing lies behind the last one
        ends = np.take_along_axis(gaps, order[:, block - 1::block], axis=1)
        self.ends = np.hstack([ends, np.full((size, self.blocks - ends.shape[1]), np.inf)])
        self.ends[:, -1] = np.inf
        self.ends = self.ends.ravel()

    def nearest(self, points: np.ndarray, together: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """For each point the index of the nearest entry (the lowest of several) and its squared distance."""
        found = [self._search(points[at:at + together]) for at in range(0, len(points), together)]
        return tuple(np.concatenate(each) for each in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0))

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All points search at once; in each step a point measures one block of its best entry's list."""
        size, squares = len(self.entries), (points ** 2).sum(axis=1)
        best, place, found = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64), np.full(len(points), np.inf)
        measured = np.zeros((len(points), size), bool)
        searching = np.arange(len(points))
        while len(searching):
            at = best[searching] * self.blocks + place[searching]
            entry = self.lists[at]
            new = ~measured[searching[:, None], entry].all(axis=1)
            better = np.zeros(len(searching), bool)
            point, entry = searching[new], entry[new]
            measured[point[:, None], entry] = True
            products = np.matmul(np.take(self.entries, entry, axis=0), points[point, :, None])[:, :, 0]
            distance = squares[point, None] - 2 * products + self.squares[entry]
            least = distance.min(axis=1)
            lowest = np.where(distance == least[:, None], entry, size).min(axis=1)
            better[new] = (least < found[point]) | ((least == found[point]) & (lowest < best[point]))
            jumps = better[new]
            found[point[jumps]], best[point[jumps]] = least[jumps], lowest[jumps]
            place[searching] = np.where(better, 0, place[searching] + 1)
            # distances are squared: twice the distance is four times its square
            searching = searching[better | (self.ends[at] <= 4 * found[searching])]
        return best, found


def _whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """The column's vectors (all sound and of one length) as rows of floor(scale * component)."""
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(len(column), -1)


def _parts(rows: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.split(rows, parts, axis=1)


def is_sound(embedding: str) -> Column:
    """Whether the vector is not null or empty and holds only finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & finite, F.lit(False))


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", parts: int = 4, entries: int = 256,
                  rounds: int = 4, scale: int = 1024) -> list[np.ndarray]:
    """Learn one codebook for each part from all vectors; returns the entries of each (whole numbers).

    Components become floor(scale * x). A part's codebook starts as that part of the vectors with the ``entries``
    smallest keys. In each round every vector is assigned to its nearest entries, and an entry moves to the floored
    mean of what it was assigned; one without vectors stays. Tasks sum up their own vectors, so that a round shuffles
    one row for each entry that a task uses. Rows without a sound vector are left out; all others must have the same
    length, a multiple of ``parts``. Distances are exact while the squares of a part add up to less than 2 to the 53rd.
    With fewer vectors than entries the codebooks are shorter; without vectors there are none.
    """
    sound = vectors.where(is_sound(embedding)).select(key, embedding)
    first = np.array([row[1] for row in sound.orderBy(key, embedding).limit(entries).collect()], np.float64)
    if not len(first):
        return []
    if first.shape[1] % parts:
        raise ValueError(f"vectors of length {first.shape[1]} cannot be cut into {parts} equal parts")
    books = [part.astype(np.int64) for part in _parts(np.floor(first * scale), parts)]
    width = books[0].shape[1]
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = [Codebook(entries) for entries in shared.value]
            counts = np.zeros((parts, len(books[0].entries)), np.int64)
            sums = np.zeros((*counts.shape, width), np.int64)
            for batch in batches:
                for number, points in enumerate(_parts(_whole_numbers(batch.column(0), scale), parts)):
                    nearest, _ = books[number].nearest(points)
                    np.add.at(sums[number], nearest, points.astype(np.int64))
                    counts[number] += np.bincount(nearest, minlength=counts.shape[1])
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                              *(pa.array(column) for column in sums[part, entry].T)], names)

        totals = [f"sum_{n}" for n in range(width)]
        names = ["part", "entry", "vectors", *totals]
        moved = (sound.select(embedding).mapInArrow(assign, ", ".join(f"{name} long" for name in names)).groupBy("part", "entry")
                 .agg(F.sum("vectors"), *[F.sum(total) for total in totals]).collect())  # one row for each entry
        books = [book.copy() for book in books]
        for part, entry, count, *total in moved:
            books[part][entry] = np.array(total) // count
        shared.unpersist()
    return books


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray], key: str = "vec_id", embedding: str = "embedding",
                   scale: int = 1024, keep: tuple[str, ...] = ()) -> DataFrame:
    """The code of every sound vector: two hex digits for each part, in order, and the squared distances' sum.

    Returns the key, the columns named in ``keep``, ``code`` and ``error``. Rows without a sound vector are left out.
    """
    shared, fields = vectors.sparkSession.sparkContext.broadcast(codebooks), [vectors.schema[name] for name in (key, *keep)]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in shared.value]
        for batch in batches:
            if not len(batch):
                continue
            found = [book.nearest(points) for book, points in zip(books, _parts(_whole_numbers(batch.column(0), scale), len(books)))]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            errors = sum(distance for _, distance in found).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([code.tobytes().hex() for code in codes], pa.string()),
                                              pa.array(errors)], [*(field.name for field in fields), "code", "error"])

    shape = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in fields), "code string", "error long"])
    return vectors.where(is_sound(embedding)).select(embedding, key, *keep).mapInArrow(encode, shape)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over each label and a digest of the codebooks."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    codebooks = fit_codebooks(embeddings)
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    path = new_work_dir(spark, "vector-codes")
    encode_vectors(embeddings, codebooks, keep=("label",)).write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
