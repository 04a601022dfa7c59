"""Near-duplicate embeddings, found by tiled comparison in the order of their principal components.

Vectors are scaled to length 1 and turned onto the principal axes, which keeps every cosine and puts most
of it into the first coordinates. Two vectors at the threshold differ by a known distance at most, so only
vectors in neighbouring cells of a grid over the first two axes meet. Within a pair of tiles, products are
summed over the leading coordinates first; the lengths of what remains of two vectors bound the rest, and
pairs that can no longer reach the threshold are left.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.components import connected_components
from examflow.session import new_work_dir


def _axes(vectors: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """Principal axes by vector length, from up to ``sample`` rows in hash order. They steer the search alone."""
    rows = vectors.orderBy(F.xxhash64("vec"), "vec").limit(sample).select("embedding").collect()
    by_size: dict[int, list] = {}
    for row in rows:
        by_size.setdefault(len(row.embedding), []).append(row.embedding)
    axes = {}
    for size, group in by_size.items():
        each = np.array(group, np.float64)
        each /= np.abs(each).max(axis=1, keepdims=True)
        each /= np.linalg.norm(each, axis=1, keepdims=True)
        axes[size] = np.linalg.eigh(each.T @ each)[1][:, ::-1]
    return axes


def _units(embeddings: pd.Series) -> np.ndarray:
    each = np.array(embeddings.tolist(), np.float64)
    each /= np.abs(each).max(axis=1, keepdims=True)  # squares of very large or small numbers would not fit
    return each / np.linalg.norm(each, axis=1, keepdims=True)


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, leading: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b`` (unit vectors) whose cosine is ``threshold`` or more."""
    x, y, done, slack = a @ axes, b @ axes, min(leading, a.shape[1]), 1e-9
    rest = lambda z, at: np.sqrt((z[:, at:] ** 2).sum(axis=1))
    product = x[:, :done] @ y[:, :done].T
    i, j = np.nonzero(product + np.outer(rest(x, done), rest(y, done)) >= threshold - slack)
    product = product[i, j]
    while done < a.shape[1] and len(i):
        upto = min(2 * done, a.shape[1])
        product = product + np.einsum("ij,ij->i", x[i, done:upto], y[j, done:upto])
        alive = product + rest(x, upto)[i] * rest(y, upto)[j] >= threshold - slack
        i, j, product, done = i[alive], j[alive], product[alive], upto
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[exact], j[exact]


def _roots(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the first node that links reach."""
    root = np.arange(count)
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", embedding: str = "embedding",
                    label: str = "label", tile: int = 1024, sample: int = 5000) -> DataFrame:
    """Links and groups of vectors with equal labels whose cosine is ``threshold`` (over 0) or more.

    Returns one row per vector: the key (unique), ``n_links`` (other vectors linked with it), ``component_id``
    (the smallest key that links reach) and ``kept`` (it is that smallest one). Vectors that are null, empty or
    zero, hold a null, infinity or NaN, or have no label link with nothing; vectors of different lengths do not
    link. Other columns are ignored. Equal vectors are compared as one. Tiles hold about ``tile`` vectors, and a
    pair of tiles returns one row per linked vector, however many pairs it finds.
    """
    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-dedup")
    e = F.col(embedding)
    sound = F.col(label).isNotNull() & F.coalesce(
        F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0), F.lit(False))
    same = ["label", "hash_a", "hash_b"]
    rows = vectors.select(F.col(key).alias("vec"), F.when(sound, F.col(label)).alias("label"),
                          F.when(sound, F.xxhash64(e)).alias("hash_a"), F.when(sound, F.hash(e)).alias("hash_b"),
                          F.when(sound, e).alias("embedding"))
    path = f"{work}/distinct"
    (rows.where("label is not null").groupBy(*same)
     .agg(F.min("vec").alias("vec"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")).write.parquet(path))
    distinct = spark.read.parquet(path)
    axes = spark.sparkContext.broadcast(_axes(distinct, sample))
    reach = math.sqrt(2 - 2 * threshold) + 1e-6

    @F.pandas_udf("struct<x:int,y:int>")
    def cell(embeddings: pd.Series) -> pd.DataFrame:
        at = np.zeros((len(embeddings), 2), np.int32)
        for size, group in embeddings.groupby(embeddings.map(len)):
            if size in axes.value:
                lead = np.floor(_units(group) @ axes.value[size][:, :2] / reach)
                at[embeddings.index.get_indexer(group.index), :lead.shape[1]] = lead
        return pd.DataFrame(at, columns=["x", "y"])

    placed = distinct.withColumn("_cell", cell("embedding")).select(
        "vec", "copies", "embedding", "label", F.size("embedding").alias("size"), "_cell.x", "_cell.y")
    path = f"{work}/placed"
    placed.write.parquet(path)
    placed = spark.read.parquet(path)
    grid = ["label", "size", "x", "y"]
    cells = placed.groupBy(*grid).agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles"))
    near = F.array(*[F.struct((F.col("x") + i).alias("x"), (F.col("y") + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    own = F.struct("x", "y", F.pmod(F.xxhash64("vec"), F.col("tiles")).alias("tile"))
    met = (placed.join(cells, grid).select("vec", "copies", "embedding", "label", "size", own.alias("own"), F.explode(near).alias("other"))
           .select("*", "other.x", "other.y").join(cells, grid)
           .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
           .withColumn("other", F.struct("x", "y", "tile")))
    pairs = met.select("label", "size", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                       (F.col("own") <= F.col("other")).alias("first"), "vec", "copies", "embedding")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["first", "vec"], ascending=[False, True], ignore_index=True)
        unit, split = _units(group["embedding"]), int(group["first"].sum())
        size = unit.shape[1]
        basis = axes.value.get(size, np.eye(size))
        if split == len(group):  # a tile with itself
            i, j = similar_pairs(unit, unit, basis, threshold)
            i, j = i[i < j], j[i < j]
        else:
            i, j = similar_pairs(unit[:split], unit[split:], basis, threshold)
            j = j + split
        copies, links = group["copies"].to_numpy(), np.zeros(len(group), np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        linked, vec = links > 0, group["vec"].to_numpy()
        return pd.DataFrame({"vec": vec[linked], "links": links[linked], "root": vec[_roots(len(group), i, j)][linked]})

    kind = vectors.schema[key].dataType.simpleString()
    path = f"{work}/links"
    pairs.groupBy("label", "size", "a", "b").applyInPandas(compare, f"vec {kind}, links long, root {kind}").write.parquet(path)
    links = spark.read.parquet(path)
    groups = connected_components(links, "vec", "root").withColumnRenamed("node", "vec")
    found = (distinct.select(*same, "vec", "copies").join(links.groupBy("vec").agg(F.sum("links").alias("links")), "vec", "left")
             .join(groups, "vec", "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec").alias("component_id")).where("n_links > 0"))
    component = F.coalesce("component_id", "vec")
    return (rows.drop("embedding").join(found, same, "left")
            .select(F.col("vec").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec")).alias("kept")))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings of each label."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
