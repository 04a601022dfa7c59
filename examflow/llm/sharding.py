"""Placement of documents in a region / rack / shard tree by weighted hash draws.

At each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the document's key and the
child's path, and the smallest draw wins. A child wins in proportion to its weight, and a draw depends
on nothing but the key, the child and the child's weight: when weights change, documents move only into
or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Eight equal shards: region -> rack -> shard -> weight.
EIGHT_SHARDS = {
    "region-0": {"rack-0": {0: 1.0, 1: 1.0}, "rack-1": {2: 1.0, 3: 1.0}},
    "region-1": {"rack-0": {4: 1.0, 5: 1.0}, "rack-1": {6: 1.0, 7: 1.0}},
}
#: The same tree with a ninth shard. It opens a region of its own, so no weight above the others changes.
NINE_SHARDS = {**EIGHT_SHARDS, "region-2": {"rack-0": {8: 1.0}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _draw(key: Column, path: str, weight: float) -> Column:
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + 1) * F.lit(2.0 ** -53)
    return -F.log(unit) / F.lit(weight)


def shard_of(key: Column, tree: Mapping, path: str = "") -> Column:
    """The shard that ``key`` belongs to. Children of weight 0 receive nothing; a null key is a key like any other."""
    children = [(name, child) for name, child in tree.items() if _weight(child) > 0]
    if not children:
        raise ValueError(f"no child with a positive weight under {path or 'the root'!r}")
    below = [shard_of(key, child, f"{path}/{name}") if isinstance(child, Mapping) else F.lit(name).cast("int")
             for name, child in children]
    if len(below) == 1:
        return below[0]
    draws = [_draw(key, f"{path}/{name}", _weight(child)) for name, child in children]
    least = F.least(*draws)
    chosen = F.when(draws[0] == least, below[0])
    for draw, shard in zip(draws[1:], below[1:]):
        chosen = chosen.when(draw == least, shard)
    return chosen


def assign_shards(docs: DataFrame, tree: Mapping, grown_tree: Mapping | None = None, key: str = "doc_id",
                  text: str = "text", rows_per_bucket: int = 10_000) -> DataFrame:
    """Shard, slot within the shard, size and checksum of every document.

    Returns one row per input row: the key, ``size`` (UTF-8 bytes plus 1; a null text has no bytes),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, ... without gaps in each shard) and ``grown_shard`` (the
    shard under ``grown_tree``, else null). Other columns are ignored. Rows with equal keys share a shard
    and take separate slots. Slots are numbered in hash buckets of about ``rows_per_bucket`` rows with
    running offsets, so that no task holds a whole shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    buckets = max(1, -(-docs.count() // rows_per_bucket))
    placed = docs.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        (shard_of(F.col(key), grown_tree) if grown_tree else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(buckets)).alias("_bucket"))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .select("shard", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy("shard", "_bucket").orderBy(key, "text_crc32")
    return (placed.withColumn("_at", F.row_number().over(within) - 1).join(offsets, ["shard", "_bucket"])
            .select(key, "size", "text_crc32", "shard", (F.col("_before") + F.col("_at")).alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in eight equal shards, with their place once a ninth shard is added."""
    placed = assign_shards(spark.read.parquet(f"{root}/documents.parquet"), EIGHT_SHARDS, NINE_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
