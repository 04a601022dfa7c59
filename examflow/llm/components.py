"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.session import new_work_dir


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node, or the node itself if that is smaller."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``component``.

    Nodes without a link to another are left out; repeated links, links to oneself and links both ways are
    fine, links with a null end are ignored. Each round hangs every node's larger neighbours on its smallest
    one, then its smaller ones (large-star, small-star); rounds grow with the logarithm of the size. Every
    round is written to the shared checkpoint folder, so a lost executor costs one round at most.
    """
    spark, work = links.sparkSession, new_work_dir(links.sparkSession, "components")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    now = saved(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "0")
    state, rounds = None, 0
    while True:
        # hashes are cut so that their sum cannot overflow
        found = now.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("u", "v"), 31))).first()
        if found == state or not found[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state, rounds = found, rounds + 1
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = saved(both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct(),
                      f"{rounds}-large")
        least = _nearest(large)
        now = saved(large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                    .unionByName(least.withColumnRenamed("least", "v")).where("u != v").distinct(), str(rounds))
