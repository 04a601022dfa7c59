"""Consecutive surrogate keys without a global single-partition numbering.

Rows that need a key are cut into buckets of the leading sort column (which
must be a timestamp); bucket row counts get prefix offsets that start after
the existing maximum, and a window inside each bucket numbers its rows. No
task sees more than one bucket, and the bucket table is bounded by the time
span, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.operators.running import running_sum

_FIRST_BUCKET = -(2 ** 62)


def assign_keys(df: DataFrame, column: str, order_by: Sequence[str], bucket_seconds: int = 60) -> DataFrame:
    """Fill NULL ``column`` values with max(existing) + 1, + 2, ... in ``order_by`` order
    (ascending, NULLs first); rows that already have a key are returned unchanged."""
    cols = df.columns
    lead = order_by[0]
    keyed = df.where(F.col(column).isNotNull())
    missing = df.where(F.col(column).isNull())
    bucket = F.coalesce(F.floor(F.unix_seconds(lead) / bucket_seconds), F.lit(_FIRST_BUCKET + 1)).cast("bigint")
    seed = df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("_n")).select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in cols],
        F.lit(_FIRST_BUCKET).cast("bigint").alias("_b"), "_n", F.lit(True).alias("_seed"))
    rows = missing.select(*cols, bucket.alias("_b"), F.lit(1).cast("bigint").alias("_n"), F.lit(False).alias("_seed"))
    numbered = running_sum(seed.unionByName(rows), list(order_by), "_n", F.col("_b"), "_id")
    assigned = numbered.where(~F.col("_seed")).withColumn(column, F.col("_id")).select(*cols)
    return keyed.unionByName(assigned)
