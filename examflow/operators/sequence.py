"""Row numbers and previous values along a per-key order, split into time buckets.

A plain ``row_number``/``lag`` window puts each key's rows in one task. Here
rows are windowed per (key, time bucket); a small per-bucket table (one row
per key and active bucket) carries each bucket's starting offset and the last
value of the bucket before it, so a key with a huge share of the rows is still
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_and_lag(df: DataFrame, by: Sequence[str], order: Sequence[str], lag_col: str, bucket: Column,
                   row_col: str = "row_num", prev_col: str = "prev") -> DataFrame:
    """Add ``row_col`` (1, 2, ... per ``by`` in ``order``) and ``prev_col`` (``lag_col`` of the row before).

    ``bucket`` must be non-decreasing along ``order`` within a key, and ``order``
    must be a total order (include a tie-breaker).
    """
    by = list(by)
    b = df.withColumn("_b", bucket)
    per_bucket = b.groupBy(*by, "_b").agg(
        F.count("*").alias("_n"),
        F.max(F.struct(*[F.col(c) for c in order], F.col(lag_col).alias("_v"))).getField("_v").alias("_tail"))
    across = Window.partitionBy(*by).orderBy("_b")
    starts = per_bucket.select(
        *by, "_b",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.lag("_tail").over(across).alias("_carry"))
    within = Window.partitionBy(*by, "_b").orderBy(*order)
    local = F.row_number().over(within)
    return (b.join(starts, [*by, "_b"], "inner")
            .withColumn(row_col, (F.col("_off") + local).cast("int"))
            .withColumn(prev_col, F.when(local == 1, F.col("_carry")).otherwise(F.lag(lag_col).over(within)))
            .drop("_b", "_off", "_carry"))
