"""Running totals over a global time order without a single-partition window.

Rows are cut into time buckets. Bucket totals (one row per bucket, bounded by
the time span, not by the data) get their exclusive prefix sums; inside each
bucket a keyed window adds the local running sum to the bucket's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, order_col: str | list[str], value_col: str, bucket: Column,
                out_col: str = "running") -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows up to and including this one in
    ``order_col`` order (ascending, NULLs first). ``bucket`` must be non-decreasing in
    that order. Rows that tie in the order get distinct positions in either order.
    """
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy("_bucket").agg(F.sum(value_col).alias("_bt"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    local = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(offsets, "_bucket", "inner")
            .withColumn(out_col, F.col("_off") + F.sum(value_col).over(local))
            .drop("_bucket", "_off"))
