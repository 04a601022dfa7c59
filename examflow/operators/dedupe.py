"""Keep one row per key, chosen by an ordering of the other columns.

Implemented as ``groupBy(key).agg(max(struct(order, rest)))`` rather than a
``row_number`` window: the aggregate combines map-side, so a key repeated
millions of times (a burst of retried store calls) collapses before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], *, greatest: bool = True,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order``.

    Remaining columns break ties in their column order, so the choice is
    deterministic. NULL sorts lowest. Output columns keep ``columns`` order
    (default: the input's).
    """
    keys = list(keys)
    out_cols = list(columns) if columns is not None else df.columns
    rest = [c for c in out_cols if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_row")
    agg = F.max(packed) if greatest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_row"))
    return picked.select(*[F.col(k) if k in keys else F.col(f"_row.{k}") for k in out_cols])
