"""Keyed upsert of a batch into a table, by Spark relational operators.

Without an ordering the batch replaces stored rows with the same key and new
keys are inserted; nothing is deleted. With an ordering the greatest row per
key wins across the stored table and the batch, so an older event arriving
late never replaces a newer one. Repeats of a key inside the batch are always
settled by the ordering first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from examflow.operators.dedupe import pick_per_key


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str],
           merge_order: bool) -> DataFrame:
    """The table after merging ``batch`` into ``target`` on ``keys``."""
    keys = list(keys)
    cols = target.columns
    batch = batch.select(*cols)
    if merge_order:
        return pick_per_key(target.unionByName(batch), keys, order, columns=cols)
    newest = pick_per_key(batch, keys, order, columns=cols)
    return target.join(newest.select(*keys), keys, "left_anti").unionByName(newest)
