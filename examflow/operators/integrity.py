"""Foreign-key and key checks that split a batch into valid and rejected rows.

The keys that a batch uses and its parent lacks are found first, from the
distinct keys alone. There are few of them, so the batch's rows meet a short
list and are not shuffled. Valid rows keep exactly the batch's columns; a row
breaking several constraints yields one rejected row per broken constraint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many missing keys of a parent are sent to every task; more are joined by shuffling both sides.
LISTED_KEYS = 100_000


@dataclass(frozen=True)
class Check:
    """One foreign key: child ``columns`` must exist in ``parent_keys``."""

    parent_keys: DataFrame
    columns: tuple[str, ...]
    reason: str


def missing_keys(child: DataFrame, check: Check) -> DataFrame:
    """The distinct keys of ``child`` that the parent lacks; keys with a NULL are left out."""
    columns = list(check.columns)
    return child.select(*columns).dropna().distinct().join(check.parent_keys.select(*columns), columns, "left_anti")


def check_foreign_keys(child: DataFrame, checks: Sequence[Check], null_key: Sequence[str] = ()) -> DataFrame:
    """Child rows plus ``_reasons``: the list of failed checks (empty when valid).

    Rows with NULL in any ``null_key`` column get only the reason
    ``NULL key <column>``; other rows are checked against every parent. A NULL
    foreign-key value never matches its parent.
    """
    spark, cols, flagged, failed = child.sparkSession, child.columns, child, []
    for i, c in enumerate(checks):
        missing = missing_keys(child, c)
        listed = missing.limit(LISTED_KEYS + 1).collect()
        if len(listed) <= LISTED_KEYS:
            missing = F.broadcast(spark.createDataFrame(listed, missing.schema))
        flagged = flagged.join(missing.withColumn(f"_missing{i}", F.lit(True)), list(c.columns), "left")
        absent = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in c.columns], F.col(f"_missing{i}").isNotNull())
        failed.append(F.when(absent, F.lit(c.reason)))
    reasons = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    for k in reversed(list(null_key)):
        reasons = F.when(F.col(k).isNull(), F.array(F.lit(f"NULL key {k}"))).otherwise(reasons)
    return flagged.select(*cols, reasons.alias("_reasons"))


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("_reasons") == 0).drop("_reasons")


def rejected_rows(checked: DataFrame) -> DataFrame:
    """One row per failed check: the child's columns and ``error_reason``."""
    return (checked.where(F.size("_reasons") > 0)
            .select(*[c for c in checked.columns if c != "_reasons"], F.explode("_reasons").alias("error_reason")))
