"""Fixed-TTL sessions rebuilt from activity alone.

A session opens at an activity and lasts a fixed time from that opening, not
from the last activity: activity at 0, 20, 40 and 60 minutes forms two
sessions (0 and 40). That is a left fold over each key's activity in time
order, which a window cannot express. Per key, the activity list is sorted,
the fold keeps only the list of session openings (a few per key), and every
activity is assigned the latest opening at or before it. All of it runs as
JVM higher-order functions; the unit collected is one attempt's visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_ttl_sessions(df: DataFrame, by: Sequence[str], time_col: str, id_col: str, ttl_minutes: int) -> DataFrame:
    """One row per input row: ``session_number`` (from 1 per key) and ``session_open_time``."""
    by = list(by)
    grouped = df.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("id")))).alias("acts"))
    ttl = F.expr(f"INTERVAL {int(ttl_minutes)} MINUTES")
    opens = F.aggregate(
        "acts",
        F.array().cast("array<timestamp>"),
        lambda acc, x: F.when((F.size(acc) == 0) | (x["t"] > F.element_at(acc, -1) + ttl),
                              F.array_append(acc, x["t"])).otherwise(acc),
    )
    with_opens = grouped.select(*by, "acts", opens.alias("opens"))
    assigned = with_opens.select(
        *by,
        F.inline(F.transform(
            "acts",
            lambda x: F.struct(
                x["id"].alias(id_col),
                F.size(F.filter("opens", lambda o: o <= x["t"])).cast("int").alias("session_number"),
                F.element_at("opens", F.size(F.filter("opens", lambda o: o <= x["t"]))).alias("session_open_time"),
            ),
        )),
    )
    return assigned
