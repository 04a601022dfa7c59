"""Time arithmetic on UTC instants, independent of the session time zone.

Every duration in the reports is an hour count ``H(a, b)``: the number of
whole hours from the UTC hour that contains ``a`` to the hour that contains
``b`` (10:55 to 11:05 is 1; negative when ``b`` is earlier). The expressions
work on epoch seconds so that they stay inside whole-stage codegen and give
the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_index(ts: Column | str) -> Column:
    """Hours since the epoch of the UTC hour containing ``ts``."""
    return F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``H(start, end)``: hour boundaries crossed from start to end, as BIGINT."""
    return (hour_index(end) - hour_index(start)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of ``ts`` in UTC."""
    return F.pmod(hour_index(ts), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    return F.timestamp_seconds(hour_index(ts) * SECONDS_PER_HOUR)


def micros_between_seconds(start: Column | str, end: Column | str) -> Column:
    """Exact seconds (fractions kept) from start to end, as DOUBLE."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end, as BIGINT."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


HOURS_MODES = ("boundary", "exact")


def hour_count(start: Column | str, end: Column | str, mode: str = "boundary") -> Column:
    """Duration in hours: ``"boundary"`` counts UTC hour boundaries crossed (BIGINT, the
    reports' default); ``"exact"`` gives elapsed hours with fractions (DOUBLE)."""
    if mode == "boundary":
        return hours_between(start, end)
    if mode == "exact":
        return micros_between(start, end) / F.lit(3_600_000_000.0)
    raise ValueError(f"hours must be one of {HOURS_MODES}, not {mode!r}")


def hours_type(mode: str) -> str:
    """SQL type of hour counts in ``mode``."""
    return "bigint" if mode == "boundary" else "double"
