"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from examflow.functions.time import (
    hours_between,
    micros_between_seconds,
    utc_date,
    utc_hour,
    utc_hour_start,
)

__all__ = ["hours_between", "micros_between_seconds", "utc_date", "utc_hour", "utc_hour_start"]
