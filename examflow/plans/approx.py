"""Approximate dashboard figures for large-scale, frequently refreshed views.

Distinct counts use mergeable HLL sketches (exact for small counts, about
0.8% relative error beyond); quantiles use Spark's streaming-quantile
summaries with a rank error of 1/10000. Both aggregate map-side, so one test
holding a tenth of all visits contributes one sketch per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.functions.time import micros_between, micros_between_seconds, utc_hour_start
from examflow.plans.activity import attempt_times
from examflow.plans.base import TRIPLE, visits
from examflow.sources.tables import Tables

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("bigint")


def _quantiles(col: str) -> list[F.Column]:
    q = F.percentile_approx(col, list(QUANTILES), QUANTILE_ACCURACY)
    return [q.getItem(i).cast("double").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)]


def approx_students_per_test(v: DataFrame) -> DataFrame:
    return v.groupBy("test_id").agg(F.count("*").cast("bigint").alias("visits"),
                                    distinct_estimate("student_id").alias("students_estimate"))


def approx_hourly_active_students(v: DataFrame) -> DataFrame:
    return v.groupBy(utc_hour_start("session_start_time").alias("hour_start")).agg(
        F.count("*").cast("bigint").alias("visits"),
        distinct_estimate("student_id").alias("students_estimate"),
        distinct_estimate("test_id").alias("tests_estimate"))


def approx_question_time_quantiles(v: DataFrame) -> DataFrame:
    per_attempt = v.groupBy(*TRIPLE).agg(
        (F.sum(micros_between("session_start_time", "session_end_time")) / F.lit(1_000_000.0)).alias("seconds"))
    return per_attempt.groupBy("question_id").agg(F.count("*").cast("bigint").alias("n"), *_quantiles("seconds"))


def approx_attempt_duration_quantiles(v: DataFrame) -> DataFrame:
    durations = attempt_times(v).select(
        "test_id", micros_between_seconds("test_start_time", "test_end_time").alias("seconds"))
    return durations.groupBy("test_id").agg(F.count("*").cast("bigint").alias("attempts"), *_quantiles("seconds"))


# ---- jobs: (spark, root) -> DataFrame -------------------------------------------------------------

def approx_students_per_test_job(spark, root: str) -> DataFrame:
    return approx_students_per_test(visits(Tables(spark, root).session_log))


def approx_hourly_active_students_job(spark, root: str) -> DataFrame:
    return approx_hourly_active_students(visits(Tables(spark, root).session_log))


def approx_question_time_quantiles_job(spark, root: str) -> DataFrame:
    return approx_question_time_quantiles(visits(Tables(spark, root).session_log))


def approx_attempt_duration_quantiles_job(spark, root: str) -> DataFrame:
    return approx_attempt_duration_quantiles(visits(Tables(spark, root).session_log))
