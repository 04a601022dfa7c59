"""Activity building blocks: attempt and question spans, visit statistics,
time to answer and page navigation.

All groupings include student_id (or the whole attempt), so the hot mock
exam that holds a tenth of all visits spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.time import utc_hour
from examflow.operators.sequence import number_and_lag
from examflow.plans.base import (
    FINAL_ANSWERS_SQL,
    PAIR,
    QUESTION_NAVIGATION_SQL,
    TRIPLE,
    VISITS_SQL,
    final_answers,
    hrs_type,
    visits,
)
from examflow.sources.tables import Tables


def attempt_times(v: DataFrame) -> DataFrame:
    """Per (test, student): first visit start, last visit end, summed visit hours."""
    return v.groupBy(*PAIR).agg(
        F.min("session_start_time").alias("test_start_time"),
        F.max("session_end_time").alias("test_end_time"),
        F.sum("hrs").cast(hrs_type(v)).alias("total_time_taken_in_hrs"),
    )


def attempt_activity(v: DataFrame) -> DataFrame:
    """``attempt_times`` with the number of visits and of distinct questions visited, from one grouping."""
    return v.groupBy(*PAIR).agg(
        F.min("session_start_time").alias("test_start_time"),
        F.max("session_end_time").alias("test_end_time"),
        F.sum("hrs").cast(hrs_type(v)).alias("total_time_taken_in_hrs"),
        F.count("*").alias("visits"),
        F.count_distinct("question_id").alias("questions_visited"),
    )


def question_spans(v: DataFrame) -> DataFrame:
    """Per (test, student, question): first start, last end, summed visit hours."""
    return v.groupBy(*TRIPLE).agg(
        F.min("session_start_time").alias("question_start_time"),
        F.max("session_end_time").alias("question_end_time"),
        F.sum("hrs").cast(hrs_type(v)).alias("total_time_taken_in_hrs"),
    )


def session_stats(v: DataFrame) -> DataFrame:
    """Per (test, student, question): visits, span and hour statistics."""
    return v.groupBy(*TRIPLE).agg(
        F.count("*").alias("total_session_id_each_test_per_student"),
        F.min("session_start_time").alias("test_start_datetime"),
        F.max("session_end_time").alias("test_end_datetime"),
        F.sum("hrs").cast(hrs_type(v)).alias("total_time_taken_in_hrs"),
        F.avg("hrs").alias("avg_taken_in_hrs"),
        F.min(utc_hour("session_start_time")).alias("start_hour"),
        F.max(utc_hour("session_end_time")).alias("end_hour"),
    )


def time_to_answer(v: DataFrame, a: DataFrame) -> DataFrame:
    """Per standing answer with visits: the choice, first visit start and answer time."""
    first_start = v.groupBy(*TRIPLE).agg(F.min("session_start_time").alias("question_start_time"))
    return a.join(first_start, TRIPLE, "inner").select(
        *TRIPLE, "choice_id", "question_start_time", F.col("answer_timestamp").alias("answered_timestamp"))


def distinct_visits(v: DataFrame) -> DataFrame:
    """Unique (question, student, start time) visit moments."""
    return v.select("question_id", "student_id", "session_start_time").distinct()


def question_navigation(v: DataFrame) -> DataFrame:
    """Each student's page moves in time order (across all their tests).

    Numbered per (student, hour of the visit) with carried offsets, so even a
    student with a very large share of all visits spreads over many tasks.
    """
    moments = distinct_visits(v)
    hour = F.floor(F.unix_seconds("session_start_time") / 3600)
    numbered = number_and_lag(moments, ["student_id"], ["session_start_time", "question_id"], "question_id", hour,
                              "row_num", "prev_question_id")
    return numbered.select(
        "question_id", "student_id", "session_start_time", "prev_question_id", "row_num",
        F.when(F.col("prev_question_id").isNotNull() & (F.col("prev_question_id") != F.col("question_id")),
               F.lit("Question visited")).otherwise(F.lit("No changed")).alias("change_status"),
    )


def question_visits(navigation: DataFrame) -> DataFrame:
    """Per question: moves into it from another question."""
    return navigation.groupBy("question_id").agg(
        F.count_if(F.col("change_status") == "Question visited").cast("bigint").alias("sum_change_status"))


def revisit_counts(v: DataFrame) -> DataFrame:
    """Per question: returns to it within an attempt after leaving it.

    A visit counts when the attempt's previous visit (by start, then visit id)
    was to another question and an earlier visit of the attempt was to this one.
    """
    in_attempt = Window.partitionBy(*PAIR).orderBy("session_start_time", "session_id")
    in_question = Window.partitionBy(*TRIPLE).orderBy("session_start_time", "session_id")
    marked = v.select(
        "question_id",
        F.lag("question_id").over(in_attempt).alias("prev_q"),
        F.row_number().over(in_question).alias("nth"),
    )
    return marked.groupBy("question_id").agg(
        F.count_if((F.col("nth") > 1) & F.col("prev_q").isNotNull() & (F.col("prev_q") != F.col("question_id")))
        .cast("bigint").alias("revisits"))


# ---- jobs: (spark, root) -> DataFrame -------------------------------------------------------------

def attempt_times_job(spark, root: str) -> DataFrame:
    return attempt_times(visits(Tables(spark, root).session_log))


def question_spans_job(spark, root: str) -> DataFrame:
    return question_spans(visits(Tables(spark, root).session_log))


def session_stats_job(spark, root: str) -> DataFrame:
    return session_stats(visits(Tables(spark, root).session_log))


def time_to_answer_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return time_to_answer(visits(t.session_log), final_answers(t.answer))


def distinct_visits_job(spark, root: str) -> DataFrame:
    return distinct_visits(visits(Tables(spark, root).session_log))


def question_navigation_job(spark, root: str) -> DataFrame:
    return question_navigation(visits(Tables(spark, root).session_log))


def question_visits_job(spark, root: str) -> DataFrame:
    return question_visits(question_navigation(visits(Tables(spark, root).session_log)))


def answer_key_job(spark, root: str) -> DataFrame:
    from examflow.plans.base import answer_key
    t = Tables(spark, root)
    return answer_key(t.question, t.choice)



# ---- expected results as DuckDB SQL, used by the tests ---------------------------------------------

SESSION_STATS_SQL = f"""
SELECT test_id, student_id, question_id, count(*) AS total_session_id_each_test_per_student,
       min(session_start_time) AS test_start_datetime, max(session_end_time) AS test_end_datetime,
       CAST(sum(hrs) AS BIGINT) AS total_time_taken_in_hrs, avg(hrs) AS avg_taken_in_hrs,
       CAST(min(hour(session_start_time)) AS INTEGER) AS start_hour,
       CAST(max(hour(session_end_time)) AS INTEGER) AS end_hour
FROM ({VISITS_SQL}) v GROUP BY test_id, student_id, question_id
"""

TIME_TO_ANSWER_SQL = f"""
SELECT a.test_id, a.student_id, a.question_id, a.choice_id, s.question_start_time,
       a.answer_timestamp AS answered_timestamp
FROM ({FINAL_ANSWERS_SQL}) a
JOIN (SELECT test_id, student_id, question_id, min(session_start_time) AS question_start_time
      FROM ({VISITS_SQL}) v GROUP BY ALL) s USING (test_id, student_id, question_id)
"""

DISTINCT_VISITS_SQL = f"""
SELECT DISTINCT question_id, student_id, session_start_time FROM ({VISITS_SQL}) v
"""

QUESTION_VISITS_SQL = f"""
SELECT question_id, CAST(count(*) FILTER (WHERE change_status = 'Question visited') AS BIGINT) AS sum_change_status
FROM ({QUESTION_NAVIGATION_SQL}) n GROUP BY question_id
"""


def question_transitions(v: DataFrame) -> DataFrame:
    """Per test: how often attempts moved from one question page to another (in visit order)."""
    in_attempt = Window.partitionBy(*PAIR).orderBy("session_start_time", "session_id")
    moves = v.select("test_id", F.lag("question_id").over(in_attempt).alias("from_question_id"),
                     F.col("question_id").alias("to_question_id"))
    return (moves.where(F.col("from_question_id").isNotNull()
                        & (F.col("from_question_id") != F.col("to_question_id")))
            .groupBy("test_id", "from_question_id", "to_question_id")
            .agg(F.count("*").cast("bigint").alias("moves")))


def question_transitions_job(spark, root: str) -> DataFrame:
    return question_transitions(visits(Tables(spark, root).session_log))


QUESTION_TRANSITIONS_SQL = f"""
SELECT test_id, from_question_id, to_question_id, count(*) AS moves FROM (
  SELECT test_id, lag(question_id) OVER (PARTITION BY test_id, student_id ORDER BY session_start_time, session_id)
           AS from_question_id, question_id AS to_question_id
  FROM ({VISITS_SQL}) v) m
WHERE from_question_id IS NOT NULL AND from_question_id <> to_question_id GROUP BY ALL
"""
