"""Derived sets shared by the reports.

- visits: the canonical page visits, one per visit id.
- final_answers: the answer that stands per student, test and question.
- answer_key: each question's correct choices.
- test_definitions: one definition per test id.
- assigned_pairs / submitted_pairs: attempts as the assignment table sees them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.functions.time import hour_count
from examflow.operators.dedupe import pick_per_key

VISIT_COLUMNS = ["session_id", "test_id", "student_id", "question_id", "session_start_time", "session_end_time"]
PAIR = ["test_id", "student_id"]
TRIPLE = ["test_id", "student_id", "question_id"]


def visits(session_log: DataFrame, hours: str = "boundary") -> DataFrame:
    """Canonical visits: complete rows only, one per session_id.

    A retried store call repeats a visit with a later processed_time, so the
    earliest stored copy wins (then the least remaining columns). Adds ``hrs``,
    the visit's hour count in the ``hours`` mode ("boundary" or "exact").
    """
    complete = session_log.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in VISIT_COLUMNS]))
    picked = pick_per_key(
        complete, ["session_id"],
        ["processed_time", "test_id", "student_id", "question_id", "session_start_time", "session_end_time"],
        greatest=False,
        columns=VISIT_COLUMNS + ["processed_time"],
    )
    return picked.withColumn("hrs", hour_count("session_start_time", "session_end_time", hours))


def final_answers(answer: DataFrame) -> DataFrame:
    """The standing answer per (test, student, question): latest time, then greatest choice."""
    usable = answer.where(
        F.col("test_id").isNotNull() & F.col("student_id").isNotNull()
        & F.col("question_id").isNotNull() & F.col("choice_id").isNotNull()
    )
    return pick_per_key(
        usable, TRIPLE, ["answer_timestamp", "choice_id", "answer_id"],
        columns=["answer_id", "test_id", "student_id", "question_id", "choice_id", "answer_timestamp"],
    )


def answer_key(question: DataFrame, choice: DataFrame) -> DataFrame:
    """Distinct (question_id, correct_choice_id) for choices marked correct of known questions."""
    known = question.select("question_id").where(F.col("question_id").isNotNull())
    return (
        choice.where(F.col("is_correct") == 1)
        .select("question_id", F.col("choice_id").alias("correct_choice_id"))
        .join(known, "question_id", "left_semi")
        .distinct()
    )


def key_flags(key: DataFrame) -> DataFrame:
    """answer_key as (question_id, choice_id, is_key) for left joins."""
    return key.select("question_id", F.col("correct_choice_id").alias("choice_id"), F.lit(True).alias("is_key"))


def test_definitions(test: DataFrame) -> DataFrame:
    """One row per test_id: the greatest (total_questions, deadline, status), NULL lowest."""
    return pick_per_key(test, ["test_id"], ["total_questions", "deadline", "status"])


def assigned_pairs(test_assignment: DataFrame) -> DataFrame:
    """Distinct (test_id, student_id) with the first and latest submission and a submitted flag."""
    return (
        test_assignment.groupBy(*PAIR)
        .agg(F.max("submission_date").alias("submission_date"),
             F.min("submission_date").alias("first_submission"))
        .withColumn("submitted", F.col("submission_date").isNotNull())
    )


def submitted_pairs(test_assignment: DataFrame) -> DataFrame:
    """Pairs with a submission; submission_date is the latest one."""
    return (
        test_assignment.where(F.col("submission_date").isNotNull())
        .groupBy(*PAIR).agg(F.max("submission_date").alias("submission_date"))
    )


def unsubmitted_pairs(test_assignment: DataFrame) -> DataFrame:
    """Assigned pairs with no submitted row."""
    return assigned_pairs(test_assignment).where(~F.col("submitted")).select(*PAIR)


def test_questions(question: DataFrame) -> DataFrame:
    """Distinct (test_id, question_id) of question rows with a test."""
    return question.where(F.col("test_id").isNotNull()).select("test_id", "question_id").distinct()


def question_counts(question: DataFrame) -> DataFrame:
    """Number of distinct questions per test."""
    return test_questions(question).groupBy("test_id").agg(F.count("*").alias("questions"))


def question_pages(question: DataFrame) -> DataFrame:
    """Page number per question_id: the least non-NULL order_id over its rows."""
    return (
        question.where(F.col("order_id").isNotNull())
        .groupBy("question_id").agg(F.min("order_id").alias("order_id"))
    )


# ---- the shared derived sets as DuckDB SQL (session time zone UTC), used by the tests ----------

# Canonical visits with their hour count.
VISITS_SQL = """
SELECT session_id, test_id, student_id, question_id, session_start_time, session_end_time, processed_time,
       CAST(floor(epoch(session_end_time) / 3600) - floor(epoch(session_start_time) / 3600) AS BIGINT) AS hrs
FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY processed_time, test_id, student_id, question_id,
                                                              session_start_time, session_end_time) AS rn
  FROM session_log
  WHERE session_id IS NOT NULL AND test_id IS NOT NULL AND student_id IS NOT NULL AND question_id IS NOT NULL
    AND session_start_time IS NOT NULL AND session_end_time IS NOT NULL
) s WHERE rn = 1
"""

# Standing answer per (test, student, question).
FINAL_ANSWERS_SQL = """
SELECT answer_id, test_id, student_id, question_id, choice_id, answer_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY test_id, student_id, question_id
                               ORDER BY answer_timestamp DESC, choice_id DESC, answer_id DESC) AS rn
  FROM answer
  WHERE test_id IS NOT NULL AND student_id IS NOT NULL AND question_id IS NOT NULL AND choice_id IS NOT NULL
) a WHERE rn = 1
"""

# Correct choices of known questions.
ANSWER_KEY_SQL = """
SELECT DISTINCT question_id, choice_id AS correct_choice_id
FROM choice
WHERE is_correct = 1 AND question_id IN (SELECT question_id FROM question WHERE question_id IS NOT NULL)
"""

# One definition per test id.
TEST_DEFINITIONS_SQL = """
SELECT test_id, total_questions, deadline, status
FROM (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY total_questions DESC NULLS LAST,
                               deadline DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM test
) t WHERE rn = 1
"""

# Per (test, student, question): first start, last end, summed hours.
QUESTION_SPANS_SQL = f"""
SELECT test_id, student_id, question_id, min(session_start_time) AS question_start_time,
       max(session_end_time) AS question_end_time, CAST(sum(hrs) AS BIGINT) AS total_time_taken_in_hrs
FROM ({VISITS_SQL}) v GROUP BY test_id, student_id, question_id
"""

# Per (test, student): first start, last end, summed hours.
ATTEMPT_TIMES_SQL = f"""
SELECT test_id, student_id, min(session_start_time) AS test_start_time, max(session_end_time) AS test_end_time,
       CAST(sum(hrs) AS BIGINT) AS total_time_taken_in_hrs
FROM ({VISITS_SQL}) v GROUP BY test_id, student_id
"""

# Each student's moves between distinct visit moments.
QUESTION_NAVIGATION_SQL = f"""
SELECT question_id, student_id, session_start_time, prev_question_id, row_num,
       CASE WHEN prev_question_id IS NOT NULL AND prev_question_id <> question_id
            THEN 'Question visited' ELSE 'No changed' END AS change_status
FROM (
  SELECT question_id, student_id, session_start_time,
         lag(question_id) OVER (PARTITION BY student_id ORDER BY session_start_time, question_id) AS prev_question_id,
         CAST(row_number() OVER (PARTITION BY student_id ORDER BY session_start_time, question_id) AS INTEGER)
           AS row_num
  FROM (SELECT DISTINCT question_id, student_id, session_start_time FROM ({VISITS_SQL}) v) d
) n
"""


def hrs_type(v: DataFrame) -> str:
    """SQL type of the visits' hour counts (BIGINT boundary counts or DOUBLE exact hours)."""
    return v.schema["hrs"].dataType.simpleString()
