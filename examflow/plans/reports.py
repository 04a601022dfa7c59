"""Dashboard reports: started and completed tests, reasons for incompletion,
deadline overruns, per-question timelines, the per-test funnel, session
activity by day and hour, question statistics, the wide visit table and the
top-question rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.time import hour_count, hours_type, utc_date, utc_hour
from examflow.plans.activity import (
    attempt_times,
    question_navigation,
    question_spans,
    question_visits,
    revisit_counts,
    session_stats,
)
from examflow.plans.activity import QUESTION_VISITS_SQL, SESSION_STATS_SQL
from examflow.plans.base import (
    ANSWER_KEY_SQL,
    ATTEMPT_TIMES_SQL,
    FINAL_ANSWERS_SQL,
    QUESTION_SPANS_SQL,
    TEST_DEFINITIONS_SQL,
    VISITS_SQL,
    PAIR,
    TRIPLE,
    answer_key,
    assigned_pairs,
    final_answers,
    hrs_type,
    key_flags,
    submitted_pairs,
    test_definitions,
    test_questions,
    unsubmitted_pairs,
    visits,
)
from examflow.sources.tables import Tables


def tests_started(v: DataFrame) -> DataFrame:
    """One row: distinct tests and distinct (test, student) attempts with visits."""
    attempts = v.select(*PAIR).distinct()
    return attempts.agg(
        F.count_distinct("test_id").cast("bigint").alias("tests_started"),
        F.count("*").cast("bigint").alias("attempts_started"),
    )


def tests_completed(test_assignment: DataFrame) -> DataFrame:
    """One row: distinct tests and attempts with a submission (repeated exports count once)."""
    attempts = test_assignment.where(F.col("submission_date").isNotNull()).select(*PAIR).distinct()
    return attempts.agg(
        F.count_distinct("test_id").cast("bigint").alias("tests_completed"),
        F.count("*").cast("bigint").alias("attempts_completed"),
    )


def unanswered_questions(test_assignment: DataFrame, question: DataFrame, answer: DataFrame,
                         v: DataFrame) -> DataFrame:
    """Questions of an assigned test the student has not answered, with a visited flag.

    Answers and visits become two lists of questions per attempt, which are subtracted from the list of the test's
    questions, so the shuffles carry one row per attempt and not one for each of its questions.
    """
    answered = (answer.where(F.col("choice_id").isNotNull() & F.col("student_id").isNotNull())
                .select(*PAIR, F.col("question_id").alias("answered"), F.lit(None).cast("bigint").alias("visited")))
    seen = v.select(*PAIR, F.lit(None).cast("bigint").alias("answered"), F.col("question_id").alias("visited"))
    attempts = answered.unionByName(seen).groupBy(*PAIR).agg(F.collect_set("answered").alias("answered"), F.collect_set("visited").alias("visited"))
    questions = test_questions(question).groupBy("test_id").agg(F.collect_list("question_id").alias("questions"))
    nothing = F.array().cast("array<bigint>")
    return (
        test_assignment.select(*PAIR).distinct().join(attempts, PAIR, "left").join(questions, "test_id")
        .select(*PAIR, "visited", F.explode(F.array_except("questions", F.coalesce("answered", nothing))).alias("question_id"))
        .select(*TRIPLE, F.array_contains(F.coalesce("visited", nothing), F.col("question_id")).alias("visited"))
    )


def incomplete_reasons(test_assignment: DataFrame, test: DataFrame, question: DataFrame, answer: DataFrame,
                       v: DataFrame) -> DataFrame:
    """One row: tests with overtime or never-attempted unsubmitted pairs, and unanswered questions."""
    open_pairs = unsubmitted_pairs(test_assignment)
    b1 = attempt_times(v).select(*PAIR, "total_time_taken_in_hrs", F.lit(True).alias("attempted"))
    deadlines = test_definitions(test).select("test_id", "deadline")
    per_pair = open_pairs.join(b1, PAIR, "left").select(
        "test_id",
        F.col("total_time_taken_in_hrs").alias("hrs"),
        F.col("attempted").isNull().alias("unattempted"),
    )
    # Pre-aggregate to one row per (test, hours) before meeting the per-test deadline.
    per_test_hours = per_pair.groupBy("test_id", "hrs").agg(F.max("unattempted").alias("unattempted"))
    per_test = (
        per_test_hours.join(deadlines, "test_id", "left")
        .groupBy("test_id").agg(
            F.max(F.coalesce(F.col("hrs") > F.col("deadline"), F.lit(False))).alias("overtime"),
            F.max("unattempted").alias("unattempted"))
        .select(F.col("overtime").cast("int").alias("overtime"),
                F.col("unattempted").cast("int").alias("unattempted"),
                F.lit(None).cast("long").alias("question_id"))
    )
    answered = answer.where(F.col("choice_id").isNotNull() & F.col("student_id").isNotNull())
    unanswered = (
        open_pairs.join(test_questions(question), "test_id")
        .join(answered, TRIPLE, "left_anti")
        .select(F.lit(0).alias("overtime"), F.lit(0).alias("unattempted"), "question_id").distinct()
    )
    both = per_test.unionByName(unanswered)
    return both.agg(
        F.coalesce(F.sum("overtime"), F.lit(0)).cast("bigint").alias("number_of_overtime_test"),
        F.coalesce(F.sum("unattempted"), F.lit(0)).cast("bigint").alias("number_of_unattempted_test"),
        F.count("question_id").cast("bigint").alias("unanswered_questions_count"),
    )


def over_deadline_submissions(test_assignment: DataFrame, test: DataFrame, v: DataFrame) -> DataFrame:
    """Running visit hours per question of submitted attempts, flagged past the deadline."""
    subs = submitted_pairs(test_assignment)
    spans = question_spans(v).select(*TRIPLE, "total_time_taken_in_hrs")
    deadlines = test_definitions(test).select("test_id", "deadline")
    w = Window.partitionBy(*PAIR).orderBy("question_id")
    rows = subs.join(spans, PAIR, "left").withColumn(
        "total_test_time_in_hrs",
        F.when(F.col("question_id").isNotNull(), F.sum("total_time_taken_in_hrs").over(w)).cast(hrs_type(v)))
    return rows.join(deadlines, "test_id", "left").select(
        "test_id", "student_id", "question_id", "submission_date", "total_test_time_in_hrs",
        F.when(F.col("total_test_time_in_hrs") > F.col("deadline"), F.col("test_id"))
        .alias("test_id_of_invalid_test_app_error"),
    )


def question_timeline(v: DataFrame, a: DataFrame, hours: str = "boundary") -> DataFrame:
    """Per answered question of an attempt: time on it, to solve it, to reach it, since the start."""
    in_attempt = Window.partitionBy(*PAIR).orderBy("session_start_time", "session_id")
    whole_attempt = Window.partitionBy(*PAIR)
    marked = v.select(
        *TRIPLE, "session_id", "session_start_time", "session_end_time",
        F.lag("session_end_time").over(in_attempt).alias("prev_end"),
        F.min("session_start_time").over(whole_attempt).alias("attempt_start"),
    )
    per_question = marked.groupBy(*TRIPLE).agg(
        F.min("session_start_time").alias("start_time_question_id"),
        F.max("session_end_time").alias("end_time_question_id"),
        F.min(F.struct("session_start_time", "session_id", "prev_end")).getField("prev_end")
        .alias("prev_question_end_time"),
        F.min("attempt_start").alias("attempt_start"),
    )
    rows = per_question.join(a.select(*TRIPLE, "answer_timestamp"), TRIPLE, "inner")
    running = Window.partitionBy(*PAIR).orderBy("question_id").rowsBetween(Window.unboundedPreceding, 0)
    spent = hour_count("start_time_question_id", "end_time_question_id", hours)
    return rows.select(
        *TRIPLE, "start_time_question_id", "end_time_question_id",
        F.col("answer_timestamp").alias("end_time_question_id_solved"),
        spent.alias("time_taken_question_id_hrs"),
        hour_count("start_time_question_id", "answer_timestamp", hours).alias("time_taken_question_id_solved_hrs"),
        "prev_question_end_time",
        hour_count("prev_question_end_time", "start_time_question_id", hours)
        .alias("time_taken_reach_next_question_id_hrs"),
        F.sum(spent).over(running).cast(hours_type(hours)).alias("time_taken_test_id_hrs"),
        F.sum(spent).over(running).cast(hours_type(hours)).alias("cumulative_time_taken_in_test"),
        hour_count("attempt_start", "start_time_question_id", hours).alias("time_from_test_start_hrs"),
    )


def test_funnel(test: DataFrame, test_assignment: DataFrame, v: DataFrame) -> DataFrame:
    """Per test definition: status, size, budget, enrolment, submission, overtime and no-shows.

    Pairs are first folded to one row per (test, submitted, attempted, hours)
    with a count, so the join with the per-test deadline sees a handful of rows
    per test however many students sit it.
    """
    tdef = test_definitions(test)
    b1 = attempt_times(v).select(*PAIR, F.col("total_time_taken_in_hrs").alias("hrs"),
                                 F.lit(True).alias("attempted"))
    pairs = assigned_pairs(test_assignment).select(*PAIR, "submitted").join(b1, PAIR, "left")
    folded = pairs.groupBy("test_id", "submitted", "attempted", "hrs").agg(F.count("*").alias("n"))
    with_deadline = folded.join(tdef.select("test_id", "deadline"), "test_id", "inner")
    over = F.coalesce(F.col("hrs") > F.col("deadline"), F.lit(False))
    att = F.col("attempted").isNotNull()
    per_test = with_deadline.groupBy("test_id").agg(
        F.sum("n").alias("enrolled"),
        F.sum(F.when(F.col("submitted"), F.col("n")).otherwise(0)).alias("students_submitted"),
        F.sum(F.when(~F.col("submitted"), F.col("n")).otherwise(0)).alias("students_unsubmitted"),
        F.sum(F.when(over, F.col("n")).otherwise(0)).alias("students_overtime"),
        F.sum(F.when(~att, F.col("n")).otherwise(0)).alias("students_unattempted"),
        F.sum(F.when(att, F.col("hrs") * F.col("n"))).alias("hrs_sum"),
        F.sum(F.when(att, F.col("n")).otherwise(0)).alias("attempted_n"),
    )
    return tdef.join(per_test, "test_id", "left").select(
        "test_id",
        F.when(F.col("status") == 1, F.col("test_id")).alias("active_test_id"),
        F.when(F.col("status") == 0, F.col("test_id")).alias("inactive_test_id"),
        "total_questions",
        F.col("deadline").alias("max_time_test"),
        _count("enrolled").alias("total_student_enrolled"),
        _flag("students_submitted").alias("total_submitted_test"),
        _flag("students_unsubmitted").alias("total_unsubmitted_test"),
        _flag("students_overtime").alias("test_failed_number_of_overtime_test"),
        _flag("students_unattempted").alias("number_of_unattempted_test"),
        F.when(F.col("attempted_n") > 0, F.col("hrs_sum") / F.col("attempted_n")).alias("avg_time_taken_per_student"),
        _count("students_submitted").alias("students_submitted"),
        _count("students_unsubmitted").alias("students_unsubmitted"),
        _count("students_overtime").alias("students_overtime"),
        _count("students_unattempted").alias("students_unattempted"),
    )


def _flag(c: str):
    return (F.coalesce(F.col(c), F.lit(0)) > 0).cast("int")


def _count(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _activity_measures() -> list:
    return [
        F.count_distinct("test_id").cast("bigint").alias("no_of_tests_per_day"),
        F.count_distinct("student_id").cast("bigint").alias("no_of_students_per_day"),
        F.sum("total_session_id_each_test_per_student").cast("bigint").alias("total_sessions"),
        F.count_distinct("question_id").cast("bigint").alias("no_of_questions_per_day"),
    ]


def daily_session_stats(stats: DataFrame) -> DataFrame:
    """Activity per pair of first and last visit dates of session_stats rows."""
    return stats.groupBy(
        utc_date("test_start_datetime").alias("session_start_date"),
        utc_date("test_end_datetime").alias("session_end_date"),
    ).agg(*_activity_measures())


def hourly_session_stats(stats: DataFrame) -> DataFrame:
    """Activity per UTC hour of day of the first visit, pooled across days."""
    return stats.groupBy(utc_hour("test_start_datetime").alias("session_start_hour")).agg(*_activity_measures())


def question_stats(question: DataFrame, choice: DataFrame, answer: DataFrame, v: DataFrame,
                   hours: str = "boundary") -> DataFrame:
    """Per question: time spent, time to answer, correctness, arrivals and revisits."""
    a = final_answers(answer)
    key = answer_key(question, choice)
    spans = question_spans(v).select(*TRIPLE, "question_start_time", "question_end_time")
    scored = a.join(key_flags(key), ["question_id", "choice_id"], "left").join(spans, TRIPLE, "left")
    spent = hour_count("question_start_time", "question_end_time", hours)
    solve = hour_count("question_start_time", "answer_timestamp", hours)
    correct = F.coalesce(F.col("is_key"), F.lit(False))
    per_answer = scored.groupBy("question_id").agg(
        F.avg(spent).alias("avg_time_spent_question"),
        F.max(spent).alias("max_time_spent_question"),
        F.avg(solve).alias("avg_time_to_answer"),
        F.max(solve).alias("max_time_to_answer"),
        F.count_if(correct).cast("bigint").alias("no_correct_ans"),
        F.count_if(~correct).cast("bigint").alias("wrong_rows"),
        F.avg(F.when(correct, solve)).alias("avg_time_correct_ans"),
        F.max(F.when(correct, solve)).alias("max_time_correct_ans"),
    )
    keyed = key.select("question_id").distinct().withColumn("has_key", F.lit(True))
    moves = question_visits(question_navigation(v))
    revisits = revisit_counts(v)
    questions = question.select("question_id").distinct()
    return (
        questions.join(per_answer, "question_id", "left")
        .join(keyed, "question_id", "left")
        .join(moves, "question_id", "left")
        .join(revisits, "question_id", "left")
        .select(
            "question_id", "avg_time_spent_question", "max_time_spent_question", "avg_time_to_answer",
            "max_time_to_answer",
            F.coalesce(F.col("no_correct_ans"), F.lit(0)).cast("bigint").alias("no_correct_ans"),
            F.when(F.col("has_key"), F.coalesce(F.col("wrong_rows"), F.lit(0))).otherwise(F.lit(0))
            .cast("bigint").alias("no_incorrect_ans"),
            "avg_time_correct_ans", "max_time_correct_ans",
            F.coalesce(F.col("sum_change_status"), F.lit(0)).cast("bigint").alias("number_of_times_visited"),
            F.coalesce(F.col("revisits"), F.lit(0)).cast("bigint").alias("revisits"),
        )
    )


def test_stats(test: DataFrame, test_assignment: DataFrame, question: DataFrame, choice: DataFrame,
               answer: DataFrame, v: DataFrame) -> DataFrame:
    """Wide visit-level table: visits of assigned pairs, NULL-padded rows for no-shows
    and for tests nobody was assigned.

    Test attributes are attached to the (smaller) pair table first, so the
    visit table meets them through a join on (test, student) that spreads the
    hot test instead of a join on test_id alone.
    """
    tdef = test_definitions(test).select(
        "test_id", "total_questions",
        F.when(F.col("status") == 1, F.col("test_id")).alias("active_test"),
        F.when(F.col("status") == 0, F.col("test_id")).alias("inactive_test"))
    pairs = test_assignment.select(*PAIR).distinct().join(tdef, "test_id", "inner")
    a = final_answers(answer).select(*TRIPLE, "choice_id", "answer_timestamp")
    key = key_flags(answer_key(question, choice))
    visited = (
        v.join(pairs, PAIR, "inner")
        .join(a, TRIPLE, "left")
        .join(key, ["question_id", "choice_id"], "left")
        .select(
            "test_id", "total_questions", "active_test", "inactive_test", "student_id", "session_id",
            "question_id", "choice_id",
            F.when(F.col("is_key"), F.col("choice_id")).alias("correct_answer"),
            F.col("hrs").alias("total_time_spend_per_student_per_question"),
            F.when(F.col("session_end_time") == F.col("answer_timestamp"), F.col("hrs"))
            .alias("total_time_spend_per_student_per_question_to_answer"),
        )
    )
    null_tail = [F.lit(None).cast("long").alias(c) for c in ("session_id", "question_id", "choice_id",
                                                              "correct_answer",
                                                              "total_time_spend_per_student_per_question",
                                                              "total_time_spend_per_student_per_question_to_answer")]
    no_shows = pairs.join(v.select(*PAIR).distinct(), PAIR, "left_anti").select(
        "test_id", "total_questions", "active_test", "inactive_test",
        F.lit(None).cast("long").alias("student_id"), *null_tail)
    unassigned = tdef.join(test_assignment.select("test_id"), "test_id", "left_anti").select(
        "test_id", "total_questions", "active_test", "inactive_test",
        F.lit(None).cast("long").alias("student_id"), *null_tail)
    return visited.unionByName(no_shows).unionByName(unassigned)


TOP_METRICS = (("time_spent", "avg_time_spent_question"), ("correct", "no_correct_ans"),
               ("wrong", "no_incorrect_ans"), ("revisited", "revisits"))


def top_questions(stats: DataFrame, k: int = 10, question: DataFrame | None = None) -> DataFrame:
    """The k highest questions per metric; ties to the lower question_id; NULLs never ranked.

    With ``question`` given, the ranking is per test (questions attached to
    their tests) and the result carries ``test_id``. ``row_number() <= k`` is
    planned with a per-partition group limit, so only k rows per group and
    task reach the final shuffle.
    """
    per_test = question is not None
    if per_test:
        stats = stats.join(test_questions(question), "question_id", "inner")
    group = ["test_id"] if per_test else []
    stacked = stats.select(
        *group, "question_id",
        F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
                            for name, col in TOP_METRICS])).alias("m"),
    ).select(*group, "m.metric", "question_id", "m.value").where(F.col("value").isNotNull())
    w = Window.partitionBy(*group, "metric").orderBy(F.col("value").desc(), F.col("question_id").asc())
    return (stacked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*group, "metric", F.col("rank").cast("int").alias("rank"), "question_id", "value"))


# ---- jobs: (spark, root) -> DataFrame -------------------------------------------------------------

def tests_started_job(spark, root: str) -> DataFrame:
    return tests_started(visits(Tables(spark, root).session_log))


def tests_completed_job(spark, root: str) -> DataFrame:
    return tests_completed(Tables(spark, root).test_assignment)


def unanswered_questions_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unanswered_questions(t.test_assignment, t.question, t.answer, visits(t.session_log))


def incomplete_reasons_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incomplete_reasons(t.test_assignment, t.test, t.question, t.answer, visits(t.session_log))


def over_deadline_submissions_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return over_deadline_submissions(t.test_assignment, t.test, visits(t.session_log))


def question_timeline_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return question_timeline(visits(t.session_log), final_answers(t.answer))


def test_funnel_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return test_funnel(t.test, t.test_assignment, visits(t.session_log))


def daily_session_stats_job(spark, root: str) -> DataFrame:
    return daily_session_stats(session_stats(visits(Tables(spark, root).session_log)))


def hourly_session_stats_job(spark, root: str) -> DataFrame:
    return hourly_session_stats(session_stats(visits(Tables(spark, root).session_log)))


def question_stats_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return question_stats(t.question, t.choice, t.answer, visits(t.session_log))


def test_stats_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return test_stats(t.test, t.test_assignment, t.question, t.choice, t.answer, visits(t.session_log))


def top_questions_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_questions(question_stats(t.question, t.choice, t.answer, visits(t.session_log)))


# ---- expected results as DuckDB SQL, used by the tests ---------------------------------------------

TESTS_STARTED_SQL = f"""
WITH v AS ({VISITS_SQL})
SELECT (SELECT count(DISTINCT test_id) FROM v) AS tests_started,
       (SELECT count(*) FROM (SELECT DISTINCT test_id, student_id FROM v) p) AS attempts_started
"""

TESTS_COMPLETED_SQL = """
WITH s AS (SELECT DISTINCT test_id, student_id FROM test_assignment WHERE submission_date IS NOT NULL)
SELECT (SELECT count(DISTINCT test_id) FROM s) AS tests_completed, (SELECT count(*) FROM s) AS attempts_completed
"""

UNANSWERED_QUESTIONS_SQL = f"""
WITH v AS ({VISITS_SQL}),
p AS (SELECT DISTINCT test_id, student_id FROM test_assignment),
tq AS (SELECT DISTINCT test_id, question_id FROM question WHERE test_id IS NOT NULL)
SELECT p.test_id, p.student_id, tq.question_id,
       EXISTS (SELECT 1 FROM v WHERE v.test_id = p.test_id AND v.student_id = p.student_id
                                 AND v.question_id = tq.question_id) AS visited
FROM p JOIN tq ON p.test_id = tq.test_id
WHERE NOT EXISTS (SELECT 1 FROM answer a WHERE a.test_id = p.test_id AND a.student_id = p.student_id
                                           AND a.question_id = tq.question_id AND a.choice_id IS NOT NULL)
"""

INCOMPLETE_REASONS_SQL = f"""
WITH u AS (SELECT test_id, student_id FROM test_assignment GROUP BY ALL HAVING count(submission_date) = 0),
b1 AS ({ATTEMPT_TIMES_SQL}),
t AS ({TEST_DEFINITIONS_SQL}),
uq AS ({UNANSWERED_QUESTIONS_SQL})
SELECT
  (SELECT count(DISTINCT u.test_id) FROM u JOIN b1 USING (test_id, student_id) JOIN t USING (test_id)
    WHERE b1.total_time_taken_in_hrs > t.deadline) AS number_of_overtime_test,
  (SELECT count(DISTINCT u.test_id) FROM u WHERE NOT EXISTS
    (SELECT 1 FROM b1 WHERE b1.test_id = u.test_id AND b1.student_id = u.student_id)) AS number_of_unattempted_test,
  (SELECT count(DISTINCT uq.question_id) FROM uq JOIN u USING (test_id, student_id)) AS unanswered_questions_count
"""

OVER_DEADLINE_SUBMISSIONS_SQL = f"""
WITH s AS (SELECT test_id, student_id, max(submission_date) AS submission_date FROM test_assignment
           WHERE submission_date IS NOT NULL GROUP BY ALL),
sp AS ({QUESTION_SPANS_SQL}),
t AS ({TEST_DEFINITIONS_SQL}),
r AS (
  SELECT s.test_id, s.student_id, sp.question_id, s.submission_date,
         CASE WHEN sp.question_id IS NOT NULL THEN CAST(sum(sp.total_time_taken_in_hrs) OVER
              (PARTITION BY s.test_id, s.student_id ORDER BY sp.question_id) AS BIGINT) END AS total_test_time_in_hrs
  FROM s LEFT JOIN sp ON s.test_id = sp.test_id AND s.student_id = sp.student_id)
SELECT r.*, CASE WHEN r.total_test_time_in_hrs > t.deadline THEN r.test_id END AS test_id_of_invalid_test_app_error
FROM r LEFT JOIN t ON r.test_id = t.test_id
"""

QUESTION_TIMELINE_SQL = f"""
WITH v AS ({VISITS_SQL}),
a AS ({FINAL_ANSWERS_SQL}),
m AS (SELECT *, lag(session_end_time) OVER (PARTITION BY test_id, student_id
                                            ORDER BY session_start_time, session_id) AS prev_end,
             min(session_start_time) OVER (PARTITION BY test_id, student_id) AS attempt_start,
             row_number() OVER (PARTITION BY test_id, student_id, question_id
                                ORDER BY session_start_time, session_id) AS nth
      FROM v),
q AS (SELECT test_id, student_id, question_id, min(session_start_time) AS st, max(session_end_time) AS en,
             max(CASE WHEN nth = 1 THEN prev_end END) AS prev_end, min(attempt_start) AS attempt_start
      FROM m GROUP BY ALL),
r AS (SELECT q.*, a.answer_timestamp,
             CAST(floor(epoch(q.en) / 3600) - floor(epoch(q.st) / 3600) AS BIGINT) AS spent
      FROM q JOIN a USING (test_id, student_id, question_id))
SELECT test_id, student_id, question_id, st AS start_time_question_id, en AS end_time_question_id,
       answer_timestamp AS end_time_question_id_solved, spent AS time_taken_question_id_hrs,
       CAST(floor(epoch(answer_timestamp) / 3600) - floor(epoch(st) / 3600) AS BIGINT)
         AS time_taken_question_id_solved_hrs,
       prev_end AS prev_question_end_time,
       CAST(floor(epoch(st) / 3600) - floor(epoch(prev_end) / 3600) AS BIGINT) AS time_taken_reach_next_question_id_hrs,
       CAST(sum(spent) OVER (PARTITION BY test_id, student_id ORDER BY question_id) AS BIGINT) AS time_taken_test_id_hrs,
       CAST(sum(spent) OVER (PARTITION BY test_id, student_id ORDER BY question_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_time_taken_in_test,
       CAST(floor(epoch(st) / 3600) - floor(epoch(attempt_start) / 3600) AS BIGINT) AS time_from_test_start_hrs
FROM r
"""

TEST_FUNNEL_SQL = f"""
WITH t AS ({TEST_DEFINITIONS_SQL}),
p AS (SELECT test_id, student_id, count(submission_date) > 0 AS submitted FROM test_assignment GROUP BY ALL),
b1 AS ({ATTEMPT_TIMES_SQL}),
pb AS (SELECT p.*, b1.total_time_taken_in_hrs AS hrs, b1.test_id IS NOT NULL AS attempted,
              coalesce(b1.total_time_taken_in_hrs > t.deadline, false) AS over
       FROM p LEFT JOIN b1 USING (test_id, student_id) JOIN t USING (test_id)),
agg AS (SELECT test_id, count(*) AS enrolled,
               count(*) FILTER (WHERE submitted) AS ss, count(*) FILTER (WHERE NOT submitted) AS su,
               count(*) FILTER (WHERE over) AS so, count(*) FILTER (WHERE NOT attempted) AS sna,
               sum(hrs) AS hs, count(*) FILTER (WHERE attempted) AS na
        FROM pb GROUP BY test_id)
SELECT t.test_id,
       CASE WHEN t.status = 1 THEN t.test_id END AS active_test_id,
       CASE WHEN t.status = 0 THEN t.test_id END AS inactive_test_id,
       t.total_questions, t.deadline AS max_time_test,
       coalesce(agg.enrolled, 0) AS total_student_enrolled,
       CAST(coalesce(agg.ss, 0) > 0 AS INTEGER) AS total_submitted_test,
       CAST(coalesce(agg.su, 0) > 0 AS INTEGER) AS total_unsubmitted_test,
       CAST(coalesce(agg.so, 0) > 0 AS INTEGER) AS test_failed_number_of_overtime_test,
       CAST(coalesce(agg.sna, 0) > 0 AS INTEGER) AS number_of_unattempted_test,
       CASE WHEN agg.na > 0 THEN agg.hs / agg.na END AS avg_time_taken_per_student,
       coalesce(agg.ss, 0) AS students_submitted, coalesce(agg.su, 0) AS students_unsubmitted,
       coalesce(agg.so, 0) AS students_overtime, coalesce(agg.sna, 0) AS students_unattempted
FROM t LEFT JOIN agg USING (test_id)
"""

DAILY_SESSION_STATS_SQL = f"""
SELECT CAST(test_start_datetime AS DATE) AS session_start_date, CAST(test_end_datetime AS DATE) AS session_end_date,
       count(DISTINCT test_id) AS no_of_tests_per_day, count(DISTINCT student_id) AS no_of_students_per_day,
       CAST(sum(total_session_id_each_test_per_student) AS BIGINT) AS total_sessions,
       count(DISTINCT question_id) AS no_of_questions_per_day
FROM ({SESSION_STATS_SQL}) s GROUP BY 1, 2
"""

HOURLY_SESSION_STATS_SQL = f"""
SELECT CAST(hour(test_start_datetime) AS INTEGER) AS session_start_hour,
       count(DISTINCT test_id) AS no_of_tests_per_day, count(DISTINCT student_id) AS no_of_students_per_day,
       CAST(sum(total_session_id_each_test_per_student) AS BIGINT) AS total_sessions,
       count(DISTINCT question_id) AS no_of_questions_per_day
FROM ({SESSION_STATS_SQL}) s GROUP BY 1
"""

QUESTION_STATS_SQL = f"""
WITH v AS ({VISITS_SQL}),
a AS ({FINAL_ANSWERS_SQL}),
k AS ({ANSWER_KEY_SQL}),
sp AS ({QUESTION_SPANS_SQL}),
x AS (SELECT a.question_id,
             EXISTS (SELECT 1 FROM k WHERE k.question_id = a.question_id AND k.correct_choice_id = a.choice_id)
               AS correct,
             CAST(floor(epoch(sp.question_end_time) / 3600) - floor(epoch(sp.question_start_time) / 3600) AS BIGINT)
               AS spent,
             CAST(floor(epoch(a.answer_timestamp) / 3600) - floor(epoch(sp.question_start_time) / 3600) AS BIGINT)
               AS solve
      FROM a LEFT JOIN sp USING (test_id, student_id, question_id)),
xa AS (SELECT question_id, avg(spent) AS avg_time_spent_question, max(spent) AS max_time_spent_question,
              avg(solve) AS avg_time_to_answer, max(solve) AS max_time_to_answer,
              count(*) FILTER (WHERE correct) AS nc, count(*) FILTER (WHERE NOT correct) AS nw,
              avg(solve) FILTER (WHERE correct) AS avg_time_correct_ans,
              max(solve) FILTER (WHERE correct) AS max_time_correct_ans
       FROM x GROUP BY question_id),
qv AS ({QUESTION_VISITS_SQL}),
o AS (SELECT question_id, lag(question_id) OVER (PARTITION BY test_id, student_id
                                                 ORDER BY session_start_time, session_id) AS prev_q,
             row_number() OVER (PARTITION BY test_id, student_id, question_id
                                ORDER BY session_start_time, session_id) AS nth
      FROM v),
rv AS (SELECT question_id, count(*) FILTER (WHERE nth > 1 AND prev_q IS NOT NULL AND prev_q <> question_id) AS rv
       FROM o GROUP BY question_id),
q AS (SELECT DISTINCT question_id FROM question)
SELECT q.question_id, xa.avg_time_spent_question, xa.max_time_spent_question, xa.avg_time_to_answer,
       xa.max_time_to_answer, coalesce(xa.nc, 0) AS no_correct_ans,
       CASE WHEN q.question_id IN (SELECT question_id FROM k) THEN coalesce(xa.nw, 0) ELSE 0 END AS no_incorrect_ans,
       xa.avg_time_correct_ans, xa.max_time_correct_ans,
       coalesce(qv.sum_change_status, 0) AS number_of_times_visited, coalesce(rv.rv, 0) AS revisits
FROM q LEFT JOIN xa USING (question_id) LEFT JOIN qv USING (question_id) LEFT JOIN rv USING (question_id)
"""

TEST_STATS_SQL = f"""
WITH v AS ({VISITS_SQL}),
t AS ({TEST_DEFINITIONS_SQL}),
a AS ({FINAL_ANSWERS_SQL}),
k AS ({ANSWER_KEY_SQL}),
p AS (SELECT DISTINCT test_id, student_id FROM test_assignment WHERE test_id IN (SELECT test_id FROM t))
SELECT t.test_id, t.total_questions,
       CASE WHEN t.status = 1 THEN t.test_id END AS active_test,
       CASE WHEN t.status = 0 THEN t.test_id END AS inactive_test,
       v.student_id, v.session_id, v.question_id, a.choice_id,
       CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.question_id = v.question_id AND k.correct_choice_id = a.choice_id)
            THEN a.choice_id END AS correct_answer,
       v.hrs AS total_time_spend_per_student_per_question,
       CASE WHEN v.session_end_time = a.answer_timestamp THEN v.hrs END
         AS total_time_spend_per_student_per_question_to_answer
FROM v JOIN p USING (test_id, student_id) JOIN t USING (test_id)
LEFT JOIN a USING (test_id, student_id, question_id)
UNION ALL
SELECT t.test_id, t.total_questions, CASE WHEN t.status = 1 THEN t.test_id END,
       CASE WHEN t.status = 0 THEN t.test_id END, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM p JOIN t USING (test_id)
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.test_id = p.test_id AND v.student_id = p.student_id)
UNION ALL
SELECT t.test_id, t.total_questions, CASE WHEN t.status = 1 THEN t.test_id END,
       CASE WHEN t.status = 0 THEN t.test_id END, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM t WHERE t.test_id NOT IN (SELECT test_id FROM test_assignment WHERE test_id IS NOT NULL)
"""

TOP_QUESTIONS_SQL = f"""
WITH s AS ({QUESTION_STATS_SQL}),
m AS (SELECT 'time_spent' AS metric, question_id, CAST(avg_time_spent_question AS DOUBLE) AS value FROM s
      UNION ALL SELECT 'correct', question_id, CAST(no_correct_ans AS DOUBLE) FROM s
      UNION ALL SELECT 'wrong', question_id, CAST(no_incorrect_ans AS DOUBLE) FROM s
      UNION ALL SELECT 'revisited', question_id, CAST(revisits AS DOUBLE) FROM s),
r AS (SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, question_id) AS INTEGER) AS rank,
             question_id, value FROM m WHERE value IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""
