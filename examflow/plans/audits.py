"""Audits of application rules and data quality: skipped pages, incomplete or
late submissions, test definitions, shared e-mails, retried store calls,
answers without an assignment, visits after submission and events lost on storing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.time import micros_between, utc_date
from examflow.plans.base import (
    ANSWER_KEY_SQL,
    ATTEMPT_TIMES_SQL,
    FINAL_ANSWERS_SQL,
    PAIR,
    TEST_DEFINITIONS_SQL,
    TRIPLE,
    VISITS_SQL,
    answer_key,
    final_answers,
    question_counts,
    question_pages,
    submitted_pairs,
    test_definitions,
    test_questions,
    unsubmitted_pairs,
    visits,
)
from examflow.sources.tables import Tables


def skip_ahead_violations(v: DataFrame, answer: DataFrame, question: DataFrame) -> DataFrame:
    """Visits to page n > 1 before any question on page n - 1 of the test was answered.

    Earliest answer times are folded to (test, student, page) before they meet
    the visits, so each visit needs one equi-join on (test, student, page).
    """
    pages = question_pages(question)
    test_pages = test_questions(question).join(pages, "question_id", "inner")
    first_answer = (answer.where(F.col("choice_id").isNotNull() & F.col("student_id").isNotNull())
                    .groupBy(*TRIPLE).agg(F.min("answer_timestamp").alias("answered_at")))
    page_answered = (first_answer.join(test_pages, ["test_id", "question_id"], "inner")
                     .groupBy(*PAIR, F.col("order_id").alias("prev_page"))
                     .agg(F.min("answered_at").alias("answered_at")))
    paged = v.join(pages, "question_id", "inner").where(F.col("order_id") > 1)
    checked = paged.join(page_answered,
                         (paged.test_id == page_answered.test_id) & (paged.student_id == page_answered.student_id)
                         & (paged.order_id - 1 == page_answered.prev_page), "left")
    return checked.where(
        page_answered.answered_at.isNull() | (page_answered.answered_at > paged.session_start_time)
    ).select(paged.session_id, paged.test_id, paged.student_id, paged.question_id, paged.order_id,
             paged.session_start_time)


def incomplete_submissions(test_assignment: DataFrame, question: DataFrame, answer: DataFrame) -> DataFrame:
    """Submitted attempts with fewer answered questions (by submission time) than the test has."""
    subs = submitted_pairs(test_assignment)
    answered = (answer.where(F.col("choice_id").isNotNull())
                .select(*TRIPLE, "answer_timestamp")
                .join(subs, PAIR, "inner").where(F.col("answer_timestamp") <= F.col("submission_date"))
                .select(*TRIPLE).distinct()
                .join(test_questions(question), ["test_id", "question_id"], "left_semi")
                .groupBy(*PAIR).agg(F.count("*").alias("answered")))
    return (subs.join(question_counts(question), "test_id", "inner")
            .join(answered, PAIR, "left")
            .select(*PAIR, "submission_date", F.col("questions").cast("bigint").alias("questions"),
                    F.coalesce(F.col("answered"), F.lit(0)).cast("bigint").alias("answered"))
            .where(F.col("answered") < F.col("questions")))


def deadline_wall_clock_audit(test_assignment: DataFrame, test: DataFrame, v: DataFrame) -> DataFrame:
    """Submitted attempts whose first-visit-to-submission time exceeds the test's budget."""
    first = v.groupBy(*PAIR).agg(F.min("session_start_time").alias("first_start"))
    budget = test_definitions(test).where(F.col("deadline").isNotNull()).select("test_id", "deadline")
    rows = submitted_pairs(test_assignment).join(first, PAIR, "inner").join(budget, "test_id", "inner")
    return rows.select(
        *PAIR, "first_start", "submission_date",
        (micros_between("first_start", "submission_date") / F.lit(3_600_000_000.0)).alias("elapsed_hours"),
        "deadline").where(F.col("elapsed_hours") > F.col("deadline"))


def test_definition_audit(test: DataFrame, question: DataFrame, choice: DataFrame) -> DataFrame:
    """Per test: declared vs actual question count, key problems and page-number problems."""
    tdef = test_definitions(test)
    key_counts = answer_key(question, choice).groupBy("question_id").agg(F.count("*").alias("keys"))
    per_question = (question.where(F.col("test_id").isNotNull())
                    .groupBy("test_id", "question_id").agg(F.max("order_id").alias("any_order"))
                    .join(key_counts, "question_id", "left"))
    per_test = per_question.groupBy("test_id").agg(
        F.count("*").alias("actual"),
        F.count_if(F.col("keys").isNull()).alias("no_key"),
        F.count_if(F.col("keys") >= 2).alias("multi_key"),
        F.count_if(F.col("any_order").isNull()).alias("missing_order"))
    repeated = (question.where(F.col("test_id").isNotNull() & F.col("order_id").isNotNull())
                .select("test_id", "order_id", "question_id").distinct()
                .groupBy("test_id", "order_id").agg(F.count("*").alias("n")).where(F.col("n") >= 2)
                .groupBy("test_id").agg(F.count("*").alias("repeated")))

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (tdef.join(per_test, "test_id", "left").join(repeated, "test_id", "left")
            .select("test_id", F.col("total_questions").alias("declared_questions"),
                    zero("actual").alias("actual_questions"),
                    (F.col("total_questions").isNull() | (F.col("total_questions") != zero("actual")))
                    .alias("count_mismatch"),
                    zero("no_key").alias("no_correct_choice"), zero("multi_key").alias("multiple_correct_choices"),
                    zero("repeated").alias("repeated_order_ids"), zero("missing_order").alias("missing_order_ids")))


def normalised_email(c: str = "email") -> F.Column:
    """E-mail with surrounding (Unicode) white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def duplicate_student_emails(student: DataFrame) -> DataFrame:
    """Normalised e-mails held by two or more distinct students."""
    owners = (student.select(normalised_email().alias("email"), "student_id")
              .where(F.col("email").isNotNull() & (F.col("email") != "") & F.col("student_id").isNotNull())
              .distinct())
    return (owners.groupBy("email").agg(F.count("*").cast("bigint").alias("students"),
                                        F.array_sort(F.collect_list("student_id")).alias("student_ids"))
            .where(F.col("students") >= 2))


def retry_duplicate_audit(session_log: DataFrame, answer: DataFrame) -> DataFrame:
    """Per table and day: stored rows versus distinct events."""
    visits_per = (session_log.where(F.col("session_id").isNotNull())
                  .groupBy(utc_date("session_start_time").alias("event_date"), "session_id").count()
                  .groupBy("event_date").agg(F.sum("count").alias("stored_rows"),
                                             F.count("*").alias("distinct_events"))
                  .select(F.lit("session_log").alias("table_name"), "*"))
    answers_per = (answer.groupBy(utc_date("answer_timestamp").alias("event_date"), *answer.columns).count()
                   .groupBy("event_date").agg(F.sum("count").alias("stored_rows"),
                                              F.count("*").alias("distinct_events"))
                   .select(F.lit("answer").alias("table_name"), "*"))
    both = visits_per.unionByName(answers_per)
    return both.select("table_name", "event_date", F.col("stored_rows").cast("bigint"),
                       F.col("distinct_events").cast("bigint"),
                       (F.col("stored_rows") - F.col("distinct_events")).cast("bigint").alias("repeated_rows"))


def answers_without_assignment(answer: DataFrame, test_assignment: DataFrame) -> DataFrame:
    """Standing answers of students to tests never assigned to them."""
    return (final_answers(answer).join(test_assignment.select(*PAIR), PAIR, "left_anti")
            .select("answer_id", *TRIPLE, "choice_id", "answer_timestamp"))


def visits_after_submission(v: DataFrame, test_assignment: DataFrame) -> DataFrame:
    """Visits that started after the attempt's first submission."""
    first = (test_assignment.where(F.col("submission_date").isNotNull())
             .groupBy(*PAIR).agg(F.min("submission_date").alias("first_submission")))
    return (v.join(first, PAIR, "inner").where(F.col("session_start_time") > F.col("first_submission"))
            .select("session_id", *PAIR, "question_id", "session_start_time", "first_submission",
                    F.floor(micros_between("first_submission", "session_start_time") / F.lit(60_000_000))
                    .cast("bigint").alias("minutes_after")))


def typical_durations(lasting: DataFrame) -> DataFrame:
    """The median of ``_micros`` per question: of n values in ascending order the one at n/2, rounded up.

    Values are counted by whole seconds first, which tells the second that holds the median; only the values of that
    second are put in order. So a question with very many visits never lies in one task.
    """
    second, question = F.floor(F.col("_micros") / 1_000_000).alias("_second"), Window.partitionBy("question_id")
    counts = lasting.groupBy("question_id", second).agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(question.orderBy("_second"))
    middle = F.ceil(F.sum("_n").over(question) / 2)
    holds = (counts.select("question_id", "_second", (middle - upto + F.col("_n")).alias("_place"), "_n")
             .where((F.col("_place") >= 1) & (F.col("_place") <= F.col("_n"))).drop("_n"))
    ordered = F.row_number().over(question.orderBy("_micros"))
    return (lasting.select("question_id", second, "_micros").join(holds, ["question_id", "_second"])
            .withColumn("_order", ordered).where("_order = _place").select("question_id", F.col("_micros").alias("_typical")))


def question_dwell_outliers(v: DataFrame, times: int = 10) -> DataFrame:
    """Visits that lasted more than ``times`` the typical (median) duration of their question.

    Only visits that end after they start count.
    """
    lasting = v.withColumn("_micros", micros_between("session_start_time", "session_end_time")).where("_micros > 0")
    return (lasting.join(typical_durations(lasting), "question_id").where(F.col("_micros") > times * F.col("_typical"))
            .select("session_id", "test_id", "student_id", "question_id", "session_start_time",
                    (F.col("_micros") / 1e6).alias("duration_seconds"), (F.col("_typical") / 1e6).alias("typical_seconds"),
                    (F.col("_micros") / F.col("_typical")).alias("times_typical")))


def lost_store_calls(answer: DataFrame, session_log: DataFrame, test_assignment: DataFrame,
                     question: DataFrame) -> DataFrame:
    """Visits and submissions that were probably lost because storing them failed.

    An answer is stamped with the end of its visit: without a stored visit that ends then, the visit is lost.
    An attempt whose questions are all answered but that has no submission has probably lost it; its time is
    that of the last answer.
    """
    answered = answer.select(*TRIPLE, F.col("answer_timestamp").alias("event_time")).dropna().distinct()
    stored = session_log.select(*TRIPLE, F.col("session_end_time").alias("event_time"))
    lost_visits = answered.join(stored, [*TRIPLE, "event_time"], "left_anti")
    asked = question.where(F.col("question_id").isNotNull())
    complete = (final_answers(answer).join(test_questions(asked), ["test_id", "question_id"], "left_semi")
                .groupBy(*PAIR).agg(F.count("*").alias("answers"), F.max("answer_timestamp").alias("event_time"))
                .join(question_counts(asked), "test_id").where("answers = questions"))
    lost_submissions = unsubmitted_pairs(test_assignment).join(complete, PAIR)
    return lost_visits.select(F.lit("visit").alias("lost"), *TRIPLE, "event_time").unionByName(
        lost_submissions.select(F.lit("submission").alias("lost"), *PAIR, F.lit(None).cast("bigint").alias("question_id"),
                                "event_time"))


# ---- jobs: (spark, root) -> DataFrame -------------------------------------------------------------

def lost_store_calls_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lost_store_calls(t.answer, t.session_log, t.test_assignment, t.question)


def skip_ahead_violations_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return skip_ahead_violations(visits(t.session_log), t.answer, t.question)


def incomplete_submissions_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incomplete_submissions(t.test_assignment, t.question, t.answer)


def deadline_wall_clock_audit_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return deadline_wall_clock_audit(t.test_assignment, t.test, visits(t.session_log))


def test_definition_audit_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return test_definition_audit(t.test, t.question, t.choice)


def duplicate_student_emails_job(spark, root: str) -> DataFrame:
    return duplicate_student_emails(Tables(spark, root).student)


def retry_duplicate_audit_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retry_duplicate_audit(t.session_log, t.answer)


def answers_without_assignment_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return answers_without_assignment(t.answer, t.test_assignment)


def visits_after_submission_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return visits_after_submission(visits(t.session_log), t.test_assignment)



def question_dwell_outliers_job(spark, root: str) -> DataFrame:
    return question_dwell_outliers(visits(Tables(spark, root).session_log))


# ---- expected results as DuckDB SQL, used by the tests ---------------------------------------------

SKIP_AHEAD_VIOLATIONS_SQL = f"""
WITH v AS ({VISITS_SQL}),
pg AS (SELECT question_id, min(order_id) AS order_id FROM question WHERE order_id IS NOT NULL GROUP BY ALL),
tq AS (SELECT DISTINCT q.test_id, q.question_id, pg.order_id FROM question q JOIN pg USING (question_id)
       WHERE q.test_id IS NOT NULL)
SELECT v.session_id, v.test_id, v.student_id, v.question_id, pg.order_id, v.session_start_time
FROM v JOIN pg USING (question_id)
WHERE pg.order_id > 1 AND NOT EXISTS (
  SELECT 1 FROM answer a JOIN tq ON a.test_id = tq.test_id AND a.question_id = tq.question_id
  WHERE tq.order_id = pg.order_id - 1 AND a.test_id = v.test_id AND a.student_id = v.student_id
    AND a.choice_id IS NOT NULL AND a.answer_timestamp <= v.session_start_time)
"""

INCOMPLETE_SUBMISSIONS_SQL = """
WITH s AS (SELECT test_id, student_id, max(submission_date) AS submission_date FROM test_assignment
           WHERE submission_date IS NOT NULL GROUP BY ALL),
tq AS (SELECT DISTINCT test_id, question_id FROM question WHERE test_id IS NOT NULL),
nq AS (SELECT test_id, count(*) AS questions FROM tq GROUP BY ALL),
r AS (SELECT s.*, nq.questions,
             (SELECT count(DISTINCT a.question_id) FROM answer a JOIN tq ON a.test_id = tq.test_id
                                                                       AND a.question_id = tq.question_id
              WHERE a.test_id = s.test_id AND a.student_id = s.student_id AND a.choice_id IS NOT NULL
                AND a.answer_timestamp <= s.submission_date) AS answered
      FROM s JOIN nq USING (test_id))
SELECT * FROM r WHERE answered < questions
"""

DEADLINE_WALL_CLOCK_AUDIT_SQL = f"""
WITH s AS (SELECT test_id, student_id, max(submission_date) AS submission_date FROM test_assignment
           WHERE submission_date IS NOT NULL GROUP BY ALL),
b AS ({ATTEMPT_TIMES_SQL}),
t AS ({TEST_DEFINITIONS_SQL}),
r AS (SELECT s.test_id, s.student_id, b.test_start_time AS first_start, s.submission_date,
             (epoch_us(s.submission_date) - epoch_us(b.test_start_time)) / 3600000000.0 AS elapsed_hours, t.deadline
      FROM s JOIN b USING (test_id, student_id) JOIN t USING (test_id) WHERE t.deadline IS NOT NULL)
SELECT * FROM r WHERE elapsed_hours > deadline
"""

TEST_DEFINITION_AUDIT_SQL = f"""
WITH t AS ({TEST_DEFINITIONS_SQL}),
k AS ({ANSWER_KEY_SQL}),
qs AS (SELECT test_id, question_id, max(order_id) AS any_order FROM question WHERE test_id IS NOT NULL GROUP BY ALL),
kc AS (SELECT question_id, count(*) AS keys FROM k GROUP BY ALL),
rep AS (SELECT test_id, count(*) AS repeated FROM (
          SELECT test_id, order_id FROM (SELECT DISTINCT test_id, order_id, question_id FROM question
                                         WHERE test_id IS NOT NULL AND order_id IS NOT NULL) d
          GROUP BY ALL HAVING count(*) >= 2) x GROUP BY ALL),
pt AS (SELECT qs.test_id, count(*) AS actual, count(*) FILTER (WHERE kc.keys IS NULL) AS no_key,
              count(*) FILTER (WHERE kc.keys >= 2) AS multi_key, count(*) FILTER (WHERE any_order IS NULL) AS missing
       FROM qs LEFT JOIN kc USING (question_id) GROUP BY ALL)
SELECT t.test_id, t.total_questions AS declared_questions, coalesce(pt.actual, 0) AS actual_questions,
       t.total_questions IS NULL OR t.total_questions <> coalesce(pt.actual, 0) AS count_mismatch,
       coalesce(pt.no_key, 0) AS no_correct_choice, coalesce(pt.multi_key, 0) AS multiple_correct_choices,
       coalesce(rep.repeated, 0) AS repeated_order_ids, coalesce(pt.missing, 0) AS missing_order_ids
FROM t LEFT JOIN pt USING (test_id) LEFT JOIN rep USING (test_id)
"""

RETRY_DUPLICATE_AUDIT_SQL = """
SELECT 'session_log' AS table_name, CAST(session_start_time AS DATE) AS event_date, count(*) AS stored_rows,
       count(DISTINCT session_id) AS distinct_events, count(*) - count(DISTINCT session_id) AS repeated_rows
FROM session_log WHERE session_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'answer', event_date, sum(n), count(*), sum(n) - count(*) FROM (
  SELECT CAST(answer_timestamp AS DATE) AS event_date, answer_id, question_id, student_id, choice_id, test_id,
         answer_timestamp, count(*) AS n
  FROM answer GROUP BY ALL) d GROUP BY ALL
"""

ANSWERS_WITHOUT_ASSIGNMENT_SQL = f"""
SELECT answer_id, test_id, student_id, question_id, choice_id, answer_timestamp FROM ({FINAL_ANSWERS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM test_assignment t WHERE t.test_id = a.test_id AND t.student_id = a.student_id)
"""

VISITS_AFTER_SUBMISSION_SQL = f"""
WITH v AS ({VISITS_SQL}),
f AS (SELECT test_id, student_id, min(submission_date) AS first_submission FROM test_assignment
      WHERE submission_date IS NOT NULL GROUP BY ALL)
SELECT v.session_id, v.test_id, v.student_id, v.question_id, v.session_start_time, f.first_submission,
       CAST(floor((epoch_us(v.session_start_time) - epoch_us(f.first_submission)) / 60000000) AS BIGINT)
         AS minutes_after
FROM v JOIN f USING (test_id, student_id) WHERE v.session_start_time > f.first_submission
"""

DUPLICATE_STUDENT_EMAILS_SQL = """
WITH o AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, student_id FROM student
           WHERE student_id IS NOT NULL)
SELECT email, count(*) AS students, list_sort(list(student_id)) AS student_ids FROM o
WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) >= 2
"""

QUESTION_DWELL_OUTLIERS_SQL = f"""
WITH v AS (SELECT *, epoch_us(session_end_time) - epoch_us(session_start_time) AS micros FROM ({VISITS_SQL}) x
           WHERE session_end_time > session_start_time),
t AS (SELECT question_id, quantile_disc(micros, 0.5) AS typical FROM v GROUP BY question_id)
SELECT session_id, test_id, student_id, v.question_id, session_start_time, micros / 1e6 AS duration_seconds,
       typical / 1e6 AS typical_seconds, micros / typical AS times_typical
FROM v JOIN t ON v.question_id = t.question_id WHERE micros > 10 * typical
"""

LOST_STORE_CALLS_SQL = f"""
WITH a AS ({FINAL_ANSWERS_SQL}),
p AS (SELECT test_id, student_id FROM test_assignment GROUP BY ALL HAVING count(submission_date) = 0)
SELECT DISTINCT 'visit' AS lost, test_id, student_id, question_id, answer_timestamp AS event_time FROM answer
WHERE test_id IS NOT NULL AND student_id IS NOT NULL AND question_id IS NOT NULL AND answer_timestamp IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM session_log s
                  WHERE s.test_id = answer.test_id AND s.student_id = answer.student_id
                    AND s.question_id = answer.question_id AND s.session_end_time = answer.answer_timestamp)
UNION ALL
SELECT 'submission', p.test_id, p.student_id, NULL, max(a.answer_timestamp)
FROM p JOIN (SELECT DISTINCT test_id, question_id FROM question WHERE question_id IS NOT NULL) q USING (test_id)
LEFT JOIN a ON a.test_id = p.test_id AND a.student_id = p.student_id AND a.question_id = q.question_id
GROUP BY p.test_id, p.student_id HAVING count(*) = count(a.choice_id)
"""
