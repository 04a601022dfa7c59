"""Figures for planning: how much time a test needs, how far its scores can be trusted, and how soon after an
hour its activity is complete enough to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.time import micros_between, utc_hour_start
from examflow.plans.base import (
    ANSWER_KEY_SQL,
    FINAL_ANSWERS_SQL,
    PAIR,
    VISITS_SQL,
    answer_key,
    assigned_pairs,
    final_answers,
    key_flags,
    submitted_pairs,
    test_questions,
    visits,
)
from examflow.sources.tables import Tables

BUDGETS = (30, 60, 90, 120, 150, 180, 210, 240)


def time_budget_curve(test_assignment: DataFrame, v: DataFrame, budgets: tuple[int, ...] = BUDGETS) -> DataFrame:
    """Per test and budget in minutes: the share of students who would finish within it.

    An attempt's time is that of its visits. One that was never submitted only shows that the student needs longer,
    so it counts among the others up to its own time (Kaplan-Meier estimate). Attempts are ranked within
    minutes and minutes within a test, so no task sorts all attempts of a large exam.
    """
    micros = micros_between("session_start_time", "session_end_time")
    last = max(budgets) + 1
    attempts = (v.where("session_end_time > session_start_time").groupBy(*PAIR).agg(F.sum(micros).alias("worked"))
                .join(assigned_pairs(test_assignment).select(*PAIR, "submitted"), PAIR)
                .withColumn("minute", F.least(F.ceil(F.col("worked") / 60_000_000), F.lit(last))))
    longer = Window.partitionBy("test_id").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = (attempts.groupBy("test_id", "minute").agg(F.count("*").alias("attempts"))
               .withColumn("longer", F.coalesce(F.sum("attempts").over(longer), F.lit(0))))
    as_long = Window.partitionBy("test_id", "minute").orderBy(F.desc("worked"))
    moments = (attempts.where(F.col("minute") < last).groupBy("test_id", "minute", "worked")
               .agg(F.count("*").alias("ending"), F.count_if("submitted").alias("finished"))
               .withColumn("as_long", F.sum("ending").over(as_long)))
    staying = (moments.join(minutes, ["test_id", "minute"]).groupBy("test_id", "minute")
               .agg(F.product(1 - F.col("finished") / (F.col("longer") + F.col("as_long"))).alias("staying")))
    return (minutes.join(staying, ["test_id", "minute"], "left")
            .withColumn("budget_minutes", F.explode(F.array(*map(F.lit, budgets))))
            .groupBy("test_id", "budget_minutes")
            .agg(F.sum("attempts").alias("attempts"),
                 (1 - F.product(F.when(F.col("minute") <= F.col("budget_minutes"), F.col("staying")).otherwise(1.0))).alias("share_finished")))


def test_reliability(test_assignment: DataFrame, question: DataFrame, choice: DataFrame, answer: DataFrame) -> DataFrame:
    """Per test: questions with a key, students who submitted, their mean score and Cronbach's alpha.

    Alpha is near 1 where the questions agree on who is strong, and can be negative. It is NULL with fewer than two
    questions or where all students have the same score. An unanswered question counts as wrong. The sums behind it
    are exact, so it does not depend on the order of the rows.
    """
    key = answer_key(question, choice)
    items = test_questions(question).join(key, "question_id", "left_semi")
    scored = (final_answers(answer).join(items, ["test_id", "question_id"], "left_semi")
              .join(submitted_pairs(test_assignment), PAIR, "left_semi")
              .join(key_flags(key), ["question_id", "choice_id"], "left")
              .select(*PAIR, "question_id", F.coalesce("is_key", F.lit(False)).cast("bigint").alias("x")))
    students = (scored.groupBy(*PAIR).agg(F.sum("x").alias("t")).groupBy("test_id")
                .agg(F.count("*").alias("n"), F.sum("t").alias("t"), F.sum(F.col("t") * F.col("t")).alias("tt")))
    questions = (scored.groupBy("test_id", "question_id").agg(F.sum("x").cast("decimal(19,0)").alias("c")).groupBy("test_id")
                 .agg(F.sum(F.col("c") * F.col("c")).alias("cc")))
    n, t, tt = (F.col(c).cast("decimal(19,0)") for c in ("n", "t", "tt"))
    within, total = (n * t - F.col("cc")).cast("double"), (n * tt - t * t).cast("double")
    k = F.col("items")
    return (items.groupBy("test_id").agg(F.count("*").alias("items"))
            .join(students, "test_id", "left").join(questions, "test_id", "left")
            .select("test_id", "items", F.coalesce("n", F.lit(0)).cast("bigint").alias("students"),
                    (F.col("t") / F.col("n")).alias("mean_correct"),
                    F.when((k > 1) & (total > 0), k / (k - 1) * (1 - within / total)).alias("reliability")))


def report_completeness(v: DataFrame) -> DataFrame:
    """Per hour in which visits ended: how many of them were still not stored 1, 2 and 24 hours after that hour.

    Shows how soon a report on an hour is worth running. A visit counts as stored with its first copy.
    """
    def missing(hours: int):
        due = F.col("hour_start") + F.expr(f"interval {hours + 1} hours")
        return F.count_if(F.col("processed_time") > due).alias(f"missing_{hours}h")
    return (v.select(utc_hour_start("session_end_time").alias("hour_start"), "processed_time").groupBy("hour_start")
            .agg(F.count("*").alias("visits"), missing(1), missing(2), missing(24), F.max("processed_time").alias("last_stored")))


# ---- jobs ------------------------------------------------------------------------------------


def time_budget_curve_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return time_budget_curve(t.test_assignment, visits(t.session_log))


def test_reliability_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return test_reliability(t.test_assignment, t.question, t.choice, t.answer)


def report_completeness_job(spark, root: str) -> DataFrame:
    return report_completeness(visits(Tables(spark, root).session_log))


# ---- expected results as DuckDB SQL ------------------------------------------------------------

TIME_BUDGET_CURVE_SQL = f"""
WITH w AS (SELECT test_id, student_id, sum(epoch_us(session_end_time) - epoch_us(session_start_time)) AS worked
           FROM ({VISITS_SQL}) v WHERE session_end_time > session_start_time GROUP BY ALL),
s AS (SELECT test_id, student_id, bool_or(submission_date IS NOT NULL) AS done FROM test_assignment GROUP BY ALL),
a AS (SELECT test_id, worked, done FROM w JOIN s USING (test_id, student_id)),
t AS (SELECT test_id, worked, count(*) FILTER (done) AS f, sum(count(*)) OVER (PARTITION BY test_id ORDER BY worked DESC) AS n
      FROM a GROUP BY test_id, worked),
b AS (SELECT test_id, count(*) AS attempts, unnest({list(BUDGETS)}) AS budget_minutes FROM a GROUP BY test_id)
SELECT b.test_id, b.budget_minutes, b.attempts, 1 - coalesce(product(1 - f / n), 1) AS share_finished
FROM b LEFT JOIN t ON t.test_id = b.test_id AND t.f > 0 AND t.worked <= b.budget_minutes::BIGINT * 60000000
GROUP BY ALL
"""

TEST_RELIABILITY_SQL = f"""
WITH k AS ({ANSWER_KEY_SQL}),
i AS (SELECT DISTINCT test_id, question_id FROM question
      WHERE test_id IS NOT NULL AND question_id IN (SELECT question_id FROM k)),
a AS (SELECT test_id, student_id, question_id, (question_id, choice_id) IN (SELECT (question_id, correct_choice_id) FROM k) AS ok
      FROM ({FINAL_ANSWERS_SQL}) f JOIN i USING (test_id, question_id)
      WHERE (test_id, student_id) IN (SELECT (test_id, student_id) FROM test_assignment WHERE submission_date IS NOT NULL)),
x AS (SELECT s.test_id, s.student_id, i.question_id, coalesce(a.ok, false)::INT AS x
      FROM (SELECT DISTINCT test_id, student_id FROM a) s JOIN i USING (test_id)
      LEFT JOIN a ON a.test_id = s.test_id AND a.student_id = s.student_id AND a.question_id = i.question_id),
p AS (SELECT test_id, sum(v) AS v FROM (SELECT test_id, var_pop(x) AS v FROM x GROUP BY test_id, question_id) GROUP BY test_id),
t AS (SELECT test_id, count(*) AS n, avg(t) AS mean, var_pop(t) AS v, max(t) > min(t) AS varies
      FROM (SELECT test_id, sum(x) AS t FROM x GROUP BY test_id, student_id) GROUP BY test_id),
c AS (SELECT test_id, count(*) AS items FROM i GROUP BY test_id)
SELECT test_id, items, coalesce(n, 0) AS students, mean AS mean_correct,
       CASE WHEN items > 1 AND varies THEN items / (items - 1) * (1 - p.v / t.v) END AS reliability
FROM c LEFT JOIN t USING (test_id) LEFT JOIN p USING (test_id)
"""

REPORT_COMPLETENESS_SQL = f"""
SELECT date_trunc('hour', session_end_time) AS hour_start, count(*) AS visits,
       count(*) FILTER (processed_time > date_trunc('hour', session_end_time) + INTERVAL 2 HOUR) AS missing_1h,
       count(*) FILTER (processed_time > date_trunc('hour', session_end_time) + INTERVAL 3 HOUR) AS missing_2h,
       count(*) FILTER (processed_time > date_trunc('hour', session_end_time) + INTERVAL 25 HOUR) AS missing_24h,
       max(processed_time) AS last_stored
FROM ({VISITS_SQL}) v GROUP BY ALL
"""
