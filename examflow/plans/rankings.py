"""Rank lists of submitted tests, as published after a mock exam."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.plans.base import (
    ANSWER_KEY_SQL,
    FINAL_ANSWERS_SQL,
    PAIR,
    answer_key,
    final_answers,
    submitted_pairs,
    test_questions,
)
from examflow.plans.publish import publish, published
from examflow.session import new_work_dir
from examflow.sources.lake import Lake
from examflow.sources.tables import Tables
from examflow.streaming.visits import ANSWER_EVENTS_SQL, answer_events, parse_visit_messages


def rank_lists(test_assignment: DataFrame, question: DataFrame, choice: DataFrame, answer: DataFrame) -> DataFrame:
    """Per student who submitted a test: correct answers, rank and percentile among all who did.

    Equal results share a rank and the next ranks are skipped. The percentile is the share of students with at most as
    many correct answers. Students are counted by result first, and only these few counts per test are put in order,
    so a large exam needs no sort of all its students.
    """
    key = answer_key(question, choice).withColumnRenamed("correct_choice_id", "choice_id")
    right = (final_answers(answer).join(test_questions(question), ["test_id", "question_id"], "left_semi")
             .join(key, ["question_id", "choice_id"], "left_semi").groupBy(*PAIR).agg(F.count("*").alias("correct")))
    results = (submitted_pairs(test_assignment).select(*PAIR).join(right, PAIR, "left")
               .select(*PAIR, F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct")))
    of_test = Window.partitionBy("test_id")
    better = of_test.orderBy(F.desc("correct")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (results.groupBy("test_id", "correct").agg(F.count("*").alias("students"))
              .select("test_id", "correct", F.coalesce(F.sum("students").over(better), F.lit(0)).alias("better"),
                      F.sum("students").over(of_test).alias("ranked")))
    return results.join(levels, ["test_id", "correct"]).select(
        *PAIR, "correct", (F.col("better") + 1).cast("bigint").alias("rank"),
        (100 * (F.col("ranked") - F.col("better")) / F.col("ranked")).alias("percentile"))


def publish_rank_lists(t: Tables, lake: Lake) -> DataFrame:
    """Publish the rank lists from the answers of files and of the visit stream; they replace the last ones whole."""
    streamed = answer_events(parse_visit_messages(t.visit_messages))
    answers = t.answer.select(streamed.columns).unionByName(streamed)
    publish(lake.spark, lake, {"rank_lists": rank_lists(t.test_assignment, t.question, t.choice, answers)})
    return published(lake, "rank_lists")


def publish_rank_lists_job(spark, root: str) -> DataFrame:
    return publish_rank_lists(Tables(spark, root), Lake(spark, new_work_dir(spark, "rank-lists")))


# Every ranked student against the whole test, as DuckDB SQL.
RANK_LISTS_SQL = f"""
WITH given AS (SELECT answer_id, test_id, student_id, question_id, choice_id, answer_timestamp FROM answer
               UNION ALL BY NAME ({ANSWER_EVENTS_SQL})),
final AS (WITH answer AS (SELECT * FROM given) {FINAL_ANSWERS_SQL}),
k AS ({ANSWER_KEY_SQL}),
c AS (SELECT test_id, student_id, count(*) AS correct FROM final
      WHERE (test_id, question_id) IN (SELECT (test_id, question_id) FROM question WHERE test_id IS NOT NULL)
        AND (question_id, choice_id) IN (SELECT (question_id, correct_choice_id) FROM k) GROUP BY ALL),
r AS (SELECT test_id, student_id, coalesce(correct, 0) AS correct
      FROM (SELECT DISTINCT test_id, student_id FROM test_assignment WHERE submission_date IS NOT NULL) s
      LEFT JOIN c USING (test_id, student_id))
SELECT test_id, student_id, correct, rank() OVER (PARTITION BY test_id ORDER BY correct DESC) AS rank,
       100 * cume_dist() OVER (PARTITION BY test_id ORDER BY correct) AS percentile
FROM r
"""
