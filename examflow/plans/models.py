"""Models: question difficulty with student ability, and completion risk.

question_difficulty_model fits a Rasch model to the standing answers of
questions that have a key. completion_risk_model learns from past attempts
which open attempts are likely to stay unsubmitted. It looks at what students
did in the first half hour of an attempt, so what it learns from is known when
a reminder can still help. It is a logistic regression trained with Spark
MLlib, so training is distributed too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.functions.time import micros_between, utc_hour
from examflow.operators.rasch import fit_rasch
from examflow.plans.activity import attempt_activity
from examflow.plans.base import PAIR, answer_key, assigned_pairs, final_answers, key_flags, test_definitions, visits
from examflow.session import new_work_dir
from examflow.sources.tables import Tables


def difficulty_responses(question: DataFrame, choice: DataFrame, answer: DataFrame) -> DataFrame:
    """(student_id, question_id, y) for standing answers to questions that have a key."""
    key = answer_key(question, choice)
    keyed = key.select("question_id").distinct()
    return (final_answers(answer).join(keyed, "question_id", "left_semi")
            .join(key_flags(key), ["question_id", "choice_id"], "left")
            .select("student_id", "question_id", F.coalesce(F.col("is_key"), F.lit(False)).cast("int").alias("y")))


def question_difficulty_model(question: DataFrame, choice: DataFrame, answer: DataFrame) -> DataFrame:
    spark = answer.sparkSession
    work = new_work_dir(spark, "rasch")
    responses = difficulty_responses(question, choice, answer)
    responses.write.parquet(f"{work}/responses")
    responses = spark.read.parquet(f"{work}/responses")
    _, difficulty = fit_rasch(responses, f"{work}/params")
    per_q = responses.groupBy("question_id").agg(F.count("*").cast("bigint").alias("answers"),
                                                  F.avg("y").alias("correct_share"))
    return per_q.join(difficulty, "question_id").select("question_id", F.col("b").alias("difficulty"), "answers",
                                                       "correct_share")


FEATURES = ["visits", "questions_visited", "hours", "span_hours", "answered", "answered_share", "logins", "deadline",
            "start_delay_hours", "start_hour", "visited"]
#: Features use what happened up to this many minutes after an attempt's first visit.
WATCHED_MINUTES = 30
#: An attempt's outcome is known once it began this many days ago.
SETTLED_DAYS = 7


def attempt_features(test_assignment: DataFrame, session_log: DataFrame, answer: DataFrame,
                     user_session_log: DataFrame, test: DataFrame) -> DataFrame:
    """Per assigned (test, student): features of the attempt's first half hour.

    ``label`` is 1 for submitted attempts. ``past`` marks those to learn from: not submitted within the half hour, and
    begun (or assigned, without a visit) at least a week before the last stored visit.
    """
    v = visits(session_log)
    start = v.groupBy(*PAIR).agg(F.min("session_start_time").alias("started"))
    watched_until = F.col("started") + F.make_dt_interval(mins=F.lit(WATCHED_MINUTES))
    early = lambda rows, time: rows.join(start, PAIR).where(F.col(time) <= watched_until)
    pairs = (assigned_pairs(test_assignment).join(
        test_assignment.groupBy(*PAIR).agg(F.min("assignment_date").alias("assigned")), PAIR).join(start, PAIR, "left"))
    answered = early(final_answers(answer), "answer_timestamp").groupBy(*PAIR).agg(F.count("*").alias("answered"))
    login_n = (early(user_session_log, "session_timestamp").groupBy(*PAIR)
               .agg(F.count_distinct("session_timestamp").alias("logins")))
    tdef = test_definitions(test).select("test_id", "deadline", "total_questions")
    now = v.agg(F.max("session_end_time").alias("now"))

    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    rows = (pairs.join(attempt_activity(early(v, "session_end_time").drop("started")), PAIR, "left").join(answered, PAIR, "left")
            .join(login_n, PAIR, "left").join(tdef, "test_id", "left"))
    settled = F.coalesce("started", "assigned") <= F.lit(now.first()[0]) - F.make_dt_interval(days=F.lit(SETTLED_DAYS))
    still_open = F.col("first_submission").isNull() | F.col("started").isNull() | (F.col("first_submission") > watched_until)
    return rows.select(
        *PAIR, F.col("submitted").cast("double").alias("label"), F.coalesce(settled & still_open, F.lit(False)).alias("past"),
        z("visits").alias("visits"), z("questions_visited").alias("questions_visited"),
        z("total_time_taken_in_hrs").alias("hours"),
        F.coalesce(micros_between("test_start_time", "test_end_time") / F.lit(3.6e9), F.lit(0.0)).alias("span_hours"),
        z("answered").alias("answered"),
        F.coalesce(F.col("answered") / F.when(F.col("total_questions") > 0, F.col("total_questions")),
                   F.lit(0.0)).alias("answered_share"),
        z("logins").alias("logins"), z("deadline").alias("deadline"),
        F.coalesce(micros_between("assigned", "started") / F.lit(3.6e9), F.lit(0.0)).alias("start_delay_hours"),
        F.coalesce(utc_hour("started").cast("double"), F.lit(0.0)).alias("start_hour"),
        F.col("started").isNotNull().cast("double").alias("visited"),
    )


def _fold(folds: int) -> F.Column:
    """A part of the attempts that does not depend on their partitioning."""
    return F.pmod(F.xxhash64("test_id", "student_id"), F.lit(folds))


def train_completion_model(features: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, scaler, lr]).fit(features)


def score_attempts(features: DataFrame, folds: int = 2) -> DataFrame:
    """All attempts with ``risk_unsubmitted``, each scored by a model that was not trained on it.

    Without past attempts to learn from the risk is one half.
    """
    scored = []
    for fold in range(folds):
        attempts, past = features.where(_fold(folds) == fold), features.where(F.col("past") & (_fold(folds) != fold))
        if past.isEmpty():
            scored.append(attempts.withColumn("risk_unsubmitted", F.lit(0.5)))
            continue
        submitted = vector_to_array("probability").getItem(1)
        scored.append(train_completion_model(past).transform(attempts).select(*features.columns, (1 - submitted).alias("risk_unsubmitted")))
    return reduce(DataFrame.unionByName, scored)


def completion_risk_model(test_assignment: DataFrame, session_log: DataFrame, answer: DataFrame,
                          user_session_log: DataFrame, test: DataFrame) -> DataFrame:
    """Open (unsubmitted) attempts with their probability of staying unsubmitted."""
    spark = answer.sparkSession
    path = f"{new_work_dir(spark, 'completion-features')}/features"
    attempt_features(test_assignment, session_log, answer, user_session_log, test).write.parquet(path)
    return score_attempts(spark.read.parquet(path)).where("label = 0").select(
        *PAIR, "risk_unsubmitted", "visits", "answered", "answered_share", "hours", "logins")


# ---- jobs: (spark, root) -> DataFrame -------------------------------------------------------------

def question_difficulty_model_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return question_difficulty_model(t.question, t.choice, t.answer)


def completion_risk_model_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return completion_risk_model(t.test_assignment, t.session_log, t.answer, t.user_session_log, t.test)
