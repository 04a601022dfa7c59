"""One-parameter logistic (Rasch) response model fitted on Spark.

P(correct) = 1 / (1 + exp(-(theta_s - b_q))), estimated jointly for every
student and question by minimising the negative log-likelihood plus
0.5 * (sum theta^2 + sum b^2), a strictly convex problem.

Each iteration takes one exact Newton step for every student (their
parameters are independent given the questions), then for every question,
each a grouped aggregation of gradients and curvatures over the responses.
The likelihood does not change when all parameters shift by the same amount,
so a third, closed-form step moves them to the shift that minimises the
penalty; that removes the one slow direction of alternating updates.
Parameters are checkpointed to the shared checkpoint folder every iteration
so the lineage stays short.

The responses are kept twice, dealt out by student and by question. Each step
joins one side's parameters where the responses lie and sends every response
once to the other side. No parameters are broadcast: they grow with the
responses, and every iteration would collect them anew.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Responses that one task keeps.
PART = 250_000


def _p(theta: str, b: str) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.col(b) - F.col(theta)))


def _newton(joined: DataFrame, key: str, param: str, sign: float, omega: float) -> DataFrame:
    """One (over-relaxed) Newton step per ``key`` for its penalised parameter."""
    grad = F.sum(F.col("y") - F.col("p")) * F.lit(sign) + F.first(param)
    step = F.lit(-omega) * grad / (F.sum(F.col("p") * (1 - F.col("p"))) + 1.0)
    return joined.groupBy(key).agg(step.alias("_step"), F.first(param).alias("_old")).select(
        key, (F.col("_old") + F.col("_step")).alias(param), "_step")


def _relaxation(previous: float | None, largest: float, omega: float, i: int) -> float:
    """Over-relaxation factor from the observed contraction of plain steps.

    Alternating Newton steps converge linearly; with contraction rho the
    classic choice 2 / (1 + sqrt(1 - rho)) shortens the run several-fold. A
    growing step falls back to plain steps.
    """
    if previous is None or i < 5:
        return 1.0
    rho = largest / previous
    if rho >= 1.0:
        return 1.0
    if omega == 1.0:
        return 2.0 / (1.0 + math.sqrt(1.0 - min(rho, 0.95)))
    return omega


def fit_rasch(responses: DataFrame, work_dir: str, *, tol: float = 1e-5,
              max_iter: int = 200) -> tuple[DataFrame, DataFrame]:
    """Fit on (student_id, question_id, y). Returns (abilities, difficulties) DataFrames.

    Iterates until no parameter moves by more than ``tol``; raises if that
    does not happen within ``max_iter`` iterations. Each iteration's
    parameters are written under ``work_dir`` (a shared folder), which also
    cuts the lineage.
    """
    spark = responses.sparkSession
    d = responses.select("student_id", "question_id", F.col("y").cast("double").alias("y"))
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(d.count() / PART))
    by_student, by_question = (d.repartition(parts, key).persist(StorageLevel.MEMORY_AND_DISK) for key in ("student_id", "question_id"))

    def stored(df: DataFrame, name: str, i: int) -> DataFrame:
        path = f"{work_dir}/{name}/i={i}"
        df.write.parquet(path)
        return spark.read.parquet(path).hint("shuffle_hash")

    try:
        theta = stored(by_student.select("student_id").distinct().withColumn("theta", F.lit(0.0)), "theta", 0)
        b = stored(by_question.select("question_id").distinct().withColumn("b", F.lit(0.0)), "b", 0)
        omega, previous = 1.0, None
        for i in range(1, max_iter + 1):
            new_theta = stored(_newton(by_question.join(b, "question_id").join(theta, "student_id").withColumn("p", _p("theta", "b")),
                                       "student_id", "theta", -1.0, omega), "theta", i)
            new_b = stored(_newton(by_student.join(new_theta, "student_id").join(b, "question_id")
                                   .withColumn("p", _p("theta", "b")), "question_id", "b", 1.0, omega), "b", i)
            moves = (new_theta.select(F.col("theta").alias("x"), F.col("_step").alias("dx"))
                     .unionByName(new_b.select(F.col("b").alias("x"), F.col("_step").alias("dx"))))
            stats = moves.agg(F.sum("x").alias("s"), F.count("*").alias("n"),
                              F.max(F.abs("dx")).alias("m"), F.min("dx").alias("lo"), F.max("dx").alias("hi")).first()
            # the likelihood ignores a common shift, so move everything to the penalty's minimum
            shift = -stats.s / stats.n if stats.n else 0.0
            theta = new_theta.select("student_id", (F.col("theta") + F.lit(shift)).alias("theta"))
            b = new_b.select("question_id", (F.col("b") + F.lit(shift)).alias("b"))
            largest = max(abs((stats.lo or 0.0) + shift), abs((stats.hi or 0.0) + shift)) if stats.n else 0.0
            if largest < tol:
                return theta, b
            omega = _relaxation(previous, largest, omega, i)
            previous = largest
        raise RuntimeError(f"Rasch fit did not converge in {max_iter} iterations")
    finally:
        by_student.unpersist()
        by_question.unpersist()
