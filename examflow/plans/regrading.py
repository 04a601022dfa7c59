"""Stored attempt scores, and their update after teachers correct answer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.plans.answers import attempt_scores
from examflow.plans.base import PAIR, answer_key
from examflow.sources.lake import Lake


def store_scores(answer: DataFrame, question: DataFrame, choice: DataFrame, lake: Lake) -> None:
    """Score every attempt and replace the stored scores."""
    lake.write_snapshot(attempt_scores(answer, question, choice), "scores", "attempt")


def regrade(answer: DataFrame, question: DataFrame, choice: DataFrame, corrected: DataFrame, lake: Lake) -> DataFrame:
    """Bring the stored scores from the keys in ``choice`` to those in ``corrected``; returns the attempts that changed.

    Only attempts with an answer to a question whose key differs are scored again; all other scores stay. Where no
    result changes, as in a second run with the same corrections, nothing is written.
    """
    before, after = answer_key(question, choice), answer_key(question, corrected)
    questions = before.exceptAll(after).unionByName(after.exceptAll(before)).select("question_id").distinct()
    touched = answer.join(questions, "question_id", "left_semi").select(*PAIR).distinct()
    stored = lake.read_snapshot("scores", "attempt")
    again = attempt_scores(answer.join(touched, PAIR, "left_semi"), question, corrected)
    old = stored.select(*PAIR, F.col("correct").alias("old_correct"), F.col("score_pct").alias("old_score_pct"))
    lake.write_snapshot(again.join(old, PAIR).where("correct != old_correct"), "scores", "regraded")
    regraded = lake.read_snapshot("scores", "regraded")
    if not regraded.isEmpty():
        lake.write_snapshot(stored.join(regraded, PAIR, "left_anti").unionByName(regraded.select(stored.columns)), "scores", "attempt")
    return regraded.select(*PAIR, "old_correct", F.col("correct").alias("new_correct"),
                           "old_score_pct", F.col("score_pct").alias("new_score_pct"))
