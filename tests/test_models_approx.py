"""Models and approximate figures against exact computations."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from examflow.functions.time import micros_between_seconds
from examflow.operators import rasch
from examflow.plans import approx, models
from examflow.plans.activity import attempt_times
from examflow.plans.base import TRIPLE, visits
from examflow.session import new_work_dir
from examflow.sources.tables import Tables
from tests.helpers import data_dir


def exact_rasch(rows):
    """Exact penalised minimiser by full Newton on the dense Hessian."""
    students = sorted({r[0] for r in rows})
    questions = sorted({r[1] for r in rows})
    si = {s: i for i, s in enumerate(students)}
    qi = {q: i for i, q in enumerate(questions)}
    ns, nq = len(students), len(questions)
    s_idx = np.array([si[r[0]] for r in rows])
    q_idx = np.array([qi[r[1]] for r in rows])
    y = np.array([r[2] for r in rows], dtype=float)
    x = np.zeros(ns + nq)
    for _ in range(100):
        z = x[s_idx] - x[ns + q_idx]
        p = 1 / (1 + np.exp(-z))
        g = x.copy()
        np.add.at(g, s_idx, -(y - p))
        np.add.at(g, ns + q_idx, (y - p))
        w = p * (1 - p)
        h = np.eye(ns + nq)
        np.add.at(h, (s_idx, s_idx), w)
        np.add.at(h, (ns + q_idx, ns + q_idx), w)
        np.add.at(h, (s_idx, ns + q_idx), -w)
        np.add.at(h, (ns + q_idx, s_idx), -w)
        step = np.linalg.solve(h, g)
        x -= step
        if np.abs(step).max() < 1e-12:
            break
    return {q: x[ns + qi[q]] for q in questions}


def test_difficulty_matches_exact_minimiser(spark):
    t = Tables(spark, data_dir("sf0.001"))
    rows = [tuple(r) for r in models.difficulty_responses(t.question, t.choice, t.answer).collect()]
    want = exact_rasch(rows)
    got = {r.question_id: r for r in models.question_difficulty_model(t.question, t.choice, t.answer).collect()}
    assert set(got) == set(want)
    for q, b in want.items():
        assert abs(got[q].difficulty - b) < 0.01
        ys = [r[2] for r in rows if r[1] == q]
        assert got[q].answers == len(ys) and math.isclose(got[q].correct_share, sum(ys) / len(ys))


def test_difficulty_model_broadcasts_no_parameters(spark, monkeypatch):
    t, plans = Tables(spark, data_dir("sf0.001")), []
    step = rasch._newton

    def seen(joined, *args):
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
        return step(joined, *args)
    monkeypatch.setattr(rasch, "_newton", seen)
    rasch.fit_rasch(models.difficulty_responses(t.question, t.choice, t.answer), new_work_dir(spark, "rasch-plans"))
    assert plans and not any("BroadcastHashJoin" in plan.split("InMemoryRelation")[0] for plan in plans)


def test_completion_model_beats_chance_on_attempts_it_has_not_seen(spark):
    t = Tables(spark, data_dir("sf0.01"))
    f = models.attempt_features(t.test_assignment, t.session_log, t.answer, t.user_session_log, t.test).persist()
    scored = models.score_attempts(f).where("past").select("label", (1 - F.col("risk_unsubmitted")).alias("chance"))
    assert BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="chance").evaluate(scored) > 0.6
    risk = models.completion_risk_model(t.test_assignment, t.session_log, t.answer, t.user_session_log, t.test)
    open_pairs = f.where("label = 0").count()
    assert risk.count() == open_pairs
    assert risk.where("risk_unsubmitted < 0 or risk_unsubmitted > 1").count() == 0


def test_risk_ignores_what_happens_after_the_first_half_hour(spark):
    t = Tables(spark, data_dir("sf0.001"))
    first = t.session_log.groupBy("test_id", "student_id").agg(F.min("session_start_time").alias("began"))
    late = lambda rows, time: rows.join(first, ["test_id", "student_id"]).where(F.col(time) > F.col("began") + F.expr("INTERVAL 31 MINUTES"))
    features = lambda log, answer: models.attempt_features(t.test_assignment, log, answer, t.user_session_log, t.test).drop("past")
    early_log = t.session_log.join(late(t.session_log, "session_end_time").select("session_id"), "session_id", "left_anti").select(t.session_log.columns)
    early_answers = t.answer.join(late(t.answer, "answer_timestamp").select("answer_id"), "answer_id", "left_anti").select(t.answer.columns)
    assert early_log.count() < t.session_log.count()
    known = features(early_log, early_answers).where("visited = 1")
    whole = features(t.session_log, t.answer)
    assert known.join(whole, known.columns, "left_anti").count() == 0


def _within(est, true):
    return est == true if true < 100 else abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates(spark, folder):
    v = visits(Tables(spark, data_dir(folder)).session_log)
    exact = {r.test_id: r for r in v.groupBy("test_id").agg(F.count("*").alias("n"),
                                                           F.countDistinct("student_id").alias("s")).collect()}
    for r in approx.approx_students_per_test(v).collect():
        assert r.visits == exact[r.test_id].n and _within(r.students_estimate, exact[r.test_id].s)
    hourly = approx.approx_hourly_active_students(v).collect()
    ex = {r.h: r for r in v.groupBy(F.date_trunc("hour", "session_start_time").alias("h")).agg(
        F.count("*").alias("n"), F.countDistinct("student_id").alias("s"),
        F.countDistinct("test_id").alias("t")).collect()}
    assert len(hourly) == len(ex)
    for r in hourly:
        e = ex[r.hour_start]
        assert r.visits == e.n and _within(r.students_estimate, e.s) and _within(r.tests_estimate, e.t)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(values) if abs(x - got) < 1e-6]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    v = visits(Tables(spark, data_dir(folder)).session_log)
    per = v.groupBy(*TRIPLE).agg(F.sum(micros_between_seconds("session_start_time", "session_end_time")).alias("x"))
    values = {}
    for r in per.collect():
        values.setdefault(r.question_id, []).append(r.x)
    for r in approx.approx_question_time_quantiles(v).collect():
        vals = values[r.question_id]
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, got)
    durations = {}
    for r in attempt_times(v).select("test_id", micros_between_seconds("test_start_time", "test_end_time")
                                     .alias("x")).collect():
        durations.setdefault(r.test_id, []).append(r.x)
    for r in approx.approx_attempt_duration_quantiles(v).collect():
        vals = durations[r.test_id]
        assert r.attempts == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, got)
