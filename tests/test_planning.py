"""Time budgets, reliability of scores and completeness of reports: DuckDB SQL, and small cases worked out by hand."""

import datetime as dt

import pytest

from examflow.plans import planning
from tests.helpers import assert_same, data_dir, duck

CASES = {
    "time_budget_curve": (planning.time_budget_curve_job, planning.TIME_BUDGET_CURVE_SQL),
    "test_reliability": (planning.test_reliability_job, planning.TEST_RELIABILITY_SQL),
    "report_completeness": (planning.report_completeness_job, planning.REPORT_COMPLETENESS_SQL),
}
ASSIGNMENT = "test_id long, student_id long, submission_date timestamp"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def at(minute):
    return dt.datetime(2025, 3, 3, 9) + dt.timedelta(minutes=minute)


def test_open_attempts_count_up_to_their_own_time(spark):
    # student 1 finishes in exactly 30 minutes, 2 gives up after 40, 3 finishes in 50, 4 in 300
    v = spark.createDataFrame([(1, s, at(0), at(m)) for s, m in ((1, 30), (2, 40), (3, 50), (4, 300))],
                              "test_id long, student_id long, session_start_time timestamp, session_end_time timestamp")
    assigned = spark.createDataFrame([(1, s, None if s == 2 else at(400)) for s in (1, 2, 3, 4, 5)], ASSIGNMENT)
    found = {r.budget_minutes: (r.attempts, round(r.share_finished, 9)) for r in planning.time_budget_curve(assigned, v).collect()}
    assert found == {30: (4, 0.25)} | {m: (4, 0.625) for m in planning.BUDGETS[1:]}


def test_questions_that_agree_are_reliable(spark):
    question = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "question_id long, test_id long")
    choice = question.selectExpr("1L as choice_id", "question_id", "1 as is_correct")
    # students 1 and 2 know both questions, 3 neither; 4 did not submit
    given = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1), (3, 1, 2), (4, 1, 1)]
    answer = spark.createDataFrame([(f"{s}-1-{q}", q, s, c, 1, at(q)) for s, q, c in given],
                                   "answer_id string, question_id long, student_id long, choice_id long, test_id long, answer_timestamp timestamp")
    assigned = spark.createDataFrame([(1, s, None if s == 4 else at(9)) for s in (1, 2, 3, 4)], ASSIGNMENT)
    one, two = sorted(planning.test_reliability(assigned, question, choice, answer).collect())
    assert (one.items, one.students, round(one.mean_correct, 9), round(one.reliability, 9)) == (2, 3, round(4 / 3, 9), 1.0)
    assert tuple(two) == (2, 1, 0, None, None)


def test_visit_stored_exactly_at_the_limit_is_not_missing(spark):
    v = spark.createDataFrame([(at(60), at(180)), (at(60), at(181)), (at(59), at(61))], "session_end_time timestamp, processed_time timestamp")
    found = {r.hour_start: tuple(r)[1:5] for r in planning.report_completeness(v).collect()}
    assert found == {at(0): (1, 0, 0, 0), at(60): (2, 1, 0, 0)}
