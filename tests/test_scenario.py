"""A hand-built scenario with every expected value worked out by hand.

The rows are made up for the test: two tests, four students, seven visits on
2025-03-03 UTC. Student 1 answers question 11 wrongly, crosses an hour
boundary on question 12, then returns and resubmits exactly 30 minutes after
logging in; student 2 answers ten minutes after the session expired and only
views question 12; student 3 never shows up; student 4 logs in twice and
answers the last question twenty minutes after expiry, over the budget.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from examflow.plans import activity, reports
from examflow.plans.base import final_answers, visits
from examflow.sources.tables import SPECS


def at(hh, mm, ss=0):
    return dt.datetime(2025, 3, 3, hh, mm, ss)


VISITS = [  # session_id, student, question, choice, start, end
    (1, 1, 11, 112, at(10, 50), at(10, 55)),
    (2, 1, 12, 122, at(10, 55), at(11, 5)),
    (3, 1, 11, 111, at(11, 10), at(11, 20)),
    (4, 2, 11, 112, at(12, 0), at(12, 40)),
    (5, 2, 12, None, at(12, 45), at(14, 5)),
    (6, 4, 11, 111, at(13, 50), at(14, 10)),
    (7, 4, 12, 121, at(15, 20), at(16, 10)),
]


@pytest.fixture(scope="module")
def world(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SPECS[name].schema)
    t = {
        "test": df("test", [(1, 2, 1.0, 1), (2, 1, 2.0, 0)]),
        "question": df("question", [(11, 1, "Q11", 1), (12, 1, "Q12", 2), (21, 2, "Q21", 1)]),
        "choice": df("choice", [(111, 11, "a", 1), (112, 11, "b", 0), (121, 12, "a", 0), (122, 12, "b", 1),
                                (211, 21, "a", 1), (212, 21, "b", 0)]),
        "test_assignment": df("test_assignment", [
            (10, 1, 1, at(9, 0), at(11, 20)), (20, 1, 2, at(9, 0), None), (30, 1, 3, at(9, 0), None),
            (40, 1, 4, at(9, 0), at(16, 10)), (50, 2, 1, at(9, 0), None)]),
        "user_session_log": df("user_session_log", [(1, 1, 1, at(10, 50)), (2, 1, 2, at(12, 0)),
                                                    (3, 1, 4, at(13, 50)), (4, 1, 4, at(15, 20))]),
        "session_log": df("session_log", [(s, 1, st, q, a, b, at(17, 0)) for s, st, q, _, a, b in VISITS]),
        "answer": df("answer", [(f"{st}-1-{q}", q, st, c, 1, b) for s, st, q, c, a, b in VISITS if c]),
    }
    t["v"] = visits(t["session_log"])
    return t


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_attempt_hours(world):
    assert rows(activity.attempt_times(world["v"]), "student_id", "total_time_taken_in_hrs") == [(1, 1), (2, 2), (4, 2)]


def test_started_completed_incomplete(world):
    assert rows(reports.tests_started(world["v"]), "tests_started", "attempts_started") == [(1, 3)]
    assert rows(reports.tests_completed(world["test_assignment"]), "tests_completed", "attempts_completed") == [(1, 2)]
    r = reports.incomplete_reasons(world["test_assignment"], world["test"], world["question"], world["answer"],
                                   world["v"])
    assert rows(r, "number_of_overtime_test", "number_of_unattempted_test", "unanswered_questions_count") == [(1, 2, 3)]


def test_over_deadline(world):
    r = reports.over_deadline_submissions(world["test_assignment"], world["test"], world["v"])
    assert rows(r, "student_id", "question_id", "total_test_time_in_hrs", "test_id_of_invalid_test_app_error") == [
        (1, 11, 0, None), (1, 12, 1, None), (4, 11, 1, None), (4, 12, 2, 1)]


def test_timeline_of_student_4(world):
    r = reports.question_timeline(world["v"], final_answers(world["answer"])).where("student_id = 4")
    assert rows(r, "question_id", "time_taken_question_id_hrs", "time_taken_reach_next_question_id_hrs",
                "cumulative_time_taken_in_test") == [(11, 1, None, 1), (12, 1, 1, 2)]
    assert reports.question_timeline(world["v"], final_answers(world["answer"])).count() == 5


def test_funnel(world):
    r = reports.test_funnel(world["test"], world["test_assignment"], world["v"])
    got = rows(r, "test_id", "total_student_enrolled", "total_submitted_test", "total_unsubmitted_test",
               "test_failed_number_of_overtime_test", "number_of_unattempted_test")
    assert got == [(1, 4, 1, 1, 1, 1), (2, 1, 0, 1, 0, 1)]
    avg = {r.test_id: r.avg_time_taken_per_student for r in r.collect()}
    assert avg[1] == pytest.approx(5 / 3) and avg[2] is None


def test_daily_and_hourly_activity(world):
    stats = activity.session_stats(world["v"])
    assert rows(reports.daily_session_stats(stats), "no_of_tests_per_day", "no_of_students_per_day",
                "total_sessions", "no_of_questions_per_day") == [(1, 3, 7, 2)]
    assert rows(reports.hourly_session_stats(stats), "session_start_hour", "total_sessions") == [
        (10, 3), (12, 2), (13, 1), (15, 1)]


def test_question_stats(world):
    r = reports.question_stats(world["question"], world["choice"], world["answer"], world["v"])
    assert rows(r, "question_id", "no_correct_ans", "no_incorrect_ans", "number_of_times_visited", "revisits") == [
        (11, 2, 1, 1, 1), (12, 1, 1, 3, 0), (21, 0, 0, 0, 0)]


def test_wide_table(world):
    r = reports.test_stats(world["test"], world["test_assignment"], world["question"], world["choice"],
                           world["answer"], world["v"])
    assert r.count() == 9
    assert r.where(F.col("total_time_spend_per_student_per_question_to_answer").isNotNull()).count() == 5


def test_exact_hours_mode(world):
    v = visits(world["session_log"], hours="exact")
    got = {r.student_id: r.total_time_taken_in_hrs for r in activity.attempt_times(v).collect()}
    assert got[1] == pytest.approx(25 / 60) and got[2] == pytest.approx(2.0) and got[4] == pytest.approx(70 / 60)
    t = reports.question_timeline(v, final_answers(world["answer"]), hours="exact").where("student_id = 4")
    assert rows(t, "question_id", "time_taken_question_id_hrs") == [(11, pytest.approx(20 / 60)),
                                                                      (12, pytest.approx(50 / 60))]


def test_top_questions_per_test(world):
    stats = reports.question_stats(world["question"], world["choice"], world["answer"], world["v"])
    top = reports.top_questions(stats, k=1, question=world["question"])
    assert rows(top.where("metric = 'correct'"), "test_id", "question_id") == [(1, 11), (2, 21)]
