"""Per-login session activity, page transitions, dwell outliers and equal wrong answers against DuckDB SQL."""

import datetime as dt

import pytest

from examflow.plans import activity, answers, audits


def test_copied_answers_at_the_edge_of_a_time_slot(spark):
    at = lambda minute, second=0: dt.datetime(2025, 3, 3, 9, minute, second)
    # made up for the test: student, question, choice, time; choice 1 is right
    given = [(1, 1, 2, at(4)), (1, 2, 2, at(10)), (1, 3, 2, at(20)), (1, 4, 2, at(30)), (1, 5, 1, at(31)),
             (2, 1, 2, at(9)), (2, 2, 2, at(5)), (2, 3, 2, at(20)), (2, 4, 3, at(30)), (2, 5, 1, at(31)),  # exactly five minutes apart
             (3, 1, 2, at(9, 1)), (3, 2, 2, at(10)), (3, 3, 2, at(20))]  # one second too late for student 1, in time for student 2
    answer = spark.createDataFrame([(f"{s}-1-{q}", q, s, c, 1, t) for s, q, c, t in given],
                                   "answer_id string, question_id long, student_id long, choice_id long, test_id long, answer_timestamp timestamp")
    question = spark.createDataFrame([(q, 1) for q in range(1, 6)], "question_id long, test_id long")
    choice = question.selectExpr("1L as choice_id", "question_id", "1 as is_correct")
    assert sorted(tuple(r) for r in answers.answer_copying_pairs(answer, question, choice).collect()) == [(1, 1, 2, 3, 4), (1, 2, 3, 3, 3)]


def test_median_of_a_question(spark):
    draws = [(q, q * 700_000 * (n % 7 + 1) + n % 3) for q in (1, 2, 5) for n in range(q * 9)] + [(9, 4)]
    got = {r.question_id: r._typical for r in audits.typical_durations(spark.createDataFrame(draws, "question_id long, _micros long")).collect()}
    for q in (1, 2, 5, 9):
        values = sorted(m for of, m in draws if of == q)
        assert got[q] == values[(len(values) + 1) // 2 - 1]
