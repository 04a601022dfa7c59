"""Question analysis and lost store calls on small cases worked out by hand."""

import datetime as dt

from examflow.plans.answers import item_analysis
from examflow.plans.audits import lost_store_calls

QUESTION = "question_id long, test_id long, question_text string, order_id int"
CHOICE = "choice_id long, question_id long, choice_text string, is_correct int"
ANSWER = "answer_id string, question_id long, student_id long, choice_id long, test_id long, answer_timestamp timestamp"
VISIT = "test_id long, student_id long, question_id long, session_end_time timestamp"
ASSIGNMENT = "test_id long, student_id long, submission_date timestamp"


def at(minute):
    return dt.datetime(2025, 3, 3, 9, minute)


def questions(spark):
    return spark.createDataFrame([(q, 1, "?", q) for q in (1, 2, 3)] + [(4, 1, "no key", 4)], QUESTION)


def answers(spark, picks):
    return spark.createDataFrame([(f"{s}-1-{q}", q, s, q * 10 + c, 1, at(q)) for s, q, c in picks], ANSWER)


def test_discrimination(spark):
    choice = spark.createDataFrame([(q * 10 + c, q, "", int(c == 1 and q != 4)) for q in (1, 2, 3, 4) for c in (1, 2)], CHOICE)
    # students 1 and 2 know questions 1 and 2, students 3 and 4 know neither; question 3 has the wrong key
    picks = [(s, q, 1 if (s < 3) == (q < 3) else 2) for s in (1, 2, 3, 4) for q in (1, 2, 3)] + [(1, 4, 1)]
    found = {r.question_id: r for r in item_analysis(questions(spark), choice, answers(spark, picks)).collect()}
    assert set(found) == {1, 2, 3}
    assert {q: (r.answers, r.correct_share) for q, r in found.items()} == {q: (4, 0.5) for q in (1, 2, 3)}
    assert found[3].discrimination == -1.0
    assert found[1].discrimination is None  # the other two questions always add up to one right answer

    none = item_analysis(questions(spark), choice, answers(spark, picks).limit(0)).collect()
    assert {(r.answers, r.correct_share, r.discrimination) for r in none} == {(0, None, None)}


def test_lost_visit_and_submission(spark):
    answer = answers(spark, [(1, q, 1) for q in (1, 2, 3, 4)] + [(2, 1, 1), (3, 1, 1)])
    log = spark.createDataFrame([(1, 1, q, at(q)) for q in (1, 2, 3, 4)] + [(1, 2, 1, at(5))], VISIT)
    assigned = spark.createDataFrame([(1, 1, None), (1, 2, None), (1, 3, at(9)), (1, 4, None)], ASSIGNMENT)
    found = {(r.lost, r.student_id, r.question_id, r.event_time.minute)
             for r in lost_store_calls(answer, log, assigned, questions(spark)).collect()}
    assert found == {("visit", 2, 1, 1), ("visit", 3, 1, 1), ("submission", 1, None, 4)}
