"""Rank lists against DuckDB SQL, with ties, and published again."""

import datetime as dt

import pytest

from examflow.plans import rankings
from examflow.session import new_work_dir
from examflow.sources.lake import Lake
from examflow.sources.tables import Tables
from tests.helpers import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb_sql(spark, folder):
    root = data_dir(folder)
    assert_same(rankings.publish_rank_lists_job(spark, root), duck(root), rankings.RANK_LISTS_SQL)


def test_equal_results_share_a_rank(spark):
    question = spark.createDataFrame([(1, 1), (2, 1)], "question_id long, test_id long")
    choice = question.selectExpr("1L as choice_id", "question_id", "1 as is_correct")
    done = dt.datetime(2025, 3, 3, 9)
    given = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1), (3, 1, 2), (5, 1, 1)]  # student, question, choice; 4 answers nothing
    answer = spark.createDataFrame([(f"{s}-1-{q}", q, s, c, 1, done) for s, q, c in given],
                                   "answer_id string, question_id long, student_id long, choice_id long, test_id long, answer_timestamp timestamp")
    assigned = spark.createDataFrame([(1, s, None if s == 5 else done) for s in (1, 2, 3, 4, 4, 5)],
                                     "test_id long, student_id long, submission_date timestamp")
    found = sorted(tuple(r)[1:] for r in rankings.rank_lists(assigned, question, choice, answer).collect())
    assert found == [(1, 2, 1, 100.0), (2, 1, 2, 75.0), (3, 1, 2, 75.0), (4, 0, 4, 25.0)]


def test_publishing_again_replaces_the_lists(spark):
    lake, tables = Lake(spark, new_work_dir(spark, "rank-lists-test")), Tables(spark, data_dir("sf0.001"))
    first = sorted(rankings.publish_rank_lists(tables, lake).collect())
    assert first and sorted(rankings.publish_rank_lists(tables, lake).collect()) == first
