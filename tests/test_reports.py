"""Report and building-block queries against independent DuckDB SQL, on the
small scale and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from examflow.plans import activity, base, reports
from tests.helpers import assert_same, data_dir, duck

CASES = {
    "attempt_times": (activity.attempt_times_job, base.ATTEMPT_TIMES_SQL),
    "question_spans": (activity.question_spans_job, base.QUESTION_SPANS_SQL),
    "session_stats": (activity.session_stats_job, activity.SESSION_STATS_SQL),
    "answer_key": (activity.answer_key_job, base.ANSWER_KEY_SQL),
    "time_to_answer": (activity.time_to_answer_job, activity.TIME_TO_ANSWER_SQL),
    "distinct_visits": (activity.distinct_visits_job, activity.DISTINCT_VISITS_SQL),
    "question_navigation": (activity.question_navigation_job, base.QUESTION_NAVIGATION_SQL),
    "question_visits": (activity.question_visits_job, activity.QUESTION_VISITS_SQL),
    "tests_started": (reports.tests_started_job, reports.TESTS_STARTED_SQL),
    "tests_completed": (reports.tests_completed_job, reports.TESTS_COMPLETED_SQL),
    "unanswered_questions": (reports.unanswered_questions_job, reports.UNANSWERED_QUESTIONS_SQL),
    "incomplete_reasons": (reports.incomplete_reasons_job, reports.INCOMPLETE_REASONS_SQL),
    "over_deadline_submissions": (reports.over_deadline_submissions_job, reports.OVER_DEADLINE_SUBMISSIONS_SQL),
    "question_timeline": (reports.question_timeline_job, reports.QUESTION_TIMELINE_SQL),
    "test_funnel": (reports.test_funnel_job, reports.TEST_FUNNEL_SQL),
    "daily_session_stats": (reports.daily_session_stats_job, reports.DAILY_SESSION_STATS_SQL),
    "hourly_session_stats": (reports.hourly_session_stats_job, reports.HOURLY_SESSION_STATS_SQL),
    "question_stats": (reports.question_stats_job, reports.QUESTION_STATS_SQL),
    "test_stats": (reports.test_stats_job, reports.TEST_STATS_SQL),
    "top_questions": (reports.top_questions_job, reports.TOP_QUESTIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)
