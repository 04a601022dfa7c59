"""From messages and landing files to the published reports: one run, several runs, and a run without new input."""

import pytest

from examflow.plans import publish, refresh
from examflow.session import new_work_dir
from examflow.sources.tables import LOAD_ORDER, Tables
from tests.helpers import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_run_publishes_question_stats(spark, folder):
    root = data_dir(folder)
    assert_same(refresh.refresh_dashboards_job(spark, root), duck(root), refresh.REFRESHED_QUESTION_STATS_SQL)


def test_tables_stored_as_folders_of_files(spark):
    root, folders = data_dir("sf0.001"), new_work_dir(spark, "refresh-folders")
    for table in (*LOAD_ORDER, "session_log", "visit_messages"):
        Tables(spark, root)[table].repartition(2).write.parquet(f"{folders}/{table}.parquet")
    assert_same(refresh.refresh_dashboards_job(spark, folders), duck(root), refresh.REFRESHED_QUESTION_STATS_SQL)
