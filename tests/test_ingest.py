"""Batch loading: results against DuckDB SQL and the load laws."""

import datetime as dt
import importlib.util

import pytest
from pyspark.sql import functions as F

from examflow.plans import ingest
from examflow.session import new_work_dir
from examflow.sources.lake import Lake
from examflow.sources.tables import SPECS, read_table
from tests.helpers import assert_same, data_dir, duck, spark_rows

CASES = {
    "ingest_tests": (ingest.ingest_tests_job, ingest.INGEST_TESTS_SQL),
    "ingest_students": (ingest.ingest_students_job, ingest.INGEST_STUDENTS_SQL),
    "ingest_questions": (ingest.ingest_questions_job, ingest.INGEST_QUESTIONS_SQL),
    "ingest_choices": (ingest.ingest_choices_job, ingest.INGEST_CHOICES_SQL),
    "ingest_answers": (ingest.ingest_answers_job, ingest.INGEST_ANSWERS_SQL),
    "ingest_assignments": (ingest.ingest_assignments_job, ingest.INGEST_ASSIGNMENTS_SQL),
    "backfill_session_log": (ingest.backfill_session_log_job, ingest.BACKFILL_SESSION_LOG_SQL),
    "quarantine_summary": (ingest.quarantine_summary_job, ingest.QUARANTINE_SUMMARY_SQL),
    "load_landing_batch": (ingest.load_landing_batch_job, ingest.LOAD_LANDING_BATCH_SQL),
    "next_key_values": (ingest.next_key_values_job, ingest.NEXT_KEY_VALUES_SQL),
    "assign_session_keys": (ingest.assign_session_keys_job, ingest.ASSIGN_SESSION_KEYS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def _lake(spark, purpose):
    return Lake(spark, new_work_dir(spark, purpose), today=dt.date(2025, 3, 31))


def test_rerun_changes_nothing(spark):
    root = data_dir("odd")
    lake = _lake(spark, "rerun")
    ingest.load_landing(spark, root, lake)
    first = {t: spark_rows(lake.curated(t))[1] for t in ("test", "question", "answer", "test_assignment")}
    ingest.load_landing(spark, root, lake)
    for t, rows in first.items():
        assert spark_rows(lake.curated(t))[1] == rows, t


def test_failed_load_keeps_previous_table(spark):
    root = data_dir("sf0.001")
    lake = _lake(spark, "failed-load")
    ingest.load_table(lake, "test", read_table(spark, root, "test"))
    before = spark_rows(lake.curated("test"))[1]
    broken = read_table(spark, root, "test").withColumn(
        "deadline", F.when(F.col("test_id") % 2 == 0, F.raise_error(F.lit("storage failure"))).otherwise(
            F.col("deadline")))
    with pytest.raises(Exception):
        ingest.load_table(lake, "test", broken)
    assert spark_rows(lake.curated("test"))[1] == before


def test_every_row_loaded_or_quarantined(spark):
    root = data_dir("odd")
    lake = _lake(spark, "partition-law")
    ingest.load_landing(spark, root, lake, ("test", "question"))
    landing = read_table(spark, root, "question")
    tests = lake.curated("test").select("test_id")
    passing = landing.join(tests, "test_id", "left_semi")
    rejected = lake.quarantine("question")
    assert passing.count() + rejected.count() == landing.count()
    assert passing.join(lake.curated("question"), "question_id", "left_anti").count() == 0
    assert rejected.join(tests, "test_id", "left_semi").count() == 0


def test_late_answer_never_replaces_newer(spark):
    lake = _lake(spark, "late-answer")
    t0 = dt.datetime(2025, 3, 3, 10, 0)
    schema = SPECS["answer"].schema
    spark_parents = {
        "test": spark.createDataFrame([(1, 2, 1.0, 1)], SPECS["test"].schema),
        "student": spark.createDataFrame([(7, "A", "a@x")], SPECS["student"].schema),
        "question": spark.createDataFrame([(11, 1, "q", 1)], SPECS["question"].schema),
        "choice": spark.createDataFrame([(111, 11, "c1", 1), (112, 11, "c2", 0)], SPECS["choice"].schema),
    }
    for t in ("test", "student", "question", "choice"):
        ingest.load_table(lake, t, spark_parents[t])
    newer = spark.createDataFrame([("7-1-11", 11, 7, 112, 1, t0 + dt.timedelta(minutes=5))], schema)
    older = spark.createDataFrame([("7-1-11", 11, 7, 111, 1, t0)], schema)
    ingest.load_table(lake, "answer", newer)
    ingest.load_table(lake, "answer", older)
    rows = lake.curated("answer").collect()
    assert len(rows) == 1 and rows[0].choice_id == 112


def test_delta_format_needs_its_package(spark):
    if importlib.util.find_spec("delta") is not None:
        pytest.skip("delta-spark is installed")
    lake = Lake(spark, new_work_dir(spark, "delta"), table_format="delta")
    with pytest.raises(RuntimeError, match="delta-spark"):
        lake.merge_into("test", read_table(spark, data_dir("sf0.001"), "test"))


def test_second_load_quarantines_nothing_anew(spark):
    root = data_dir("odd")
    lake = Lake(spark, new_work_dir(spark, "requarantine"), today=dt.date(2025, 4, 1))
    tables = ("test", "question")
    first = ingest.load_landing(spark, root, lake, tables)
    stored = spark_rows(lake.quarantine("question"))[1]
    assert len(stored) == first[1].rejected_rows > 0
    lake = Lake(spark, lake.root, today=dt.date(2025, 4, 2))
    assert ingest.load_landing(spark, root, lake, tables) == first
    assert len(lake.quarantine("question").collect()) == len(stored)
