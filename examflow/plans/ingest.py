"""Batch loading of landing files into curated tables.

Parents load before children; each child row must find every parent in the
curated tables built earlier in the same run. Rejected rows go to quarantine
with one row per broken constraint; the rest are upserted on the table's key
into a new curated snapshot. Also: the quarantine reload for late parents,
key maxima and surrogate keys for rows stored without one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.integrity import Check, check_foreign_keys, rejected_rows, valid_rows
from examflow.operators.keys import assign_keys
from examflow.session import new_work_dir
from examflow.sources import storage
from examflow.sources.lake import Lake
from examflow.sources.tables import LOAD_ORDER, SPECS, read_table, table_path


@dataclass
class LoadResult:
    table: str
    loaded_rows: int
    rejected_rows: int


def parent_checks(lake: Lake, table: str) -> list[Check]:
    """The foreign keys of ``table`` against the lake's current curated parents."""
    return [Check(lake.curated(fk.parent).select(*fk.columns), fk.columns, fk.reason)
            for fk in SPECS[table].foreign_keys]


def not_yet_quarantined(lake: Lake, table: str, rejected: DataFrame) -> DataFrame:
    """The rejected rows that no earlier load has stored, so that a second or retried load adds nothing."""
    stored = lake.quarantine(table).select(*rejected.columns).distinct()
    return rejected.join(stored, [rejected[c].eqNullSafe(stored[c]) for c in rejected.columns], "left_anti")


def load_table(lake: Lake, table: str, landing: DataFrame) -> LoadResult:
    """Check, quarantine and upsert one landing batch; returns loaded and rejected counts.

    The checked batch is persisted because both the quarantine and the merge
    read it; the new snapshot becomes current only when its write commits.
    """
    spec = SPECS[table]
    batch = landing.select(*spec.columns)
    checked = check_foreign_keys(batch, parent_checks(lake, table), null_key=spec.key)
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = rejected_rows(checked)
        n_rejected = rejected.count()
        if n_rejected:
            lake.write_quarantine(not_yet_quarantined(lake, table, rejected), table)
        lake.merge_into(table, valid_rows(checked))
    finally:
        checked.unpersist()
    return LoadResult(table, lake.curated(table).count(), n_rejected)


def load_landing(spark: SparkSession, landing_root: str, lake: Lake,
                 tables: tuple[str, ...] = LOAD_ORDER) -> list[LoadResult]:
    """Load the landing tables in parent-first order."""
    return [load_table(lake, t, read_table(spark, landing_root, t)) for t in tables]


def load_summary(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([(r.table, r.loaded_rows, r.rejected_rows) for r in results],
                                 "table_name string, loaded_rows bigint, rejected_rows bigint")


def quarantine_counts(lake: Lake, tables: tuple[str, ...]) -> DataFrame:
    """Quarantine rows per (table_name, error_reason)."""
    parts = [lake.quarantine(t).groupBy("error_reason").agg(F.count("*").cast("bigint").alias("rejected_rows"))
             .select(F.lit(t).alias("table_name"), "error_reason", "rejected_rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def open_quarantine(lake: Lake, table: str) -> DataFrame:
    """Quarantined rows of ``table`` (original columns, each once) not yet reloaded."""
    cols = SPECS[table].columns
    rows = lake.quarantine(table).select(*cols).distinct()
    resolved = lake.read_snapshot("resolved", table, SPECS[table].schema)
    cond = [rows[c].eqNullSafe(resolved[c]) for c in cols]
    return rows.join(resolved, cond, "left_anti")


def resolve(lake: Lake, table: str, rows: DataFrame) -> None:
    """Take ``rows`` out of the open quarantine of ``table``; the quarantine files stay as they are."""
    spec = SPECS[table]
    before = lake.read_snapshot("resolved", table, spec.schema)
    lake.write_snapshot(before.unionByName(rows.select(*spec.columns)), "resolved", table)


def reload_quarantine(lake: Lake, table: str) -> int:
    """Retry the open quarantine of ``table`` against the current parents.

    Rows that now pass are upserted into the curated table by the table's rule
    and leave the open quarantine. Returns the number of rows reloaded.
    """
    spec = SPECS[table]
    retry = open_quarantine(lake, table)
    checked = check_foreign_keys(retry, parent_checks(lake, table), null_key=spec.key)
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        passing = valid_rows(checked)
        n = passing.count()
        if n:
            lake.merge_into(table, passing)
            resolve(lake, table, passing)
    finally:
        checked.unpersist()
    return n


def max_key(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One row (table_name, max_key): the greatest non-NULL first-column value, 0 if none or missing."""
    key = SPECS[table].columns[0]
    if not storage.exists(spark, table_path(root, table)):
        return spark.createDataFrame([(table, 0)], "table_name string, max_key bigint")
    return read_table(spark, root, table).agg(
        F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("max_key")).select(
        F.lit(table).alias("table_name"), "max_key")


KEYED_TABLES = ("test", "student", "question", "choice", "test_assignment", "session_log", "user_session_log")


def next_key_values(spark: SparkSession, root: str) -> DataFrame:
    """Highest existing key of each keyed table (seven rows)."""
    parts = [max_key(spark, root, t) for t in KEYED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SESSION_KEY_ORDER = ["session_start_time", "student_id", "test_id", "question_id", "session_end_time",
                     "processed_time"]


def assign_session_keys(session_log: DataFrame) -> DataFrame:
    """Give stored visits without a session_id consecutive ids above the highest existing one."""
    return assign_keys(session_log, "session_id", SESSION_KEY_ORDER)


# ---- jobs: (spark, root) -> DataFrame -------------------------------------------------------------

def _fresh_lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(spark, new_work_dir(spark, purpose), today=dt.datetime.now(dt.timezone.utc).date())


def _ingest(spark: SparkSession, root: str, tables: tuple[str, ...], purpose: str) -> Lake:
    lake = _fresh_lake(spark, purpose)
    load_landing(spark, root, lake, tables)
    return lake


def ingest_tests_job(spark, root: str) -> DataFrame:
    return _ingest(spark, root, ("test",), "ingest-tests").curated("test")


def ingest_students_job(spark, root: str) -> DataFrame:
    return _ingest(spark, root, ("student",), "ingest-students").curated("student")


def ingest_questions_job(spark, root: str) -> DataFrame:
    return _ingest(spark, root, ("test", "question"), "ingest-questions").curated("question")


def ingest_choices_job(spark, root: str) -> DataFrame:
    return _ingest(spark, root, ("test", "question", "choice"), "ingest-choices").curated("choice")


def ingest_answers_job(spark, root: str) -> DataFrame:
    return _ingest(spark, root, ("test", "student", "question", "choice", "answer"), "ingest-answers").curated("answer")


def ingest_assignments_job(spark, root: str) -> DataFrame:
    return _ingest(spark, root, ("test", "student", "test_assignment"),
                   "ingest-assignments").curated("test_assignment")


def backfill_session_log_job(spark, root: str) -> DataFrame:
    return _ingest(spark, root, ("test", "student", "session_log"), "backfill-visits").curated("session_log")


def load_landing_batch_job(spark, root: str) -> DataFrame:
    lake = _fresh_lake(spark, "landing-load")
    return load_summary(spark, load_landing(spark, root, lake))


def quarantine_summary_job(spark, root: str) -> DataFrame:
    lake = _ingest(spark, root, LOAD_ORDER, "quarantine-summary")
    return quarantine_counts(lake, ("question", "choice", "answer", "test_assignment"))


def next_key_values_job(spark, root: str) -> DataFrame:
    return next_key_values(spark, root)


def assign_session_keys_job(spark, root: str) -> DataFrame:
    return assign_session_keys(read_table(spark, root, "session_log"))


# ---- expected results as DuckDB SQL, used by the tests ---------------------------------------------

def _greatest_per_key(source: str, key: str, order: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
                 FROM ({source}) s) x WHERE rn = 1"""


INGEST_TESTS_SQL = _greatest_per_key(
    "SELECT test_id, total_questions, deadline, status FROM test", "test_id",
    "total_questions DESC NULLS LAST, deadline DESC NULLS LAST, status DESC NULLS LAST")

INGEST_STUDENTS_SQL = _greatest_per_key(
    "SELECT student_id, name, email FROM student", "student_id", "name DESC NULLS LAST, email DESC NULLS LAST")

INGEST_QUESTIONS_SQL = _greatest_per_key(
    "SELECT question_id, test_id, question_text, order_id FROM question "
    "WHERE test_id IN (SELECT test_id FROM test)", "question_id",
    "test_id DESC NULLS LAST, question_text DESC NULLS LAST, order_id DESC NULLS LAST")

_CURATED_QUESTION_IDS = "SELECT question_id FROM question WHERE test_id IN (SELECT test_id FROM test)"
_CURATED_CHOICE_IDS = f"SELECT choice_id FROM choice WHERE question_id IN ({_CURATED_QUESTION_IDS})"

INGEST_CHOICES_SQL = _greatest_per_key(
    f"SELECT choice_id, question_id, choice_text, is_correct FROM choice WHERE question_id IN ({_CURATED_QUESTION_IDS})",
    "choice_id", "question_id DESC NULLS LAST, choice_text DESC NULLS LAST, is_correct DESC NULLS LAST")

_ANSWER_CHECKS = {
    "Foreign key constraint violation with test in ['test_id']":
        "test_id IS NULL OR test_id NOT IN (SELECT test_id FROM test)",
    "Foreign key constraint violation with question in ['question_id']":
        f"question_id IS NULL OR question_id NOT IN ({_CURATED_QUESTION_IDS})",
    "Foreign key constraint violation with choice in ['choice_id']":
        f"choice_id IS NULL OR choice_id NOT IN ({_CURATED_CHOICE_IDS})",
    "Foreign key constraint violation with student in ['student_id']":
        "student_id IS NULL OR student_id NOT IN (SELECT student_id FROM student)",
}
_ASSIGNMENT_CHECKS = {
    "Foreign key constraint violation with test in ['test_id']":
        "test_id IS NULL OR test_id NOT IN (SELECT test_id FROM test)",
    "Foreign key constraint violation with student in ['student_id']":
        "student_id IS NULL OR student_id NOT IN (SELECT student_id FROM student)",
}
_QUESTION_CHECKS = {"Foreign key constraint violation with test in ['test_id']":
                    "test_id IS NULL OR test_id NOT IN (SELECT test_id FROM test)"}
_CHOICE_CHECKS = {"Foreign key constraint violation with question in ['question_id']":
                  f"question_id IS NULL OR question_id NOT IN ({_CURATED_QUESTION_IDS})"}


def _passing(checks: dict[str, str]) -> str:
    return " AND ".join(f"NOT coalesce({c}, false)" for c in checks.values())


INGEST_ANSWERS_SQL = _greatest_per_key(
    f"SELECT answer_id, question_id, student_id, choice_id, test_id, answer_timestamp FROM answer "
    f"WHERE {_passing(_ANSWER_CHECKS)}", "answer_id",
    "answer_timestamp DESC NULLS LAST, choice_id DESC NULLS LAST, question_id DESC NULLS LAST, "
    "student_id DESC NULLS LAST, test_id DESC NULLS LAST")

INGEST_ASSIGNMENTS_SQL = _greatest_per_key(
    f"SELECT assignment_id, test_id, student_id, assignment_date, submission_date FROM test_assignment "
    f"WHERE {_passing(_ASSIGNMENT_CHECKS)}", "assignment_id",
    "submission_date DESC NULLS LAST, test_id DESC NULLS LAST, student_id DESC NULLS LAST, "
    "assignment_date DESC NULLS LAST")

BACKFILL_SESSION_LOG_SQL = _greatest_per_key(
    f"SELECT * FROM session_log WHERE session_id IS NOT NULL AND {_passing(_ASSIGNMENT_CHECKS)}", "session_id",
    "processed_time DESC NULLS LAST, test_id DESC NULLS LAST, student_id DESC NULLS LAST, "
    "question_id DESC NULLS LAST, session_start_time DESC NULLS LAST, session_end_time DESC NULLS LAST")


def _quoted(text: str) -> str:
    return text.replace("'", "''")


def _quarantine_rows(table: str, checks: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{_quoted(reason)}' AS error_reason, count(*) AS rejected_rows FROM {table} "
        f"WHERE coalesce({cond}, false)" for reason, cond in checks.items())


QUARANTINE_SUMMARY_SQL = f"""
SELECT * FROM ({_quarantine_rows('question', _QUESTION_CHECKS)} UNION ALL {_quarantine_rows('choice', _CHOICE_CHECKS)}
  UNION ALL {_quarantine_rows('answer', _ANSWER_CHECKS)}
  UNION ALL {_quarantine_rows('test_assignment', _ASSIGNMENT_CHECKS)}) q WHERE rejected_rows > 0
"""

LOAD_LANDING_BATCH_SQL = f"""
WITH q AS ({QUARANTINE_SUMMARY_SQL}),
l AS (SELECT 'test' AS table_name, count(*) AS loaded_rows FROM ({INGEST_TESTS_SQL}) a
      UNION ALL SELECT 'student', count(*) FROM ({INGEST_STUDENTS_SQL}) a
      UNION ALL SELECT 'question', count(*) FROM ({INGEST_QUESTIONS_SQL}) a
      UNION ALL SELECT 'choice', count(*) FROM ({INGEST_CHOICES_SQL}) a
      UNION ALL SELECT 'answer', count(*) FROM ({INGEST_ANSWERS_SQL}) a
      UNION ALL SELECT 'test_assignment', count(*) FROM ({INGEST_ASSIGNMENTS_SQL}) a)
SELECT l.table_name, l.loaded_rows,
       CAST(coalesce((SELECT sum(rejected_rows) FROM q WHERE q.table_name = l.table_name), 0) AS BIGINT)
         AS rejected_rows
FROM l
"""

NEXT_KEY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(max({k}), 0) AS BIGINT) AS max_key FROM {t}"
    for t, k in (("test", "test_id"), ("student", "student_id"), ("question", "question_id"),
                 ("choice", "choice_id"), ("test_assignment", "assignment_id"), ("session_log", "session_id"),
                 ("user_session_log", "user_session_id")))

ASSIGN_SESSION_KEYS_SQL = """
SELECT * FROM session_log WHERE session_id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(session_id), 0) FROM session_log)
         + row_number() OVER (ORDER BY session_start_time NULLS FIRST, student_id NULLS FIRST, test_id NULLS FIRST,
                                       question_id NULLS FIRST, session_end_time NULLS FIRST,
                                       processed_time NULLS FIRST) AS session_id,
       test_id, student_id, question_id, session_start_time, session_end_time, processed_time
FROM session_log WHERE session_id IS NULL
"""
