"""One run from new page-visit messages and landing files to the published dashboard reports."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.dedupe import pick_per_key
from examflow.plans.activity import session_stats
from examflow.plans.base import final_answers, visits
from examflow.plans.ingest import INGEST_ANSWERS_SQL, INGEST_CHOICES_SQL, INGEST_QUESTIONS_SQL, load_landing, reload_quarantine
from examflow.plans.publish import daily_reports, hourly_reports, publish, published
from examflow.plans.reports import QUESTION_STATS_SQL
from examflow.session import new_work_dir
from examflow.sources import storage
from examflow.sources.lake import Lake
from examflow.sources.streams import read_visit_stream
from examflow.sources.tables import LOAD_ORDER, read_table
from examflow.streaming.ingest import BROKER_COLUMNS, VISIT_LOG_COLUMNS, VisitIngestPaths, ingest_new_messages, stored_visits
from examflow.streaming.live import incremental_answer_load
from examflow.streaming.visits import ANSWER_EVENTS_SQL, DEDUPE_VISIT_EVENTS_SQL

#: Streamed visits count as stored after all others, so a copy in the visit log of the application comes first.
STORED_LAST = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def whole_visit_log(session_log: DataFrame, streamed: DataFrame) -> DataFrame:
    """The stored visits and, of each streamed one, the copy that reached the broker first."""
    first = pick_per_key(streamed, ["session_id"], BROKER_COLUMNS, greatest=False, columns=VISIT_LOG_COLUMNS + BROKER_COLUMNS)
    return session_log.select(*VISIT_LOG_COLUMNS).unionByName(
        first.withColumn("processed_time", F.lit(STORED_LAST)).select(*VISIT_LOG_COLUMNS))


def refresh_dashboards(messages: DataFrame, landing: str, root: str) -> Lake:
    """Bring the visit log, the six curated tables and all nine reports under ``root`` up to date.

    ``messages`` is the page-visit stream, read from behind the last message processed to its end; ``landing`` holds the
    landing files. Answers come from both and are loaded once, parents first; answers rejected earlier are tried again.
    A run without new input leaves every table and report with the same rows.
    """
    spark, paths, lake = messages.sparkSession, VisitIngestPaths(root), Lake(messages.sparkSession, root)
    ingest_new_messages(messages, paths)
    load_landing(spark, landing, lake, tuple(table for table in LOAD_ORDER if table != "answer"))
    reload_quarantine(lake, "answer")
    incremental_answer_load(spark, landing, lake, file_glob="answer.parquet", name="landed_answers")
    if storage.exists(spark, paths.answers):  # the stream makes this folder with its first message
        incremental_answer_load(spark, paths.answers, lake, name="streamed_answers")
    curated = SimpleNamespace(**{table: lake.curated(table) for table in LOAD_ORDER})
    log = whole_visit_log(read_table(spark, landing, "session_log"), stored_visits(spark, paths))
    v = visits(log).persist(StorageLevel.MEMORY_AND_DISK)
    a = final_answers(curated.answer).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish(spark, lake, daily_reports(curated, v, a) | hourly_reports(session_stats(v)))
    finally:
        v.unpersist()
        a.unpersist()
    return lake


def refresh_dashboards_job(spark, root: str) -> DataFrame:
    messages = read_visit_stream(spark, folder=root, file_glob="visit_messages.parquet")
    return published(refresh_dashboards(messages, root, new_work_dir(spark, "dashboards")), "question_stats")


# The published question statistics: the report over the curated tables and the whole visit log.
REFRESHED_QUESTION_STATS_SQL = f"""
WITH landed AS (SELECT * FROM answer UNION ALL BY NAME ({ANSWER_EVENTS_SQL})),
checked AS (WITH answer AS (SELECT * FROM landed) {INGEST_ANSWERS_SQL}),
known_question AS ({INGEST_QUESTIONS_SQL}),
known_choice AS ({INGEST_CHOICES_SQL}),
log AS (SELECT {", ".join(VISIT_LOG_COLUMNS)} FROM session_log UNION ALL BY NAME
        SELECT * EXCLUDE (choice_id), TIMESTAMPTZ '9999-01-01 00:00:00+00' AS processed_time FROM ({DEDUPE_VISIT_EVENTS_SQL}) d)
SELECT * FROM (
  WITH answer AS (SELECT * FROM checked), question AS (SELECT * FROM known_question),
       choice AS (SELECT * FROM known_choice), session_log AS (SELECT * FROM log)
  SELECT * FROM ({QUESTION_STATS_SQL}) q) r
"""
