"""Streaming jobs: equal to their batch definitions, restart-safe, estimates in bound."""

import datetime as dt
import json

import pytest

from examflow.plans.ingest import load_landing, load_table
from examflow.session import new_work_dir
from examflow.sources.lake import Lake
from examflow.sources.tables import Tables
from tests.helpers import data_dir, spark_rows

MESSAGES = "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def visit(session, end, student=1, choice=None, minutes=5):
    """A made-up payload of a visit that ended at ``end``."""
    return json.dumps({"session_id": session, "student_id": student, "test_id": 1, "question_id": session, "choice_id": choice,
                       "session_start_time": (end - dt.timedelta(minutes=minutes)).isoformat(), "session_end_time": end.isoformat()})


def test_repeated_answer_batches_change_nothing(spark):
    root = data_dir("sf0.001")
    lake = Lake(spark, new_work_dir(spark, "replay"), today=dt.date(2025, 3, 31))
    load_landing(spark, root, lake, ("test", "student", "question", "choice"))
    batch, state = Tables(spark, root).answer, lambda: (spark_rows(lake.curated("answer"))[1], spark_rows(lake.quarantine("answer"))[1])
    load_table(lake, "answer", batch)
    once = state()
    load_table(lake, "answer", batch)
    load_table(lake, "answer", batch.limit(10))
    assert state() == once
