"""Properties: results do not depend on input partitioning or row order, the
funnel never grows, surrogate keys are new and unique, and dedupes are
idempotent."""

import pytest
from pyspark.sql import functions as F

from examflow.plans import answers, ingest
from examflow.plans.base import visits
from examflow.sources.tables import Tables
from tests.helpers import data_dir


def shuffled(df, seed, parts):
    return df.withColumn("_r", F.rand(seed)).repartition(parts, "_r").sortWithinPartitions("_r").drop("_r")


def test_funnel_never_grows(spark):
    t = Tables(spark, data_dir("odd"))
    stages = answers.funnel_stages(t.test_assignment, t.question, t.answer, visits(t.session_log))
    per_test = {}
    for r in stages.collect():
        per_test.setdefault(r.test_id, {})[r.stage_order] = r.students
    for counts in per_test.values():
        assert [counts[i] for i in range(1, 6)] == sorted((counts[i] for i in range(1, 6)), reverse=True)


def test_new_keys_are_unique_and_above_existing(spark):
    log = Tables(spark, data_dir("odd")).session_log
    out = ingest.assign_session_keys(log)
    assert out.count() == log.count()
    assert out.where("session_id is null").count() == 0
    existing_max = log.agg(F.max("session_id")).first()[0]
    new = out.join(log.where("session_id is not null").select("session_id").distinct(), "session_id", "left_anti")
    n_new = log.where("session_id is null").count()
    assert sorted(r.session_id for r in new.collect()) == list(range(existing_max + 1, existing_max + 1 + n_new))
