"""Report publication: counts, reruns and failed runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from examflow.plans import publish, reports
from examflow.plans.base import visits
from examflow.session import new_work_dir
from examflow.sources.lake import Lake
from examflow.sources.tables import Tables
from tests.helpers import data_dir, spark_rows


def test_hourly_publication_counts_and_rerun(spark):
    root = data_dir("sf0.001")
    lake = Lake(spark, new_work_dir(spark, "pub"), today=dt.date(2025, 3, 31))
    first = dict(spark_rows(publish.publish_hourly(spark, root, lake))[1])
    v = visits(Tables(spark, root).session_log)
    assert first["daily_session_stats"] == reports.daily_session_stats(reports.session_stats(v)).count()
    assert first["hourly_session_stats"] == reports.hourly_session_stats(reports.session_stats(v)).count()
    snapshot = spark_rows(publish.published(lake, "hourly_session_stats"))[1]
    publish.publish_hourly(spark, root, lake)
    assert spark_rows(publish.published(lake, "hourly_session_stats"))[1] == snapshot


def test_failed_publication_keeps_previous(spark):
    root = data_dir("sf0.001")
    lake = Lake(spark, new_work_dir(spark, "pub-fail"), today=dt.date(2025, 3, 31))
    publish.publish_hourly(spark, root, lake)
    before = spark_rows(publish.published(lake, "daily_session_stats"))[1]
    broken = publish.hourly_reports(reports.session_stats(visits(Tables(spark, root).session_log)))
    broken["daily_session_stats"] = broken["daily_session_stats"].withColumn(
        "total_sessions", F.raise_error(F.lit("disk full")).cast("bigint"))
    with pytest.raises(Exception):
        publish.publish(spark, lake, broken)
    assert spark_rows(publish.published(lake, "daily_session_stats"))[1] == before


def test_daily_publication_has_seven_reports(spark):
    root = data_dir("sf0.001")
    out = dict(spark_rows(publish.publish_daily_reports_job(spark, root))[1])
    assert sorted(out) == sorted(publish.DAILY_REPORTS)
    assert out["tests_started"] == 1 and out["incomplete_reasons"] == 1


def same_as_full_report(activity, log):
    stats = reports.session_stats(visits(log))
    for report in (reports.daily_session_stats, reports.hourly_session_stats):
        assert spark_rows(report(activity.stats()))[1] == spark_rows(report(stats))[1]


def test_activity_over_three_batches(spark):
    log = Tables(spark, data_dir("odd")).session_log
    activity = publish.SessionActivity(spark, new_work_dir(spark, "activity"))
    for batch, cutoff in enumerate((dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 24), None)):
        activity.add(log if cutoff is None else log.where(F.col("processed_time") < F.lit(cutoff)), batch)
    same_as_full_report(activity, log)


SESSION_LOG = ("session_id long, test_id long, student_id long, question_id long, session_start_time timestamp, "
               "session_end_time timestamp, processed_time timestamp")


def test_activity_counts_every_visit_once(spark, monkeypatch):
    at = lambda day, hour=9: dt.datetime(2025, 3, day, hour)
    runs = [
        [(1, 1, 1, 1, at(3), at(3, 10), at(5))],
        [(2, 1, 2, 1, at(3), at(3, 10), at(5))],  # the same storage time as the run before
        [(3, 1, 3, 1, at(4), at(4, 10), at(4))],  # stored with an older time
        [(1, 1, 1, 1, at(9), at(9, 10), at(6))],  # a copy of the first visit with another date
        [(4, 1, 3, 1, at(2), at(2, 10), at(7))],  # moves the only row of its date to an earlier one
        [],
    ]
    activity = publish.SessionActivity(spark, new_work_dir(spark, "activity"))
    for number, rows in enumerate(runs):
        activity.add(spark.createDataFrame(rows, SESSION_LOG), number)
        activity.add(spark.createDataFrame(rows, SESSION_LOG), number)  # run again after a failure
    same_as_full_report(activity, spark.createDataFrame(sum(runs, []), SESSION_LOG))
    # a batch that fails between its two tables is run again
    more = spark.createDataFrame([(5, 1, 3, 1, at(1), at(1, 10), at(8))], SESSION_LOG)
    with monkeypatch.context() as broken:
        broken.setattr(publish, "write_batch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            activity.add(more, 9)
    activity.add(more, 9)
    same_as_full_report(activity, spark.createDataFrame(sum(runs, []), SESSION_LOG).union(more))


def test_activity_reads_new_files_once(spark):
    log = Tables(spark, data_dir("sf0.001")).session_log
    folder = new_work_dir(spark, "visit-log")
    activity = publish.SessionActivity(spark, new_work_dir(spark, "activity"))
    for part in (0, 1):
        log.where(F.col("student_id") % 2 == part).write.mode("append").parquet(folder)
        activity.add_new_files(folder)
    same_as_full_report(activity, log.where("student_id is not null"))
