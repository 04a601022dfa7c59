"""Publishing of dashboard reports, and the session statistics that the
frequently refreshed reports are made from.

Publishing writes each report as a new committed snapshot; readers always
see the last complete publication, so a failed run never leaves a report
half replaced. The daily run persists the shared visit set, so that its
reports do not each recompute it. The hourly run reads the visits stored
since the last one and updates the statistics of the days they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.time import utc_date
from examflow.plans import reports
from examflow.plans.base import TRIPLE, final_answers, visits
from examflow.session import new_work_dir
from examflow.sources import storage
from examflow.sources.batches import read_batches, write_batch
from examflow.sources.lake import Lake
from examflow.sources.streams import read_landing_stream
from examflow.sources.tables import Tables

DAILY_REPORTS = ("tests_started", "tests_completed", "incomplete_reasons", "over_deadline_submissions",
                 "question_timeline", "test_funnel", "question_stats")
HOURLY_REPORTS = ("daily_session_stats", "hourly_session_stats")


def daily_reports(t: Tables, v: DataFrame, a: DataFrame) -> dict[str, DataFrame]:
    return {
        "tests_started": reports.tests_started(v),
        "tests_completed": reports.tests_completed(t.test_assignment),
        "incomplete_reasons": reports.incomplete_reasons(t.test_assignment, t.test, t.question, t.answer, v),
        "over_deadline_submissions": reports.over_deadline_submissions(t.test_assignment, t.test, v),
        "question_timeline": reports.question_timeline(v, a),
        "test_funnel": reports.test_funnel(t.test, t.test_assignment, v),
        "question_stats": reports.question_stats(t.question, t.choice, t.answer, v),
    }


def hourly_reports(stats: DataFrame) -> dict[str, DataFrame]:
    return {"daily_session_stats": reports.daily_session_stats(stats),
            "hourly_session_stats": reports.hourly_session_stats(stats)}


def publish(spark: SparkSession, lake: Lake, tables: dict[str, DataFrame]) -> DataFrame:
    """Write every report as a new committed snapshot; returns (report_name, rows) read back."""
    counts = []
    for name, df in tables.items():
        lake.write_snapshot(df, "reports", name)
        counts.append((name, lake.read_snapshot("reports", name).count()))
    return spark.createDataFrame(counts, "report_name string, rows bigint")


def published(lake: Lake, name: str) -> DataFrame | None:
    """The current publication of a report."""
    return lake.read_snapshot("reports", name)


def publish_daily(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    t = Tables(spark, root)
    v = visits(t.session_log).persist(StorageLevel.MEMORY_AND_DISK)
    a = final_answers(t.answer).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return publish(spark, lake, daily_reports(t, v, a))
    finally:
        v.unpersist()
        a.unpersist()


class SessionActivity:
    """The session statistics (per test, student and question) of a visit log, kept current under ``root``.

    The rows lie in one partition for each date of a first visit. A batch of stored visits replaces the partitions
    that its tests and visits belong to; the rest is not read in full. Every row remembers the batch that changed it
    last, so a batch that is run again after a failure adds nothing.
    """

    _SCHEMA = ("test_id long, student_id long, question_id long, total_session_id_each_test_per_student long, "
               "test_start_datetime timestamp, test_end_datetime timestamp, changed_by long, first_date date")
    _MEASURES = ["total_session_id_each_test_per_student", "test_start_datetime", "test_end_datetime"]
    #: Visit ids grow over time, so new visits and their copies meet few ranges of ids.
    _ID_RANGE = 10_000_000
    _MOST_RANGES = 1000

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def stats(self) -> DataFrame:
        """One row per test, student and question."""
        path = f"{self.root}/stats"
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], self._SCHEMA)
        return self.spark.read.schema(self._SCHEMA).parquet(path).where("test_id is not null")

    def _not_counted(self, v: DataFrame, batch_id: int) -> DataFrame:
        """The visits that no other batch has counted."""
        ranges = [row[0] for row in v.select("id_range").distinct().limit(self._MOST_RANGES + 1).collect()]
        counted = read_batches(self.spark, f"{self.root}/counted", "session_id long, id_range long").where(F.col("batch_id") != batch_id)
        if len(ranges) <= self._MOST_RANGES:
            counted = counted.where(F.col("id_range").isin(ranges))
        return v.join(counted.select("id_range", "session_id"), ["id_range", "session_id"], "left_anti")

    def add(self, session_log: DataFrame, batch_id: int) -> None:
        """Count the visits of newly stored rows. Of copies that reach different batches the first one counts."""
        v = visits(session_log).withColumn("id_range", F.floor(F.col("session_id") / self._ID_RANGE))
        new = self._not_counted(v, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stats = self.stats()
            fresh = new.groupBy(*TRIPLE).agg(F.count("*").alias(self._MEASURES[0]), F.min("session_start_time").alias(self._MEASURES[1]),
                                             F.max("session_end_time").alias(self._MEASURES[2]))
            # reads one column of the statistics; the result is a list of dates
            of_tests = stats.join(new.select("test_id").distinct(), "test_id", "left_semi").select("first_date")
            dates = [row[0] for row in of_tests.union(new.select(utc_date("session_start_time"))).distinct().collect()]
            if dates:
                self._replace(stats.where(F.col("first_date").isin(dates)), fresh, dates, batch_id)
            write_batch(new.select("session_id", "id_range"), f"{self.root}/counted", batch_id, ["id_range"])
        finally:
            new.unpersist()

    def _replace(self, stats: DataFrame, fresh: DataFrame, dates: list[dt.date], batch_id: int) -> None:
        """Merge ``fresh`` into the rows of ``dates`` and write these dates anew."""
        old = stats.select(*TRIPLE, F.struct("changed_by", *self._MEASURES).alias("old"), F.lit(None).alias("new"))
        new = fresh.select(*TRIPLE, F.lit(None).alias("old"), F.struct(*self._MEASURES).alias("new"))
        # after a failure a row may lie in two partitions; the one changed last is right
        both = old.unionByName(new).groupBy(*TRIPLE).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        done = F.col("new").isNull() | F.coalesce(F.col("old.changed_by") == batch_id, F.lit(False))
        count, first, last = self._MEASURES
        merged = both.select(
            *TRIPLE,
            F.when(done, F.col(f"old.{count}")).otherwise(F.coalesce(f"old.{count}", F.lit(0)) + F.col(f"new.{count}")).alias(count),
            F.when(done, F.col(f"old.{first}")).otherwise(F.least(f"old.{first}", f"new.{first}")).alias(first),
            F.when(done, F.col(f"old.{last}")).otherwise(F.greatest(f"old.{last}", f"new.{last}")).alias(last),
            F.when(done, F.col("old.changed_by")).otherwise(F.lit(batch_id)).cast("bigint").alias("changed_by"),
        ).withColumn("first_date", utc_date(first))
        # a date that lost all its rows is replaced too
        every_date = self.spark.createDataFrame([(None,) * 7 + (date,) for date in dates], self._SCHEMA)
        (merged.unionByName(every_date).hint("rebalance", "first_date").sortWithinPartitions("first_date", "test_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("first_date").parquet(f"{self.root}/stats"))

    def add_new_files(self, folder: str, file_glob: str | None = None) -> None:
        """Count the files stored in the visit log's ``folder`` since the last call; older files are not read."""
        files = read_landing_stream(self.spark, "session_log", folder, file_glob=file_glob)
        (files.writeStream.option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True)
         .foreachBatch(self.add).start()).awaitTermination()


def publish_hourly(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """Publish session activity by day and by hour; only visits stored since the last run are read from the log."""
    activity = SessionActivity(spark, f"{lake.root}/session_activity")
    activity.add_new_files(root, "session_log.parquet")
    return publish(spark, lake, hourly_reports(activity.stats()))


# ---- jobs: (spark, root) -> DataFrame -------------------------------------------------------------

def _lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(spark, new_work_dir(spark, purpose), today=dt.datetime.now(dt.timezone.utc).date())


def publish_daily_reports_job(spark, root: str) -> DataFrame:
    return publish_daily(spark, root, _lake(spark, "daily-reports"))


def publish_hourly_reports_job(spark, root: str) -> DataFrame:
    return publish_hourly(spark, root, _lake(spark, "hourly-reports"))


