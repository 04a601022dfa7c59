"""Curated tables, quarantine and published reports under one root folder.

Parquet cannot be updated in place and a job must not overwrite the files it
reads, so every load of a curated table writes a complete new snapshot
(``<root>/curated/<table>/v=<n>``). Spark writes ``_SUCCESS`` only when the
job commits; readers take the highest committed snapshot. A load that fails
midway leaves no ``_SUCCESS`` and the previous snapshot stays current.
Rejected rows are appended under ``<root>/quarantine/<table>/run_date=yyyyMMdd``
with an ``error_reason``.

The same layout serves published reports (``<root>/reports/<name>/v=<n>``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.functions.time import utc_date
from examflow.sources import storage
from examflow.sources.tables import SPECS


def run_date(today: dt.date | None = None) -> str:
    """Run date folder value, ``yyyyMMdd``."""
    return (today or dt.datetime.now(dt.timezone.utc).date()).strftime("%Y%m%d")


class Lake:
    """Versioned curated tables, quarantine and report publications under ``root``."""

    def __init__(self, spark: SparkSession, root: str, today: dt.date | None = None, table_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_date = run_date(today)
        if table_format not in ("parquet", "delta"):
            raise ValueError(f"unknown table format {table_format!r}")
        self.table_format = table_format

    # -- snapshots -----------------------------------------------------------------------------------
    def _versions(self, area: str, name: str) -> list[int]:
        base = f"{self.root}/{area}/{name}"
        out = []
        for d in storage.list_dirs(self.spark, base):
            if d.startswith("v=") and storage.exists(self.spark, f"{base}/{d}/_SUCCESS"):
                out.append(int(d[2:]))
        return sorted(out)

    def _next_path(self, area: str, name: str) -> str:
        base = f"{self.root}/{area}/{name}"
        taken = [int(d[2:]) for d in storage.list_dirs(self.spark, base) if d.startswith("v=")]
        return f"{base}/v={max(taken, default=0) + 1:08d}"

    def current_path(self, area: str, name: str) -> str | None:
        versions = self._versions(area, name)
        return f"{self.root}/{area}/{name}/v={versions[-1]:08d}" if versions else None

    def write_snapshot(self, df: DataFrame, area: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
        path = self._next_path(area, name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read_snapshot(self, area: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.current_path(area, name)
        if path is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    # -- curated tables ------------------------------------------------------------------------------
    def curated(self, table: str) -> DataFrame:
        """Current curated table (empty with the declared schema before the first load)."""
        spec = SPECS[table]
        if self.table_format == "delta":
            path = f"{self.root}/curated/{table}"
            if not storage.exists(self.spark, f"{path}/_delta_log"):
                return self.spark.createDataFrame([], spec.schema)
            return self.spark.read.format("delta").load(path).select(*spec.columns)
        df = self.read_snapshot("curated", table)
        if df is None:
            return self.spark.createDataFrame([], spec.schema)
        return df.select(*spec.columns)

    def merge_into(self, table: str, batch: DataFrame) -> None:
        """Upsert a checked batch into the curated table by the table's key and order.

        Parquet: the merged table is written as a new committed snapshot. Delta:
        a MERGE rewrites only the files holding matched keys; with an ordering,
        a stored row is replaced only by a greater incoming row.
        """
        from examflow.operators.dedupe import pick_per_key
        from examflow.operators.upsert import upsert
        spec = SPECS[table]
        if self.table_format == "parquet":
            self.write_curated(upsert(self.curated(table), batch, spec.key, spec.order, spec.merge_order), table)
            return
        try:
            from delta.tables import DeltaTable
        except ImportError as exc:
            raise RuntimeError("table_format='delta' needs the delta-spark package") from exc
        path = f"{self.root}/curated/{table}"
        source = pick_per_key(batch.select(*spec.columns), spec.key, spec.order)
        if not DeltaTable.isDeltaTable(self.spark, path):
            source.write.format("delta").save(path)
            return
        rank = list(spec.order) + [c for c in spec.columns if c not in spec.key and c not in spec.order]
        merge = DeltaTable.forPath(self.spark, path).alias("t").merge(
            source.alias("s"), " AND ".join(f"t.{k} = s.{k}" for k in spec.key))
        if spec.merge_order:
            newer = (f"struct({', '.join('s.' + c for c in rank)}) > "
                     f"struct({', '.join('t.' + c for c in rank)})")
            merge = merge.whenMatchedUpdateAll(condition=newer)
        else:
            merge = merge.whenMatchedUpdateAll()
        merge.whenNotMatchedInsertAll().execute()

    def write_curated(self, df: DataFrame, table: str) -> str:
        spec = SPECS[table]
        if spec.partition_by == ("visit_date",):
            df = df.withColumn("visit_date", utc_date("session_start_time"))
        return self.write_snapshot(df, "curated", table, spec.partition_by)

    # -- quarantine ----------------------------------------------------------------------------------
    def quarantine_path(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    def write_quarantine(self, rejected: DataFrame, table: str) -> None:
        """Append rejected rows (original columns + error_reason) under the run date."""
        rejected.withColumn("run_date", F.lit(self.run_date)).write.mode("append").partitionBy("run_date").parquet(
            self.quarantine_path(table))

    def quarantine(self, table: str) -> DataFrame:
        """All quarantined rows of a table (empty when there are none)."""
        path = self.quarantine_path(table)
        if not storage.exists(self.spark, path):
            schema = T.StructType(SPECS[table].schema.fields + [T.StructField("error_reason", T.StringType()),
                                                                T.StructField("run_date", T.StringType())])
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)
