"""Command line for schedulers and spark-submit.

    spark-submit examflow/cli.py load --landing /data/landing --lake /data/lake
    spark-submit examflow/cli.py publish-daily --root /data/landing --lake /data/lake
    spark-submit examflow/cli.py publish-hourly --root /data/landing --lake /data/lake
    spark-submit examflow/cli.py refresh --kafka-servers host:9092 --landing /data/landing --lake /data/lake
    spark-submit examflow/cli.py report test_funnel --root /data/landing --out /data/reports/test_funnel
    spark-submit examflow/cli.py ingest-stream --kafka-servers host:9092 --out /data/stream

``report`` runs any ``*_job`` of the plans and streaming modules by name.
"""

from __future__ import annotations

import argparse
import importlib

from examflow.session import build_session
from examflow.sources.lake import Lake

JOB_MODULES = ("examflow.plans.activity", "examflow.plans.reports", "examflow.plans.sessions",
               "examflow.plans.audits", "examflow.plans.answers", "examflow.plans.approx", "examflow.plans.models",
               "examflow.plans.ingest", "examflow.plans.publish", "examflow.plans.refresh", "examflow.streaming.visits",
               "examflow.streaming.ingest", "examflow.streaming.live")


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(importlib.import_module(module), f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="examflow")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load the landing tables into the curated lake")
    load.add_argument("--landing", required=True)
    load.add_argument("--lake", required=True)
    load.add_argument("--table-format", default="parquet", choices=["parquet", "delta"])
    for name in ("publish-daily", "publish-hourly"):
        p = sub.add_parser(name, help="publish the report tables")
        p.add_argument("--root", required=True)
        p.add_argument("--lake", required=True)
    ref = sub.add_parser("refresh", help="carry new messages and landing files into the published reports")
    ref.add_argument("--kafka-servers", required=True)
    ref.add_argument("--topic", default="page_visits")
    ref.add_argument("--landing", required=True)
    ref.add_argument("--lake", required=True)
    rep = sub.add_parser("report", help="run one report and write it")
    rep.add_argument("name")
    rep.add_argument("--root", required=True)
    rep.add_argument("--out", required=True)
    st = sub.add_parser("ingest-stream", help="run the visit stream ingest until stopped")
    st.add_argument("--kafka-servers", required=True)
    st.add_argument("--topic", default="page_visits")
    st.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "load":
        from examflow.plans.ingest import load_landing, load_summary
        lake = Lake(spark, args.lake, table_format=args.table_format)
        load_summary(spark, load_landing(spark, args.landing, lake)).show(truncate=False)
    elif args.command in ("publish-daily", "publish-hourly"):
        from examflow.plans import publish
        run = publish.publish_daily if args.command == "publish-daily" else publish.publish_hourly
        run(spark, args.root, Lake(spark, args.lake)).show(truncate=False)
    elif args.command == "refresh":
        from examflow.plans.refresh import refresh_dashboards
        from examflow.sources.streams import read_visit_stream
        refresh_dashboards(read_visit_stream(spark, kafka={"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic}),
                           args.landing, args.lake)
    elif args.command == "report":
        find_job(args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)
    else:
        from examflow.sources.streams import read_visit_stream
        from examflow.streaming.ingest import VisitIngestPaths, start_visit_ingest
        raw = read_visit_stream(spark, kafka={"kafka.bootstrap.servers": args.kafka_servers,
                                              "subscribe": args.topic})
        start_visit_ingest(raw, VisitIngestPaths(args.out)).awaitTermination()


if __name__ == "__main__":
    main()
