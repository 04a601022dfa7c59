"""The command line finds jobs by name and writes a report."""

import pytest

from examflow import cli
from examflow.session import new_work_dir
from tests.helpers import data_dir


def test_report_command_writes_parquet(spark):
    out = new_work_dir(spark, "cli") + "/tests_started"
    cli.main(["report", "tests_started", "--root", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1
