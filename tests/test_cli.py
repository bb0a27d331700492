"""The command line runs a named job and writes or prints its result."""

from __future__ import annotations

from isobar import __main__ as cli
from isobar.plans import JOBS
from tests.helpers import assert_same_rows, spark_rows


def test_cli_writes_a_job_result(spark, sf001, scratch):
    out = f"{scratch}/hottest"
    cli.main(["hottest_cities", sf001, "--out", out])
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(JOBS["hottest_cities"](spark, sf001)))


def test_cli_prints(spark, sf001, capsys):
    cli.main(["list_cities", sf001, "--show", "3"])
    assert "city" in capsys.readouterr().out
