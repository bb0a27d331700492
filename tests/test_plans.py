"""Physical-plan checks: top-k limits, pruned scans, one parse per message, no Python."""

from __future__ import annotations

import re

import pytest

from isobar.plans import serving_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_limits_are_top_k(spark, sf001):
    for job in (serving_jobs.recent_city_windows, serving_jobs.recent_event_windows, serving_jobs.hottest_cities):
        assert "TakeOrderedAndProject" in _plan(job(spark, sf001)), job.__name__


def test_busiest_city_jobs_filter_stored_windows(spark, sf001):
    for job in (serving_jobs.filter_city_windows, serving_jobs.latest_per_city_for_city):
        assert "from_json(" not in _plan(job(spark, sf001)), job.__name__


def test_window_scan_reads_two_columns(spark, sf001):
    from isobar.operators.decode import timed_readings
    from isobar.operators.windows import avg_temp_per_window, closed_windows
    from isobar.sources.tables import read_messages

    readings = timed_readings(read_messages(spark, sf001))
    plan = _plan(closed_windows(avg_temp_per_window(readings), readings))
    assert "ReadSchema: struct<msg_time:timestamp,payload:binary>" in plan
    assert "ReadSchema: struct<msg_time:timestamp>" in plan


def test_fills_partition_their_windows(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(serving_jobs.forward_fill_city_means(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    # Every window is partitioned by its series key: the first spec entry is the key.
    assert specs and all(spec.split(",")[0].strip().startswith("__key_is_null") for spec in specs)
