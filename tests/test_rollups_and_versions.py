"""Versioned tables, rollups kept up to date, and cities beside their neighbours."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from isobar.operators.decode import timed_readings
from isobar.operators.neighbourhood import neighbours
from isobar.operators.rollups import ROLLUP_KEY, ROLLUP_SCHEMA, add_readings, rollup_figures
from isobar.plans import stream_jobs
from isobar.schemas import CITY_WINDOW_SCHEMA
from isobar.sources.tables import read_messages
from isobar.sources.topic import FileTopic
from isobar.sources.versions import VersionedTable
from tests.helpers import assert_same_rows, spark_rows

T0 = datetime(2026, 3, 31, 23, 30)


def test_a_state_is_published_and_read_without_sorting(spark, scratch):
    table = VersionedTable(f"{scratch}/table", CITY_WINDOW_SCHEMA, ("window_start", "city"))
    end = T0 + timedelta(minutes=1)
    for version, rows in enumerate([[(T0, end, "A", 1.0)], [(T0, end, "A", 1.0), (T0, end, None, None)]], 1):
        table.publish_state(spark.createDataFrame(rows, CITY_WINDOW_SCHEMA), version)
    assert_same_rows(spark_rows(table.read(spark)), rows)
    assert "Sort" not in table.read(spark)._jdf.queryExecution().executedPlan().toString()


def test_versions_are_whole_and_stay_readable(spark, scratch):
    schema = "key string, value int"
    table = VersionedTable(f"{scratch}/table", spark.createDataFrame([], schema).schema, ("key",))
    assert table.newest(spark) == 0 and table.read(spark).count() == 0
    states = [[("a", 1), (None, 2)], [("a", 1), (None, None), ("b", 3)], [("a", 4), (None, None), ("b", 3)]]
    for version, state in enumerate(states, 1):
        table.publish_state(spark.createDataFrame(state, schema), version)
        table.publish_state(spark.createDataFrame([("late", 9)], schema), version)  # a repeated step adds nothing
    for version, state in enumerate(states, 1):
        assert_same_rows(spark_rows(table.read(spark, version)), state)
    assert_same_rows(spark_rows(table.read(spark)), states[-1])
    assert spark.read.parquet(f"{scratch}/table/version=3").count() == 1
    # A version without its success mark is not there yet, and the next attempt replaces it.
    spark.createDataFrame([("half", 0)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/table/version=4")
    assert table.newest(spark) == 3 and table.read(spark).count() == 3
    table.publish(spark.createDataFrame([("c", 5)], schema), 4)
    assert_same_rows(spark_rows(table.read(spark)), [*states[-1], ("c", 5)])
    with pytest.raises(ValueError):
        table.read(spark, 7)
    with pytest.raises(ValueError):
        table.publish(spark.createDataFrame([], schema), 6)


def _plain_rollups(runs):
    groups, last = defaultdict(list), {}
    for run, readings in enumerate(runs, 1):
        for at, city, temp in readings:
            if temp is not None:
                hour = at.replace(minute=0, second=0, microsecond=0)
                for key in ((city, "hour", hour), (city, "day", hour.replace(hour=0)), (city, "month", hour.replace(hour=0, day=1))):
                    groups[key].append(temp)
                    last[key] = run
    return [(*k, len(t), sum(t) / len(t), min(t), max(t), last[k]) for k, t in groups.items()]


def test_only_periods_with_new_readings_are_written(spark, scratch):
    # Made-up readings: late ones, a city without a name, a run without temperatures and one without rows.
    runs = [
        [(T0, "a", 1.0), (T0, None, 5.0), (T0 - timedelta(days=40), "a", 2.0)],
        [(T0 + timedelta(hours=1), "a", 3.0), (T0, None, None)],
        [],
        [(T0 - timedelta(days=40), "a", -8.0), (T0, "b", 0.5)],
    ]
    table = VersionedTable(f"{scratch}/rollups", ROLLUP_SCHEMA, ROLLUP_KEY)
    for number, run in enumerate(runs):
        batch = spark.createDataFrame(run, "event_time timestamp, city string, temperature_c double")
        add_readings(table, batch, number)
        add_readings(table, batch, number)  # delivered again
        assert_same_rows(spark_rows(rollup_figures(table, spark)), _plain_rollups(runs[: number + 1]))
    written = spark.read.parquet(f"{scratch}/rollups/version=4")
    assert {r["city"] for r in written.collect()} == {"a", "b"} and written.count() == 6


def test_rollups_of_a_topic_equal_those_of_its_readings(spark, sf001, scratch):
    messages = read_messages(spark, sf001)
    table = VersionedTable(f"{scratch}/rollups", ROLLUP_SCHEMA, ROLLUP_KEY)
    runs = []
    for half in (0, 1):
        part = messages.where(f"topic_offset % 2 = {half}")
        part.write.parquet(f"{scratch}/topic/{half}")
        runs.append([tuple(r) for r in timed_readings(part).collect()])
        for _ in range(2):  # a run without new messages changes nothing
            stream_jobs.update_rollups(spark, FileTopic(f"{scratch}/topic/*"), table, f"{scratch}/checkpoint")
    assert table.newest(spark) == 2
    assert_same_rows(spark_rows(rollup_figures(table, spark)), _plain_rollups(runs))


def _apart(a, b):
    a, b = [tuple(map(math.radians, p)) for p in (a, b)]
    part = math.sin((a[0] - b[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


def test_neighbours_across_the_date_line_and_the_poles(spark):
    # Made-up positions: two on each side of the date line, two beyond the pole from each other, two in one place.
    points = [(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 89.0, 10.0), (4, 89.0, -170.0), (5, 45.0, 7.0), (6, 45.0, 7.0)]
    points += [(7, None, 7.0), (8, 45.0, float("nan")), (9, 95.0, 7.0), (10, 45.0, 181.0)]
    df = spark.createDataFrame(points, "city_id long, lat double, lon double")
    assert {tuple(r) for r in neighbours(df).collect()} == {(1, 2), (2, 1), (3, 4), (4, 3), (5, 6), (6, 5)}
    assert neighbours(df, 30_000).count() == 30  # all of them
