"""Streaming jobs: late data, restarts on one checkpoint, and whole-table runs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from isobar.operators.decode import flatten_observations
from isobar.plans import stream_jobs
from isobar.plans.windows import stored_city_windows, stored_event_windows
from isobar.schemas import CITY_WINDOW_SCHEMA, ENVELOPE_SCHEMA, EVENT_WINDOW_SCHEMA, OBSERVATION_SCHEMA
from isobar.sources.store import TableStore
from isobar.sources.tables import read_messages
from isobar.sources.topic import FileTopic
from isobar.streaming.lake import AVAILABLE_NOW
from isobar.streaming.live import live_readings, start_city_means, start_event_counts
from tests.helpers import assert_same_rows, spark_rows

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Made-up readings for the test. Each step adds one file of
# (seconds after T0, city, temperature) readings, some arriving late.
STEPS = [
    [(1, "A", 10), (3, "B", 20), (10, "A", 14), (59, "A", None)],
    [(130, "A", 30)],
    [(5, "A", 18), (15, "B", 22)],
    [(180, "B", 40)],
    [(30, "A", 99), (70, "B", 24)],
    [(400, "A", 0)],
]

# What each step's run emits: (window start second, events) and (start second, city, mean).
EMITTED_EVENTS = [[], [(0, 2)], [], [(10, 2), (50, 1)], [], [(70, 1), (130, 1), (180, 1)]]
EMITTED_MEANS = [[], [], [], [(0, "A", 14.0), (0, "B", 21.0)], [],
                 [(60, "B", 24.0), (120, "A", 30.0), (180, "B", 40.0)]]


def _envelopes(spark, readings, first_offset):
    rows = []
    for i, (sec, city, temp) in enumerate(readings):
        doc = {"name": city, "main": {} if temp is None else {"temp": temp}}
        rows.append((0, first_offset + i, (T0 + timedelta(seconds=sec)).replace(tzinfo=None),
                     json.dumps(doc).encode()))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _seconds(ts):
    return int((ts.replace(tzinfo=timezone.utc) - T0).total_seconds())


def _emitted(spark, store, seen):
    if not store.exists(spark):
        return []
    rows = [tuple(r) for r in store.read(spark).collect()]
    new = [r for r in rows if r not in seen]
    seen.update(rows)
    return new


def test_late_data_across_restarts(spark, scratch):
    topic = FileTopic(f"{scratch}/topic/*")
    events = TableStore(f"{scratch}/events", EVENT_WINDOW_SCHEMA)
    means = TableStore(f"{scratch}/means", CITY_WINDOW_SCHEMA)
    seen_e, seen_m, offset = set(), set(), 0
    for step, readings in enumerate(STEPS):
        _envelopes(spark, readings, offset).coalesce(1).write.parquet(f"{scratch}/topic/step{step}")
        offset += len(readings)
        r = live_readings(spark, topic, "earliest")
        start_event_counts(r, events, f"{scratch}/chk/events", trigger=AVAILABLE_NOW).awaitTermination()
        r = live_readings(spark, topic, "earliest")
        start_city_means(r, means, f"{scratch}/chk/means", trigger=AVAILABLE_NOW).awaitTermination()
        new_e = sorted((_seconds(w), n) for w, _, n in _emitted(spark, events, seen_e))
        new_m = sorted((_seconds(w), c, v) for w, _, c, v in _emitted(spark, means, seen_m))
        assert new_e == EMITTED_EVENTS[step], step
        assert new_m == EMITTED_MEANS[step], step


def test_one_run_lags_the_late_filter(spark, scratch):
    for step, readings in enumerate(STEPS):
        _envelopes(spark, readings, 100 * step).coalesce(1).write.parquet(f"{scratch}/topic/step{step}")
    topic = FileTopic(f"{scratch}/topic/*", max_files_per_trigger=1)
    events = TableStore(f"{scratch}/events", EVENT_WINDOW_SCHEMA)
    means = TableStore(f"{scratch}/means", CITY_WINDOW_SCHEMA)
    start_event_counts(live_readings(spark, topic, "earliest"), events, f"{scratch}/ce", trigger=AVAILABLE_NOW).awaitTermination()
    start_city_means(live_readings(spark, topic, "earliest"), means, f"{scratch}/cm", trigger=AVAILABLE_NOW).awaitTermination()
    got_e = {(_seconds(w), n) for w, _, n in events.read(spark).collect()}
    got_m = {(_seconds(w), c, v) for w, _, c, v in means.read(spark).collect()}
    assert (0, 3) in got_e and (30, 1) in got_e
    assert (0, "A", 35.25) in got_m


def test_live_jobs_store_exactly_the_closed_windows(spark, sf001):
    assert_same_rows(spark_rows(stream_jobs.live_event_counts(spark, sf001)), spark_rows(stored_event_windows(spark, sf001)))
    assert_same_rows(spark_rows(stream_jobs.live_city_means(spark, sf001)), spark_rows(stored_city_windows(spark, sf001)))


def test_window_job_runs_both_queries(spark, sf001):
    counts = {r["table"]: r["rows"] for r in stream_jobs.live_window_job(spark, sf001).collect()}
    assert counts == {
        "event_windows": stored_event_windows(spark, sf001).count(),
        "city_windows": stored_city_windows(spark, sf001).count(),
    }


def test_topic_copy_and_lake(spark, odd):
    assert_same_rows(spark_rows(stream_jobs.read_topic_stream_job(spark, odd)), spark_rows(read_messages(spark, odd)))
    landed = spark_rows(stream_jobs.land_observations_parquet(spark, odd))
    assert_same_rows(landed, spark_rows(flatten_observations(read_messages(spark, odd))))


def test_analysis_overwrites_summary(spark, odd, scratch):
    lake = stream_jobs.land_lake(spark, odd)
    summary = f"{scratch}/summary"
    first = spark_rows(stream_jobs.analyze_landed(spark, lake, summary))
    second = spark_rows(stream_jobs.analyze_landed(spark, lake, summary))
    assert_same_rows(first, second)
    expected = spark.read.parquet(lake).groupBy("city").agg(F.avg("temperature_c"))
    assert_same_rows(second, spark_rows(expected))


def test_preview_is_a_sub_multiset(spark, odd):
    from collections import Counter

    rows = Counter(spark_rows(stream_jobs.preview_observations(spark, odd)))
    assert sum(rows.values()) == 20
    pool = Counter(spark_rows(flatten_observations(read_messages(spark, odd))
                              .select("city", "temperature_c", "humidity", "wind_speed")))
    assert not rows - pool


def _split_topic(spark, source, root):
    """Deliver the recorded topic as two files, the second after the first run."""
    messages = read_messages(spark, source).orderBy("topic_partition", "topic_offset")
    rows = messages.collect()
    half = len(rows) // 2
    schema = messages.schema
    return (
        lambda: spark.createDataFrame(rows[:half], schema).coalesce(1).write.parquet(f"{root}/topic/part1"),
        lambda: spark.createDataFrame(rows[half:], schema).coalesce(1).write.parquet(f"{root}/topic/part2"),
    )


def test_window_job_ends_with_its_first_query(spark, scratch):
    _envelopes(spark, STEPS[0], 0).coalesce(1).write.parquet(f"{scratch}/topic/step0")
    topic = FileTopic(f"{scratch}/topic/*")
    from isobar.streaming.live import start_window_job

    events = TableStore(f"{scratch}/events", EVENT_WINDOW_SCHEMA)
    means = TableStore(f"{scratch}/means", CITY_WINDOW_SCHEMA)
    job = start_window_job(spark, topic, events, means, f"{scratch}/chk", "earliest", {"processingTime": "1 second"})
    job.event_counts.processAllAvailable()
    job.event_counts.stop()
    job.await_any(poll_seconds=0.5)
    assert not job.event_counts.isActive and not job.city_means.isActive


def test_analysis_of_an_empty_topic_has_no_cities(spark, scratch):
    (Path(scratch) / "weather_messages.parquet").mkdir()
    assert stream_jobs.analyze_landed_observations(spark, scratch).count() == 0


def test_batch_read_of_a_file_topic_honours_the_name_filter(spark, odd, scratch):
    from isobar.sources.topic import read_topic_batch

    # The recorded folder holds many tables; only the topic log may be read.
    topic = FileTopic(odd, glob="weather_messages.parquet")
    assert_same_rows(spark_rows(read_topic_batch(spark, topic)), spark_rows(read_messages(spark, odd)))


def test_file_topic_latest_skips_what_was_there_at_first_start(spark, odd, scratch):
    import time as clock

    messages = read_messages(spark, odd).orderBy("topic_partition", "topic_offset").collect()
    schema = ENVELOPE_SCHEMA
    spark.createDataFrame(messages[:100], schema).coalesce(1).write.parquet(f"{scratch}/topic/old")
    clock.sleep(1.1)
    topic = FileTopic(f"{scratch}/topic/*")
    lake = f"{scratch}/lake"
    from isobar.streaming.lake import land_observations

    def run():
        land_observations(spark, topic, lake, f"{scratch}/chk", "latest", AVAILABLE_NOW).awaitTermination()

    run()  # first start: the old file is skipped
    assert spark.read.schema(OBSERVATION_SCHEMA).parquet(lake).count() == 0
    clock.sleep(1.1)
    spark.createDataFrame(messages[100:130], schema).coalesce(1).write.parquet(f"{scratch}/topic/new")
    run()  # a restart delivers only what arrived after the first start
    run()  # and nothing twice
    landed = spark_rows(spark.read.parquet(lake))
    expected = spark_rows(flatten_observations(spark.createDataFrame(messages[100:130], schema)))
    assert_same_rows(landed, expected)
