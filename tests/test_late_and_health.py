"""Late readings and their repair, daily climate, poll health, and jobs that continue at fixed places."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from isobar.operators.decode import timed_readings
from isobar.operators.late import late_readings
from isobar.operators.serving import latest_city_windows
from isobar.operators.windows import avg_temp_per_window
from isobar.plans import archive_jobs, stream_jobs
from isobar.schemas import CITY_WINDOW_SCHEMA
from isobar.sources.store import TableStore
from isobar.sources.tables import read_messages
from tests.helpers import assert_same_rows, spark_rows

T0 = datetime(2026, 3, 1, 12)


def _messages(spark, rows):
    # Made-up readings for the test: (batch, seconds after T0, city, temperature).
    return spark.createDataFrame(
        [
            (batch, 0, i, T0 + timedelta(seconds=at), bytearray(json.dumps({"name": city, "main": {"temp": temp}}).encode()))
            for i, (batch, at, city, temp) in enumerate(rows)
        ],
        "batch int, topic_partition int, topic_offset long, msg_time timestamp, payload binary",
    )


# The first batch sets the watermark to T0 + 8 minutes, where the window of the reading at 470 s ends.
MARKS = {1: None, 2: T0 + timedelta(minutes=8)}
ROWS = [
    (1, 0, "A", 10.0), (1, 600, "A", 11.0), (1, 5, "B", 1.0),
    (2, 30, "A", 20.0), (2, 31, None, 5.0), (2, 900, "B", 2.0), (2, 470, "A", 3.0), (2, 40, "B", None),
]


def test_only_earlier_batches_make_a_reading_late(spark):
    late = late_readings(_messages(spark, ROWS), MARKS, ("1 minute",))
    assert sorted(r["topic_offset"] for r in late.collect()) == [3, 4, 6, 7]
    one_batch = _messages(spark, [(1, *r[1:]) for r in ROWS])
    assert late_readings(one_batch, MARKS).count() == 0


def test_repair_replaces_and_adds_means_once(spark, scratch):
    messages = _messages(spark, ROWS)
    full = avg_temp_per_window(timed_readings(messages))
    seen = messages.where(~F.col("topic_offset").isin(3, 4, 6, 7))
    store = TableStore(f"{scratch}/store", CITY_WINDOW_SCHEMA, key=("window_start", "city"))
    store.append(avg_temp_per_window(timed_readings(seen)))
    report = spark_rows(stream_jobs.repair_city_means(messages, MARKS, store))
    end, closing = T0 + timedelta(minutes=1), T0 + timedelta(minutes=7)
    assert_same_rows(
        report,
        [
            (T0, end, "A", 1, True, 10.0, 15.0),
            (T0, end, None, 1, False, None, 5.0),
            (T0, end, "B", 1, True, 1.0, 1.0),
            (closing, closing + timedelta(minutes=1), "A", 1, False, None, 3.0),
        ],
    )
    assert_same_rows(spark_rows(store.read(spark)), spark_rows(full))
    files = len(spark.read.parquet(store.corrections_path).inputFiles())
    stream_jobs.repair_city_means(messages, MARKS, store)
    assert len(spark.read.parquet(store.corrections_path).inputFiles()) == files
    assert_same_rows(spark_rows(store.read(spark)), spark_rows(full))


def test_latest_window_skips_null_means(spark):
    rows = [(T0, T0, "A", 1.0), (T0 + timedelta(minutes=1), T0, "A", None), (T0, T0, None, None)]
    latest = latest_city_windows(spark.createDataFrame(rows, CITY_WINDOW_SCHEMA))
    assert_same_rows(spark_rows(latest), [("A", T0, 1.0), (None, None, None)])


def test_named_jobs_continue_and_replace_at_fixed_places(spark, odd, scratch):
    at = f"{scratch}/kept"
    first = stream_jobs.land_observations_parquet(spark, odd, at=at).count()
    assert first == read_messages(spark, odd).count()
    assert stream_jobs.land_observations_parquet(spark, odd, at=at).count() == first

    before = archive_jobs.archive_city_means(spark, odd, at=at)
    rows = spark_rows(before)
    half = spark.read.parquet(f"{odd}/archive_objects.parquet").limit(5)
    half.write.parquet(f"{scratch}/input/archive_objects.parquet")
    after = archive_jobs.archive_city_means(spark, f"{scratch}/input", at=at)
    assert after.count() <= 5
    assert spark.read.parquet(f"{at}/archive-summary/avg_temp_by_city").count() == after.count()
    assert_same_rows(spark_rows(before), rows)
