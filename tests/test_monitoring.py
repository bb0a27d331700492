"""Outages, deliveries, replays, archive sources and percentiles against plain Python over whole tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from isobar.operators.asof import with_latest_event
from isobar.plans import archive_jobs
from tests.helpers import load_object, member, observation

DELAY = timedelta(minutes=2)
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _city_id(text):
    number = member(load_object(text), "id")
    return int(number.text) if getattr(number, "is_int", False) else None


def _rows(path, name):
    return [
        {k: v.replace(tzinfo=None) if isinstance(v, datetime) else v for k, v in row.items()}
        for row in pq.read_table(f"{path}/{name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def messages(data_root):
    """The messages of a folder with their decoded city, country, temperature and city identifier."""
    read = {}

    def of(folder):
        if folder not in read:
            read[folder] = _rows(f"{data_root}/{folder}", "weather_messages")
            for m in read[folder]:
                m["city"], m["country"], m["temp"], *_ = observation(load_object(m["payload"]))
                m["city_id"] = _city_id(m["payload"])
        return read[folder]

    return of


def plain_outages(times_of, newest, silence=timedelta(hours=1)):
    for city, times in times_of.items():
        times = sorted(times)
        yield from ((city, a, b) for a, b in zip(times, times[1:]) if b - a > silence)
        if times[-1] + silence < newest - DELAY:
            yield city, times[-1], None


@FOLDERS
def test_archive_records_find_their_source(spark, data_root, messages, folder):
    path = f"{data_root}/{folder}"
    sent = defaultdict(list)
    for m in messages(folder):
        sent[m["city"], m["country"]].append((m["msg_time"], m["topic_partition"], m["topic_offset"], m["temp"]))
    got = {r["object_name"]: r for r in archive_jobs.archive_source_audit(spark, path).collect()}
    records = archive_jobs.read_archive_objects(spark, path).collect()
    assert len(got) == len(records)
    for r in records:
        at = datetime.fromisoformat(r["event_time"]).replace(tzinfo=None) if r["event_time"] else None
        before = [m for m in sent[r["city"], r["country"]] if at and r["city"] is not None and m[0] <= at]
        time, _, _, temp = max(before, key=lambda m: m[:3], default=(None,) * 4)
        own = r["temperature_c"]
        difference = None if None in (own, temp) else own - temp
        assert tuple(got[r["object_name"]])[1:] == (r["city"], at, own, time, temp, difference)


def test_events_of_one_time_and_records_without_time(spark):
    day = datetime(2026, 3, 1)
    events = [("a", day, 1, "x"), ("a", day, 2, "y"), (None, day, 3, "z"), ("a", day + timedelta(days=9), 0, "w")]
    records = [(1, "a", day), (2, "a", day + timedelta(days=5)), (3, None, day + timedelta(hours=1)), (4, "a", None), (5, "a", day - DELAY), (6, "b", day)]
    found = with_latest_event(
        spark.createDataFrame(records, "n int, key string, at timestamp"),
        spark.createDataFrame(events, "key string, time timestamp, place int, value string"),
        ["key"], "at", ["time", "place"],
    )
    assert {r["n"]: r["source"] and r["source"]["value"] for r in found.collect()} == {1: "y", 2: "y", 3: "z", 4: None, 5: None, 6: None}
