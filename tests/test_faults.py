"""What must hold when input is malformed, a write is repeated or a query fails. All rows are made up for the tests."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.json import decode_object, is_json_object, is_json_text
from isobar.sources.store import TableStore
from isobar.sources.topic import FileTopic, first_start, publish, read_published
from isobar.streaming.live import WindowJob

TEXTS = [
    '{"name":"A"}',
    '{"name":"A"}]',
    '{"name":"A"}] <html>cut',
    '{"name":"A"}],[1',
    '{"name":"A"},{"name":"B"}',
    '{"name":"A","id":1,"id":2}',
    '{"name":"A"} junk',
    "{'name':'A'}",
    "{}",
    "[]",
    "[1,2]",
    '"text"',
    "12.50",
    "null",
    "NaN",
    "",
    " ",
    "{",
    "]",
    "],[",
    '{"name":[1,{"a":null}]}',
    None,
]


def _value(text):
    try:
        return json.loads(text, parse_constant=lambda name: 1 / 0)
    except (TypeError, ValueError, ZeroDivisionError):
        return ValueError


def test_json_validity_agrees_with_a_strict_parser(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    schema = T.StructType([T.StructField("name", T.StringType())])
    decoded = decode_object(rows, F.col("text"), schema, "doc")
    got = decoded.select("text", is_json_object(F.col("text")), is_json_text(F.col("text")), "doc").collect()
    for text, is_object, is_value, doc in got:
        value = _value(text)
        assert is_value == (value is not ValueError), text
        assert is_object == isinstance(value, dict), text
        assert (doc is not None) == isinstance(value, dict), text


def test_replay_in_a_repeated_hour_adds_nothing(spark, scratch):
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("n", T.LongType())])
    store = TableStore(f"{scratch}/store", schema, key=("window_start",))
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        # 2026-11-01 01:30 comes twice in New York: at 05:30 and 06:30 UTC.
        batch = spark.sql("SELECT timestamp_micros(1793511000000000 + id * 3600000000) AS window_start, id AS n FROM range(2)")
        store.append(batch)
        store.append(batch)
    finally:
        os.environ["TZ"] = "UTC"
        time.tzset()
    assert store.read(spark).count() == 2


def test_a_first_start_survives_an_interrupted_write(spark, scratch):
    os.makedirs(f"{scratch}/marker")
    began = first_start(spark, f"{scratch}/marker")
    assert isinstance(began, datetime) and first_start(spark, f"{scratch}/marker") == began


def test_offsets_continue_over_publishes(spark, scratch):
    topic = FileTopic(f"{scratch}/topic")
    rows = spark.createDataFrame([(b"a",), (b"b",)], "message binary")
    for _ in range(2):
        publish(rows, topic)
    keys = [tuple(r) for r in read_published(spark, topic).select("topic_partition", "topic_offset").collect()]
    assert len(set(keys)) == len(keys) == 4


class _Query:
    def __init__(self, error=None):
        self.isActive, self.error = True, error

    def awaitTermination(self, seconds=None):
        if self.error:
            self.isActive = False
            raise self.error

    def stop(self):
        self.isActive = False


@pytest.mark.parametrize("wait", ["await_any", "await_all"])
def test_a_failed_query_ends_the_other(wait):
    job = WindowJob(_Query(RuntimeError("sink failed")), _Query())
    with pytest.raises(RuntimeError):
        getattr(job, wait)()
    assert not job.city_means.isActive
