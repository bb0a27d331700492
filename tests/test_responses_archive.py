"""API responses, the legacy archive, the serving store and the late-reading report."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from isobar.plans import archive_jobs, reference_sql as sql, stream_jobs
from isobar.schemas import CITY_WINDOW_SCHEMA, RESPONSE_SCHEMA
from isobar.sources.store import TableStore, split_predicates
from tests.helpers import as_double, as_int, as_text, assert_same_rows, duck, load_object, member, spark_rows

GOOD = (
    '{"name":"A","sys":{"country":"XX"},"main":{"temp":20.5,"humidity":60},"wind":{"speed":3.5},'
    '"weather":[{"description":"clear"},{"description":"mist"}]}'
)

# Made-up API responses for the test, some deliberately broken:
# (city, status, body, error) -> (kind, message); kind None means accepted.
RESPONSES = [
    ("A", 200, GOOD, None, None, None),
    ("B", 404, '{"message":"city not found"}', None, "api", "city not found"),
    ("C", 500, "{}", None, "api", None),
    ("D", 502, "<html>", None, "script", None),
    ("E", 200, "<html>", None, "script", None),
    ("F", None, None, "timeout", "script", "timeout"),
    ("G", 200, "{}", None, None, None),
    ("H", 429, '{"cod":429,"message":7}', None, "api", "7"),
    ("I", 200, "[1, 2]", None, None, None),
    ("J", 401, "[]", None, "api", None),
    ("K", 200, '{"a":1} trailing', None, "script", None),
]


@pytest.fixture()
def responses(spark):
    rows = [(i, datetime(2026, 3, 1), c, s, b, e) for i, (c, s, b, e, _, _) in enumerate(RESPONSES)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def _py_is_json(body):
    if body is None:
        return False
    try:
        json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except ValueError:
        return False


def _py_fetch_errors(rows):
    out = []
    for r in rows:
        ok = _py_is_json(r["body"])
        if r["status"] == 200 and ok:
            continue
        if r["status"] is not None and ok:
            doc = json.loads(r["body"])
            msg = doc.get("message") if isinstance(doc, dict) else None
            msg = msg if isinstance(msg, str) or msg is None else json.dumps(msg)
            out.append((r["request_id"], r["city"], r["status"], "api", msg))
        else:
            out.append((r["request_id"], r["city"], r["status"], "script", r["error"]))
    return out


def _py_archive(rows):
    import re

    out = []
    for r in rows:
        doc = load_object(r["content"])
        get = (lambda k: member(doc, k)) if doc is not None else (lambda k: None)
        m = re.search(r"year=([^/]*)/month=([^/]*)/day=([^/]*)/", r["object_name"])
        parts = m.groups() if m else ("", "", "")
        ev = get("event_time")
        out.append((r["object_name"], as_text(get("city")), as_text(get("country")), as_double(get("temperature_c")),
                    as_int(get("humidity")), as_double(get("wind_speed")), as_text(get("weather_description")),
                    ev if isinstance(ev, str) else None, *parts))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_objects(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = spark_rows(archive_jobs.read_archive_objects(spark, path))
    assert_same_rows(got, _py_archive(pq.read_table(f"{path}/archive_objects.parquet").to_pylist()))
    assert_same_rows(got, duck(path, sql.ARCHIVE_RECORDS_SQL))
    assert_same_rows(spark_rows(archive_jobs.archive_day_mismatch(spark, path)), duck(path, sql.ARCHIVE_DAY_MISMATCH_SQL))
    assert_same_rows(spark_rows(archive_jobs.archive_city_means(spark, path)), duck(path, sql.ARCHIVE_CITY_MEANS_SQL))


def test_idempotent_store_skips_stored_keys(spark, scratch):
    t = datetime(2026, 3, 1)
    rows = [(t, t + timedelta(minutes=1), "A", 1.0), (t, t + timedelta(minutes=1), None, 2.0),
            (t + timedelta(minutes=1), t + timedelta(minutes=2), "A", None)]
    store = TableStore(f"{scratch}/store", CITY_WINDOW_SCHEMA, key=("window_start", "city"))
    batch = spark.createDataFrame(rows, CITY_WINDOW_SCHEMA)
    store.append(batch, 0)
    store.append(batch, 0)
    more = spark.createDataFrame(rows[1:] + [(t + timedelta(minutes=2), t + timedelta(minutes=3), None, 3.0)], CITY_WINDOW_SCHEMA)
    store.append(more, 1)
    assert sorted(spark_rows(store.read(spark)), key=str) == sorted(
        rows + [(t + timedelta(minutes=2), t + timedelta(minutes=3), None, 3.0)], key=str
    )


def test_split_reads_cover_every_row_once(spark, scratch):
    t = datetime(2026, 3, 1)
    rows = [(t + timedelta(minutes=i), t + timedelta(minutes=i + 1), f"c{i % 3}", float(i)) for i in range(40)]
    rows.append((None, None, "n", 0.0))
    store = TableStore(f"{scratch}/store", CITY_WINDOW_SCHEMA)
    store.append(spark.createDataFrame(rows, CITY_WINDOW_SCHEMA))
    for parts in (1, 3, 4, 7):
        got = spark_rows(store.read(spark, split=(t, t + timedelta(minutes=40), parts)))
        assert_same_rows(got, rows)
    assert len(split_predicates("window_start", t, t + timedelta(minutes=40), 4)) == 4


def test_day_mismatch_cases(spark, scratch):
    from datetime import date

    from isobar.plans import archive_jobs as jobs

    # Made-up archive objects for the test.
    rows = [
        ("year=2026/month=03/day=06/a.json", '{"city":"A","event_time":"2026-03-05T23:59:59.999999+00:00"}'),
        ("year=2026/month=03/day=05/b.json", '{"city":"B","event_time":"2026-03-05T10:00:00+00:00"}'),
        ("year=2026/month=03/day=07/c.json", '{"city":"C","event_time":"2026-03-05T10:00:00+00:00"}'),
        ("year=2026/month=03/day=07/d.json", '{"city":"D","event_time":null}'),
        ("year=2026/month=03/day=07/e.json", '{"city":"E","event_time":"yesterday"}'),
        ("year=2026/month=03/day=07/f.json", '{"city":"F"}'),
    ]
    path = f"{scratch}/data"
    spark.createDataFrame(
        [(n, datetime(2026, 3, 7), len(c), c) for n, c in rows],
        "object_name string, last_modified timestamp, size_bytes long, content string",
    ).write.parquet(f"{path}/archive_objects.parquet")
    got = {tuple(r) for r in jobs.archive_day_mismatch(spark, path).collect()}
    assert got == {
        ("year=2026/month=03/day=06/a.json", "2026-03-05T23:59:59.999999+00:00", date(2026, 3, 6), date(2026, 3, 5)),
        ("year=2026/month=03/day=07/c.json", "2026-03-05T10:00:00+00:00", date(2026, 3, 7), date(2026, 3, 5)),
    }
