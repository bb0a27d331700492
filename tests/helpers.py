"""Test helpers: row comparison and a brute-force decoder of weather payloads."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime

import duckdb

INT32 = (-(2**31), 2**31 - 1)


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def norm_rows(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(actual, expected, places: int = 6) -> None:
    """Multiset equality of two row lists, doubles rounded to ``places``."""
    a, e = norm_rows(actual, places), norm_rows(expected, places)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )


def duck(data_dir: str, sql: str, tables=("weather_messages", "api_responses", "archive_objects", "poll_cities")):
    """Run ``sql`` in DuckDB with the data folder's tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


# The decoding rule written out in plain Python, one document at a time.


class _Num:
    """A JSON number that keeps its text."""

    def __init__(self, text: str, is_int: bool):
        self.text, self.is_int = text, is_int


def _reject_constant(name):
    raise ValueError(name)


def load_object(text):
    """The parsed object, or None when ``text`` is not exactly one JSON object."""
    if text is None:
        return None
    if isinstance(text, (bytes, bytearray)):
        try:
            text = bytes(text).decode("utf-8")
        except UnicodeDecodeError:
            return None
    try:
        doc = json.loads(
            text,
            parse_int=lambda s: _Num(s, True),
            parse_float=lambda s: _Num(s, False),
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def as_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, _Num):
        return v.text
    return None if v is None else "<other>"


def as_double(v):
    return float(v.text) if isinstance(v, _Num) else None


def as_int(v):
    if isinstance(v, _Num) and v.is_int and INT32[0] <= int(v.text) <= INT32[1]:
        return int(v.text)
    return None


def member(obj, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(obj, list) or len(obj) <= p:
                return None
            obj = obj[p]
        else:
            if not isinstance(obj, dict):
                return None
            obj = obj.get(p)
    return obj


def observation(doc):
    """The six observation values of a decoded document (None: all NULL)."""
    if doc is None:
        return (None,) * 6
    return (
        as_text(member(doc, "name")),
        as_text(member(doc, "sys", "country")),
        as_double(member(doc, "main", "temp")),
        as_int(member(doc, "main", "humidity")),
        as_double(member(doc, "wind", "speed")),
        as_text(member(doc, "weather", 0, "description")),
    )
