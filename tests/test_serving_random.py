"""Dashboard queries against brute-force Python on random tables with ties and NULLs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from isobar.operators import serving
from isobar.schemas import CITY_WINDOW_SCHEMA

T0 = datetime(2026, 3, 1)
# Made-up city names for the test, including case and space variants.
CITIES = ["Zahlé", "zahlé", " Beirut", "Beirut", "Aley", None]


def _table(seed):
    rng = random.Random(seed)
    rows, seen = [], set()
    for _ in range(400):
        m, c = rng.randrange(40), rng.choice(CITIES)
        if (m, c) in seen:
            continue
        seen.add((m, c))
        v = None if rng.random() < 0.3 else float(rng.randrange(-5, 40))
        rows.append((T0 + timedelta(minutes=m), T0 + timedelta(minutes=m + 1), c, v))
    return rows


def _city_key(c):
    return (c is None, c or "")


def _latest(rows):
    best = {}
    for ws, _, c, v in rows:
        if v is not None and (c not in best or ws > best[c][0]):
            best[c] = (ws, v)
    out = [(c, best[c][1] if c in best else None) for c in {r[2] for r in rows}]
    return sorted(out, key=lambda cv: (cv[1] is None, -(cv[1] or 0), _city_key(cv[0])))


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_serving_matches_brute_force(spark, seed):
    rows = _table(seed)
    df = spark.createDataFrame(rows, CITY_WINDOW_SCHEMA)
    for n in (1, 17, 50, 1000):
        newest = sorted(rows, key=lambda r: (-r[0].timestamp(), _city_key(r[2])))[:n]
        expected = sorted(newest, key=lambda r: (r[0], _city_key(r[2])))
        assert [tuple(r) for r in serving.recent_city_windows(df, n).collect()] == expected
        for city in ("Zahlé", " Beirut", "nowhere"):
            got = [tuple(r) for r in serving.recent_city_windows(df, n, city).collect()]
            assert got == [r for r in expected if r[2] == city]
    latest = _latest(rows)
    assert [tuple(r) for r in serving.latest_per_city(df).collect()] == latest
    for k in (1, 3, 10):
        assert [tuple(r) for r in serving.hottest_cities(df, k).collect()] == latest[:k]
        for city in ("Zahlé", "Aley"):
            assert [tuple(r) for r in serving.hottest_cities(df, k, city).collect()] == [
                r for r in latest[:k] if r[0] == city
            ]
