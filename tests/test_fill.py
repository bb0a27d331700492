"""Gap filling and the trend grid against pandas on random sparse series."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from isobar.operators import fill
from isobar.schemas import CITY_WINDOW_SCHEMA
from tests.helpers import assert_same_rows

T0 = datetime(2024, 1, 1)


def _minute(i: int) -> datetime:
    return T0 + timedelta(minutes=i)


def _random_series(seed: int, cities=("A", "B", "C", None), span=4000, n=600):
    rng = random.Random(seed)
    keys = set()
    rows = []
    while len(rows) < n:
        m, c = rng.randrange(span), rng.choice(cities)
        if (m, c) in keys:
            continue
        keys.add((m, c))
        v = None if rng.random() < 0.6 else round(rng.uniform(-20, 40), 3)
        rows.append((_minute(m), _minute(m + 1), c, v))
    return rows


def _pandas_fill(rows, forward: bool):
    pdf = pd.DataFrame(rows, columns=["window_start", "window_end", "city", "avg_temp_c"])
    pdf["key"] = pdf["city"].fillna("\0null")
    pdf = pdf.sort_values("window_start")
    g = pdf.groupby("key")["avg_temp_c"]
    pdf["avg_temp_c"] = g.ffill() if forward else g.bfill()
    return [
        (r.window_start.to_pydatetime(), r.window_end.to_pydatetime(), r.city,
         None if pd.isna(r.avg_temp_c) else r.avg_temp_c)
        for r in pdf.itertuples()
    ]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("segment", ["hour", "day"])
def test_fills_match_pandas(spark, seed, segment):
    rows = _random_series(seed)
    df = spark.createDataFrame(rows, CITY_WINDOW_SCHEMA)
    fwd = [tuple(r) for r in fill.forward_fill(df, segment=segment).collect()]
    bwd = [tuple(r) for r in fill.backward_fill(df, segment=segment).collect()]
    assert_same_rows(fwd, _pandas_fill(rows, True))
    assert_same_rows(bwd, _pandas_fill(rows, False))


def _grid_by_hand(rows):
    """Each city's value at each time: its own, else the nearest earlier, else the nearest later one."""
    cells = {(t, city): value for t, _, city, value in rows if city is not None and value is not None}
    times = sorted({t for t, _ in cells})
    out = []
    for city in {city for _, city in cells}:
        known = [t for t in times if (t, city) in cells]
        for t in times:
            source = max((k for k in known if k <= t), default=known[0])
            out.append((t, city, cells[source, city]))
    return out


@pytest.mark.parametrize("seed,span", [(4, 3000), (5, 30000)])
def test_trend_grid_fills_every_cell(spark, seed, span):
    rows = _random_series(seed, span=span, n=400)
    df = spark.createDataFrame(rows, CITY_WINDOW_SCHEMA)
    grid = fill.trend_grid(df.select("window_start", "city", "avg_temp_c"))
    assert_same_rows([tuple(r) for r in grid.collect()], _grid_by_hand(rows))


def test_pivot_with_names_that_differ_in_case_can_be_saved(spark, scratch):
    rows = [(_minute(0), "Zahle", 1.0), (_minute(0), "zahle", 2.0), (_minute(1), "window_start", 3.0)]
    df = spark.createDataFrame(rows, "window_start timestamp, city string, avg_temp_c double")
    fill.pivot_city_series(df).write.parquet(f"{scratch}/wide")
    names = fill.city_columns(["Zahle", "zahle", "window_start"])
    assert names == {"Zahle": "Zahle", "window_start": "window_start (2)", "zahle": "zahle (2)"}
    read = spark.read.parquet(f"{scratch}/wide").orderBy("window_start")
    assert [tuple(r) for r in read.select("Zahle", "zahle (2)", "window_start (2)").collect()] == [
        (1.0, 2.0, None),
        (None, None, 3.0),
    ]


@pytest.fixture()
def city_windows(spark):
    # Made-up window rows for the test: (minute, city, mean) with a replayed
    # row, NULL means and a NULL city.
    rows = [
        (0, "A", 10.0), (0, "B", 20.0), (1, "A", 12.0), (1, "A", 12.0), (2, "A", None),
        (2, "C", None), (3, "B", 18.0), (3, "D", 30.0), (4, None, 5.0),
    ]
    return spark.createDataFrame([(_minute(m), _minute(m + 1), c, v) for m, c, v in rows], CITY_WINDOW_SCHEMA)


def test_trend_edge_cases(city_windows):
    wide = fill.city_trend(city_windows, wide=True)
    assert wide.columns == ["window_start", "A", "B", "D"]
    assert [tuple(r) for r in wide.collect()] == [
        (_minute(0), 10.0, 20.0, 30.0),
        (_minute(1), 12.0, 20.0, 30.0),
        (_minute(3), 12.0, 18.0, 30.0),
    ]
    one = [tuple(r) for r in fill.city_trend(city_windows, city="A").collect()]
    assert one == [(_minute(0), "A", 10.0), (_minute(1), "A", 12.0)]
    assert fill.city_trend(city_windows, rows=3, city="A").count() == 0


def test_pivot_drops_null_cities_and_values(city_windows):
    wide = fill.pivot_city_series(city_windows)
    assert wide.columns == ["window_start", "A", "B", "D"]
    assert wide.count() == 3
