"""Dashboard queries over the stored window tables.

``event_windows`` is ``window_start, window_end, events`` and ``city_windows``
is ``window_start, window_end, city, avg_temp_c``. Every query reads the whole
table; the row limits are the dashboard's, applied as top-k sorts
(``TakeOrderedAndProject``), and a city filter is applied only after a limit, so
one city keeps only its share of the newest rows. Ascending city order puts
NULL last everywhere and compares by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_CITIES = "All"
DEFAULT_ROWS = 300
DEFAULT_TOP = 10


def filter_city(df: DataFrame, city: str = ALL_CITIES) -> DataFrame:
    """Exact match on ``city``; ``"All"`` turns the filter off. NULL never matches."""
    if city == ALL_CITIES:
        return df
    return df.where(F.col("city") == F.lit(city))


def list_cities(city_windows: DataFrame) -> DataFrame:
    """The distinct cities, ascending, NULL last."""
    return city_windows.select("city").distinct().orderBy(F.asc_nulls_last("city"))


def dashboard_kpis(event_windows: DataFrame, city_windows: DataFrame) -> DataFrame:
    """One row: ``total_windows, total_rows, latest_events``.

    Row counts of both tables (not sums of events), and the events of the newest
    event window, 0 when there is none. Both tables are read in one job: a tagged
    union feeding one global aggregate, so each task ships a single partial row.
    """
    tagged = event_windows.select(
        F.lit(True).alias("is_event"), "window_start", F.col("events").cast("long").alias("events")
    ).unionByName(
        city_windows.select(
            F.lit(False).alias("is_event"), "window_start", F.lit(None).cast("long").alias("events")
        )
    )
    is_event = F.col("is_event")
    return tagged.agg(
        F.count_if(is_event).alias("total_windows"),
        F.count_if(~is_event).alias("total_rows"),
        F.coalesce(
            F.max_by(F.col("events"), F.when(is_event, F.col("window_start"))), F.lit(0).cast("long")
        ).alias("latest_events"),
    )


def latest_event_count(event_windows: DataFrame) -> DataFrame:
    """One row, ``latest_events``: events of the newest window, 0 on an empty table."""
    return event_windows.agg(
        F.coalesce(F.max_by("events", "window_start"), F.lit(0).cast("long")).alias("latest_events")
    )


def recent_event_windows(event_windows: DataFrame, rows: int = DEFAULT_ROWS) -> DataFrame:
    """The newest ``rows`` event windows, returned oldest first."""
    newest = event_windows.orderBy(F.desc("window_start")).limit(rows)
    return newest.orderBy("window_start")


def recent_city_windows(
    city_windows: DataFrame, rows: int = DEFAULT_ROWS, city: str = ALL_CITIES
) -> DataFrame:
    """The newest ``rows`` city-minute rows across all cities, oldest first, then filtered.

    Ties on ``window_start`` at the cut keep cities in ascending order.
    """
    newest = city_windows.orderBy(F.desc("window_start"), F.asc_nulls_last("city")).limit(rows)
    ordered = newest.orderBy("window_start", F.asc_nulls_last("city"))
    return filter_city(ordered, city)


def _latest_values(city_windows: DataFrame) -> DataFrame:
    # max_by skips rows whose ordering value is NULL, so masking the time of
    # NULL means picks the newest window that has a value.
    value = F.col("avg_temp_c")
    return city_windows.groupBy("city").agg(
        F.max_by(value, F.when(value.isNotNull(), F.col("window_start"))).alias("avg_temp_c")
    )


def latest_city_windows(city_windows: DataFrame) -> DataFrame:
    """``city, window_start, avg_temp_c``: each city's newest window with a value, NULLs if it has none."""
    timed = F.when(F.col("avg_temp_c").isNotNull(), F.col("window_start"))
    return city_windows.groupBy("city").agg(
        F.max(timed).alias("window_start"), F.max_by("avg_temp_c", timed).alias("avg_temp_c")
    )


def _hottest_first() -> list:
    return [F.desc_nulls_last("avg_temp_c"), F.asc_nulls_last("city")]


def latest_per_city(city_windows: DataFrame, city: str = ALL_CITIES) -> DataFrame:
    """Each city's mean from its newest window with a value, hottest first.

    A city whose means are all NULL keeps a row with NULL. The filter, if any,
    applies to the finished table.
    """
    return filter_city(_latest_values(city_windows).orderBy(*_hottest_first()), city)


def hottest_cities(
    city_windows: DataFrame, k: int = DEFAULT_TOP, city: str = ALL_CITIES
) -> DataFrame:
    """The first ``k`` rows of ``latest_per_city``, then filtered.

    A selected city outside the top ``k`` gives no rows.
    """
    top = _latest_values(city_windows).orderBy(*_hottest_first()).limit(k)
    return filter_city(top.orderBy(*_hottest_first()), city)
