"""The dashboard's queries over the stored window tables of a data folder.

The window tables are those the live jobs store (``isobar.plans.windows``). The
``*_for_city`` variants select the busiest city, the one decoded from the most
messages, the way a user would pick it from the city list.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import fill, serving
from isobar.plans.windows import (
    backfill_store,
    stored_city_windows,
    stored_event_windows,
    windows_and_busiest_city,
)
from isobar.session import use_utc


def _for_busiest_city(spark: SparkSession, data_dir: str, query: Callable[..., DataFrame]) -> DataFrame:
    windows, city = windows_and_busiest_city(spark, data_dir)
    # With no decodable city at all, a name no row carries gives the empty answer.
    return query(windows, city="" if city is None else city)


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city selector's entries: distinct stored cities, ascending, NULL last."""
    return serving.list_cities(stored_city_windows(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics, read from a serving store backfilled from the topic."""
    events, cities = backfill_store(spark, data_dir)
    return serving.dashboard_kpis(events.read(spark), cities.read(spark))


def recent_event_windows(spark: SparkSession, data_dir: str, rows: int = serving.DEFAULT_ROWS) -> DataFrame:
    """The events chart's series: the newest ``rows`` stored 10-second windows, oldest first."""
    return serving.recent_event_windows(stored_event_windows(spark, data_dir), rows)


def recent_city_windows(
    spark: SparkSession, data_dir: str, rows: int = serving.DEFAULT_ROWS, city: str = serving.ALL_CITIES
) -> DataFrame:
    """The temperature chart's series: the newest ``rows`` city-minute rows, then ``city``."""
    return serving.recent_city_windows(stored_city_windows(spark, data_dir), rows, city)


def recent_city_windows_for_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature series of the busiest city: its share of the newest rows."""
    return _for_busiest_city(spark, data_dir, serving.recent_city_windows)


def filter_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored city-minute row of the busiest city."""
    return _for_busiest_city(spark, data_dir, serving.filter_city)


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's newest non-NULL minute mean, hottest first."""
    return serving.latest_per_city(stored_city_windows(spark, data_dir))


def latest_per_city_for_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-value table computed over all cities, then cut to the busiest city."""
    return _for_busiest_city(spark, data_dir, serving.latest_per_city)


def hottest_cities(spark: SparkSession, data_dir: str, k: int = serving.DEFAULT_TOP) -> DataFrame:
    """The ``k`` cities with the highest latest minute mean."""
    return serving.hottest_cities(stored_city_windows(spark, data_dir), k)


def hottest_cities_for_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-``k`` table over all cities, then cut to the busiest city (empty if outside it)."""
    return _for_busiest_city(spark, data_dir, serving.hottest_cities)


def forward_fill_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored city-minute rows with each NULL mean filled from the city's nearest earlier value."""
    return fill.forward_fill(stored_city_windows(spark, data_dir))


def backward_fill_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored city-minute rows with each NULL mean filled from the city's nearest later value."""
    return fill.backward_fill(stored_city_windows(spark, data_dir))


def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend chart's gap-filled grid over the newest 300 city-minute rows."""
    return fill.city_trend(stored_city_windows(spark, data_dir))


def city_trend_for_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend grid of the busiest city's share of the newest 300 rows."""
    return _for_busiest_city(spark, data_dir, fill.city_trend)


def city_trend_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-filled grid over the whole history: every stored minute times every city."""
    return fill.city_trend(stored_city_windows(spark, data_dir), rows=None)


def pivot_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend chart's matrix: recent rows, gap filled, one column per city."""
    return fill.city_trend(stored_city_windows(spark, data_dir), wide=True)


def scan_city_window_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored city windows read back from the serving store."""
    _, cities = backfill_store(spark, data_dir)
    return cities.read(spark)


@dataclass
class DashboardRefresh:
    """Everything one refresh of the dashboard draws."""

    cities: DataFrame
    kpis: DataFrame
    recent_events: DataFrame
    recent_city_means: DataFrame
    latest: DataFrame
    trend: DataFrame
    hottest: DataFrame

    def panels(self) -> DataFrame:
        """All panels as one table: ``panel, row`` with each row as JSON text."""
        parts = [
            ("cities", self.cities),
            ("kpis", self.kpis),
            ("events_per_10s", self.recent_events),
            ("avg_temp_series", self.recent_city_means),
            ("latest_per_city", self.latest),
            ("trend", self.trend),
            ("hottest", self.hottest),
        ]
        out = None
        for name, df in parts:
            rows = df.select(
                F.lit(name).alias("panel"),
                F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
            )
            out = rows if out is None else out.unionByName(rows)
        return out


def refresh_dashboard(
    event_windows: DataFrame,
    city_windows: DataFrame,
    rows: int = serving.DEFAULT_ROWS,
    city: str = serving.ALL_CITIES,
    k: int = serving.DEFAULT_TOP,
) -> DashboardRefresh:
    """One dashboard refresh over the stored tables, with the user's row limit and city."""
    return DashboardRefresh(
        cities=serving.list_cities(city_windows),
        kpis=serving.dashboard_kpis(event_windows, city_windows),
        recent_events=serving.recent_event_windows(event_windows, rows),
        recent_city_means=serving.recent_city_windows(city_windows, rows, city),
        latest=serving.latest_per_city(city_windows, city),
        trend=fill.city_trend(city_windows, rows, city),
        hottest=serving.hottest_cities(city_windows, k, city),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One default refresh (300 rows, all cities) over a serving store backfilled from the topic."""
    events, cities = backfill_store(spark, data_dir)
    return refresh_dashboard(events.read(spark), cities.read(spark)).panels()
