"""The stored window tables, as the live jobs leave them, built from a data folder.

The live jobs append a window once it closes: ``window_end <= newest message
time - 2 minutes``. Over a recorded topic the same rows come from one batch
aggregate plus that filter, which is how the serving jobs below obtain the
tables without replaying the stream. ``backfill_store`` writes them into a
serving store for jobs that must read the store itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.decode import timed_readings
from isobar.operators.windows import avg_temp_per_window, closed_windows, events_per_window
from isobar.schemas import CITY_WINDOW_SCHEMA, EVENT_WINDOW_SCHEMA
from isobar.session import materialize, new_work_dir, use_utc
from isobar.sources.store import TableStore
from isobar.sources.tables import read_messages


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed readings of the data folder's topic log, in a UTC session."""
    use_utc(spark)
    return timed_readings(read_messages(spark, data_dir))


def stored_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-second counts the live job stores: closed windows only."""
    r = readings(spark, data_dir)
    return closed_windows(events_per_window(r), r)


def stored_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-city minute means the live job stores: closed windows only."""
    r = readings(spark, data_dir)
    return closed_windows(avg_temp_per_window(r), r)


def windows_and_busiest_city(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str | None]:
    """The stored city windows, and the city decoded from the most messages (ties: smallest name), or None.

    The windows are written once with their message counts, so the log is parsed
    once for both. Only the leading city reaches the driver.
    """
    r = readings(spark, data_dir)
    windows = materialize(avg_temp_per_window(r, counted=True))
    named = windows.where(F.col("city").isNotNull()).groupBy("city").agg(F.sum("readings").alias("n"))
    leader = named.orderBy(F.desc("n"), "city").limit(1).collect()
    return closed_windows(windows.drop("readings"), r), leader[0]["city"] if leader else None


def backfill_store(spark: SparkSession, data_dir: str) -> tuple[TableStore, TableStore]:
    """Write both closed-window tables into a new serving store; returns (events, cities)."""
    root = new_work_dir(spark, "serving-store")
    events = TableStore(f"{root}/event_windows", EVENT_WINDOW_SCHEMA, key=("window_start",))
    cities = TableStore(f"{root}/city_windows", CITY_WINDOW_SCHEMA, key=("window_start", "city"))
    stored_event_windows(spark, data_dir).write.parquet(events.path)
    stored_city_windows(spark, data_dir).write.parquet(cities.path)
    return events, cities
