"""Tumbling event-time windows over timed readings.

Both aggregates are plain ``groupBy(window(...))`` plans, so the same function
serves a batch backfill and a watermarked stream. Spark aggregates partially
before the shuffle, which keeps a hot city from loading one task: each task
ships one partial row per (window, city) it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_WINDOW = "10 seconds"
CITY_WINDOW = "1 minute"
WATERMARK_DELAY = "2 minutes"


def events_per_window(
    readings: DataFrame, size: str = EVENT_WINDOW, time_col: str = "event_time"
) -> DataFrame:
    """``window_start, window_end, events``: all readings per window, epoch aligned.

    Readings that failed to decode count too; an empty window has no row.
    """
    return (
        readings.groupBy(F.window(time_col, size).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
        )
    )


def avg_temp_per_window(
    readings: DataFrame, size: str = CITY_WINDOW, time_col: str = "event_time", counted: bool = False
) -> DataFrame:
    """``window_start, window_end, city, avg_temp_c``: mean temperature per window and city.

    NULL temperatures are skipped; a group with none has a NULL mean, and a NULL
    city is a group of its own. ``counted`` adds ``readings``, the number of all
    readings of the group.
    """
    count = [F.count(F.lit(1)).alias("readings")] if counted else []
    return (
        readings.groupBy(F.window(time_col, size).alias("w"), "city")
        .agg(F.avg("temperature_c").alias("avg_temp_c"), *count)
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "city",
            "avg_temp_c",
            *(["readings"] if counted else []),
        )
    )


def with_lateness(readings: DataFrame, delay: str = WATERMARK_DELAY, time_col: str = "event_time") -> DataFrame:
    """Watermark the readings: a window closes once the newest event time minus ``delay`` passes its end."""
    return readings.withWatermark(time_col, delay)


def closed_windows(
    windows: DataFrame, readings: DataFrame, delay: str = WATERMARK_DELAY, time_col: str = "event_time"
) -> DataFrame:
    """The windows a watermarked append-mode stream over ``readings`` would have emitted.

    A window is closed when ``window_end <= max(event time) - delay``, with the
    maximum taken at millisecond precision as the stream's watermark is. The
    maximum is one global aggregate, evaluated once as a scalar subquery.
    """
    newest = readings.agg(
        (F.date_trunc("millisecond", F.max(time_col)) - F.expr(f"INTERVAL {delay}")).alias("watermark")
    )
    return windows.where(F.col("window_end") <= newest.select("watermark").scalar())
