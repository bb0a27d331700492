"""The live window jobs: watermarked tumbling windows appended to the serving store.

Readings carry the message time as event time. The watermark is the newest
event time seen minus the delay (2 minutes), shared by every city. In append
mode Spark emits a window once, when its end passes the watermark, and drops a
late reading only if its own window has already closed. Each query keeps its
offsets, watermark and open windows in its checkpoint, so a restart resumes
where it stopped and no window is emitted twice.

Open-window state holds one row per (window, city) still open: the watermark
bounds it by the delay, not by history. Many cities call for the RocksDB
state store provider, a session setting.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from isobar.operators.decode import timed_readings
from isobar.operators.windows import (
    CITY_WINDOW,
    EVENT_WINDOW,
    WATERMARK_DELAY,
    avg_temp_per_window,
    events_per_window,
    with_lateness,
)
from isobar.sources.store import Store
from isobar.sources.topic import Topic, read_topic_stream


def live_readings(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "latest",
    delay: str = WATERMARK_DELAY,
    start_marker: str | None = None,
) -> DataFrame:
    """Watermarked ``event_time, city, temperature_c`` from the topic."""
    messages = read_topic_stream(spark, topic, starting_offsets, start_marker)
    return with_lateness(timed_readings(messages), delay)


def _start(windows: DataFrame, store: Store, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        windows.writeStream.outputMode("append")
        .foreachBatch(store.as_batch_writer())
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_event_counts(
    readings: DataFrame,
    store: Store,
    checkpoint: str,
    size: str = EVENT_WINDOW,
    trigger: dict | None = None,
    name: str = "live_event_counts",
) -> StreamingQuery:
    """Count every reading per window and append each closed window to ``store``."""
    return _start(events_per_window(readings, size), store, checkpoint, name, trigger)


def start_city_means(
    readings: DataFrame,
    store: Store,
    checkpoint: str,
    size: str = CITY_WINDOW,
    trigger: dict | None = None,
    name: str = "live_city_means",
) -> StreamingQuery:
    """Mean temperature per window and city; each closed window appended to ``store``."""
    return _start(avg_temp_per_window(readings, size), store, checkpoint, name, trigger)


def met_watermarks(query: StreamingQuery) -> list[datetime | None]:
    """The watermark that each recent micro-batch with input met, oldest first; None before there was one.

    Spark keeps the reports of the last batches only (``spark.sql.streaming.numRecentProgressUpdates``).
    """
    met = []
    for report in query.recentProgress:
        if report["numInputRows"]:
            mark = datetime.fromisoformat(report["eventTime"].get("watermark", "1970-01-01T00:00:00Z"))
            met.append(mark if mark.timestamp() > 0 else None)
    return met


@dataclass
class WindowJob:
    """The two live queries of one window job."""

    event_counts: StreamingQuery
    city_means: StreamingQuery

    def await_any(self, poll_seconds: float = 1.0) -> None:
        """Block until either query stops, then stop the other: the job ends with its first query.

        Raises the stopped query's error, if it failed.
        """
        queries = (self.event_counts, self.city_means)
        try:
            while all(q.isActive for q in queries):
                queries[0].awaitTermination(poll_seconds)
        finally:
            self.stop()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()

    def await_all(self) -> None:
        """Block until both queries stop (for bounded triggers such as ``availableNow``)."""
        try:
            self.event_counts.awaitTermination()
            self.city_means.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop what still runs."""
        for query in (self.event_counts, self.city_means):
            if query.isActive:
                query.stop()


def start_window_job(
    spark: SparkSession,
    topic: Topic,
    event_store: Store,
    city_store: Store,
    checkpoint_root: str,
    starting_offsets: str = "latest",
    trigger: dict | None = None,
) -> WindowJob:
    """Start both window queries from one topic definition, each with its own checkpoint and state."""
    root = checkpoint_root.rstrip("/")
    readings = live_readings(spark, topic, starting_offsets, start_marker=f"{root}/first-start")
    return WindowJob(
        start_event_counts(readings, event_store, f"{root}/event_counts", trigger=trigger),
        start_city_means(readings, city_store, f"{root}/city_means", trigger=trigger),
    )
