"""Streaming jobs run over a recorded topic log.

The topic is the data folder's ``weather_messages.parquet`` read as a file
topic from its earliest message. Each job runs with the ``availableNow``
trigger, so it consumes what the topic holds, emits what the watermark allows
and stops; the result is what its sink holds afterwards. Checkpoints and sinks
live below the folder ``at``, where the next run continues from them, or in a
fresh folder below the shared checkpoint root when none is given.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.decode import flatten_observations, timed_readings
from isobar.operators.repair import late_city_means, means_to_correct
from isobar.operators.rollups import add_readings
from isobar.operators.summary import avg_temp_by_city, preview
from isobar.schemas import CITY_WINDOW_SCHEMA, ENVELOPE_SCHEMA, EVENT_WINDOW_SCHEMA, OBSERVATION_SCHEMA
from isobar.session import job_dir, materialize, use_utc
from isobar.sources.archive import read_day_archive
from isobar.sources.store import TableStore
from isobar.sources.summary import overwrite_summary, read_summary, scan_parquet
from isobar.sources.tables import MESSAGES, read_messages
from isobar.sources.topic import FileTopic, Topic, read_topic_stream
from isobar.sources.versions import VersionedTable
from isobar.streaming.lake import AVAILABLE_NOW, archive_observations, land_observations
from isobar.streaming.live import live_readings, start_city_means, start_event_counts, start_window_job

log = logging.getLogger(__name__)

EARLIEST = "earliest"


def recorded_topic(data_dir: str) -> FileTopic:
    """The data folder's topic log as a file topic, whether it is one file or a folder of them."""
    # As a pattern, since Spark streams from a plain path only if that is a folder.
    return FileTopic(f"{data_dir.rstrip('/')}/{{{MESSAGES}.parquet}}")


def read_topic_stream_job(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Stream the topic's envelope rows unchanged into a Parquet sink and read them back."""
    use_utc(spark)
    root = job_dir(spark, "topic-copy", at)
    stream = read_topic_stream(spark, recorded_topic(data_dir), EARLIEST)
    (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/envelopes")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{root}/envelopes")


def land_lake(spark: SparkSession, data_dir: str, at: str | None = None) -> str:
    """Run the lake job over the whole topic; returns the lake folder."""
    root = job_dir(spark, "lake", at)
    lake = f"{root}/observations"
    land_observations(
        spark, recorded_topic(data_dir), lake, f"{root}/checkpoint", EARLIEST, AVAILABLE_NOW
    ).awaitTermination()
    return lake


def land_observations_parquet(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """The lake folder's content once the stream has consumed the topic."""
    use_utc(spark)
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(land_lake(spark, data_dir, at))


def analyze_landed(spark: SparkSession, lake: str, summary_path: str, preview_rows: int = 20) -> DataFrame:
    """The analysis job: preview the lake, then overwrite the city summary; returns the summary."""
    observations = scan_parquet(spark, lake, OBSERVATION_SCHEMA)
    for row in preview(observations, preview_rows).collect():
        log.info("preview %s", row.asDict())
    overwrite_summary(avg_temp_by_city(observations), summary_path)
    return read_summary(spark, summary_path)


def land_and_analyze(spark: SparkSession, topic: Topic, lake: str, checkpoint: str, summary_path: str) -> DataFrame:
    """Land what is new in ``topic``, then replace the city summary; returns the summary.

    Run again at the same places, it continues from the checkpoint.
    """
    land_observations(spark, topic, lake, checkpoint, EARLIEST, AVAILABLE_NOW).awaitTermination()
    return analyze_landed(spark, lake, summary_path)


def repair_city_means(
    messages: DataFrame, watermarks: Mapping[int, datetime | None], store: TableStore
) -> DataFrame:
    """Correct the stored means that lost late readings; returns the report of ``late_city_means``.

    ``messages`` is the topic log with the ``batch`` that delivered each message,
    and ``watermarks`` the watermark each batch met.
    A repair that runs again finds the means corrected and changes nothing.
    """
    report = materialize(late_city_means(messages, watermarks, store.read(messages.sparkSession)))
    store.correct(means_to_correct(report))
    return report


def update_rollups(spark: SparkSession, topic: Topic, table: VersionedTable, checkpoint: str) -> None:
    """Add what is new in ``topic`` to the rollups; run again at the same places, it continues from the checkpoint."""
    readings = timed_readings(read_topic_stream(spark, topic, EARLIEST))
    writer = readings.writeStream.foreachBatch(lambda batch, number: add_readings(table, batch, number))
    writer.option("checkpointLocation", checkpoint).trigger(**AVAILABLE_NOW).start().awaitTermination()


def analyze_landed_observations(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Land the topic, then run the analysis job over the lake."""
    use_utc(spark)
    lake = land_lake(spark, data_dir, at)
    summary = f"{job_dir(spark, 'summary', at)}/avg_temp_by_city"
    return analyze_landed(spark, lake, summary)


def preview_observations(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` landed observations, four columns.

    The lake holds exactly the decoded messages, so the preview decodes the
    first rows of the topic directly instead of landing all of it.
    """
    use_utc(spark)
    return preview(flatten_observations(read_messages(spark, data_dir)), n)


def archive_observations_by_day(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Archive the topic as JSON lines by day, stamped with the message time; read back."""
    use_utc(spark)
    root = job_dir(spark, "archive", at)
    path = f"{root}/archive"
    archive_observations(
        spark,
        recorded_topic(data_dir),
        path,
        f"{root}/checkpoint",
        clock=F.col("msg_time"),
        starting_offsets=EARLIEST,
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    return read_day_archive(spark, path)


def window_stores(root: str) -> tuple[TableStore, TableStore]:
    """The event and city window tables below ``root``, each with its key."""
    return (
        TableStore(f"{root}/event_windows", EVENT_WINDOW_SCHEMA, key=("window_start",)),
        TableStore(f"{root}/city_windows", CITY_WINDOW_SCHEMA, key=("window_start", "city")),
    )


def live_event_counts(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Run the live 10-second count over the topic and read the stored windows back."""
    use_utc(spark)
    root = job_dir(spark, "live-events", at)
    store, _ = window_stores(root)
    readings = live_readings(spark, recorded_topic(data_dir), EARLIEST)
    start_event_counts(readings, store, f"{root}/checkpoint", trigger=AVAILABLE_NOW).awaitTermination()
    return store.read(spark)


def live_city_means(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Run the live per-city minute means over the topic and read the stored windows back."""
    use_utc(spark)
    root = job_dir(spark, "live-cities", at)
    _, store = window_stores(root)
    readings = live_readings(spark, recorded_topic(data_dir), EARLIEST)
    start_city_means(readings, store, f"{root}/checkpoint", trigger=AVAILABLE_NOW).awaitTermination()
    return store.read(spark)


def live_window_job(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Run both live queries from one topic definition; report rows stored per table."""
    use_utc(spark)
    root = job_dir(spark, "window-job", at)
    events, cities = window_stores(root)
    job = start_window_job(
        spark, recorded_topic(data_dir), events, cities, f"{root}/checkpoints", EARLIEST, AVAILABLE_NOW
    )
    job.await_all()
    counts = [
        events.read(spark).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("event_windows").alias("table"), "rows"
        ),
        cities.read(spark).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("city_windows").alias("table"), "rows"
        ),
    ]
    return counts[0].unionByName(counts[1])
