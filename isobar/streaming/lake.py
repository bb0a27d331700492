"""Stateless streams from the topic into files: the Parquet lake and the JSON day archive.

Both are projections of each message, so they scale with the topic's
partitions and need no shuffle. Their checkpoints record the source position
and the sink's commit log records the files of each batch, so a restarted
query neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isobar.operators.decode import flatten_observations, stamp_observations
from isobar.schemas import ARCHIVE_TABLE_SCHEMA, OBSERVATION_COLUMNS
from isobar.sources.archive import archive_stream_writer
from isobar.sources.topic import Topic, read_topic_stream

AVAILABLE_NOW = {"availableNow": True}


def _marker(checkpoint: str) -> str:
    # Beside the checkpoint, not inside it: the checkpoint belongs to Spark.
    return f"{checkpoint.rstrip('/')}-first-start"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def land_observations(
    spark: SparkSession,
    topic: Topic,
    lake_path: str,
    checkpoint: str,
    starting_offsets: str = "latest",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the lake job: decode each message into six columns and append them to Parquet.

    No message is filtered: undecodable payloads land as rows of NULLs and
    replays land again. Neither message time nor position is written.
    """
    messages = read_topic_stream(spark, topic, starting_offsets, _marker(checkpoint))
    observations = flatten_observations(messages)
    writer = (
        observations.select(*OBSERVATION_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", lake_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def archive_observations(
    spark: SparkSession,
    topic: Topic,
    archive_path: str,
    checkpoint: str,
    clock: Column | None = None,
    starting_offsets: str = "latest",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the archive job: decode, stamp and append JSON lines by UTC day.

    ``clock`` is an expression over the envelope columns; by default each
    micro-batch is stamped with its processing time, one instant for the batch.
    """
    messages = read_topic_stream(spark, topic, starting_offsets, _marker(checkpoint))
    clocked = messages.withColumn("__clock", clock if clock is not None else F.current_timestamp())
    observations = flatten_observations(clocked, keep=("__clock",))
    records = stamp_observations(observations, F.col("__clock")).select(
        *ARCHIVE_TABLE_SCHEMA.fieldNames()
    )
    return _trigger(archive_stream_writer(records, archive_path, checkpoint), trigger).start()
