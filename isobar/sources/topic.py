"""The weather topic: read its envelope rows, publish documents to it.

Readers see ``topic_partition, topic_offset, msg_time, payload``. Two kinds of
topic are supported:

- ``KafkaTopic``: a broker topic through Spark's Kafka source and sink (the
  ``spark-sql-kafka`` package must be on the classpath).
- ``FileTopic``: a folder of Parquet files holding envelope rows, such as an
  export of the topic log. A stream over it picks up each new file once, and
  its checkpoint records which files were read. Starting at ``latest`` means
  the files written after the query's first start, an instant kept in a
  marker folder beside the checkpoint.

Each reader of a topic gets every message: a topic is read, never consumed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.schemas import ENVELOPE_SCHEMA

# Kafka's header type; published messages carry their request id and city there.
HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

PUBLISHED_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("headers", HEADERS_TYPE)])


@dataclass(frozen=True)
class KafkaTopic:
    """A broker topic. ``options`` pass through to the Kafka source and sink."""

    bootstrap_servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FileTopic:
    """A topic kept as Parquet envelope files below ``path``.

    ``glob`` restricts which file names count (``pathGlobFilter``);
    ``max_files_per_trigger`` bounds a micro-batch.
    """

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None


Topic = KafkaTopic | FileTopic


def _kafka_envelope(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").alias("payload"),
    )


def first_start(spark: SparkSession, marker: str) -> datetime:
    """The instant a query first started, kept as text in the folder ``marker``.

    The first call writes the current time; every later call, after any
    restart, reads the same instant back.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marker)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    kept = spark.read.text(marker).first() if fs.exists(jvm_path) else None
    if kept is None:  # also after a first write that was interrupted
        now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        spark.createDataFrame([(now,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    text = spark.read.text(marker).first()["value"]
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc)


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "latest",
    start_marker: str | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of envelope rows, payload bytes untouched.

    ``starting_offsets`` applies to the first start only; after that the
    query's checkpoint decides. For a file topic, ``latest`` needs
    ``start_marker``, a folder beside the checkpoint that keeps the first start
    instant; ``earliest`` reads the files already present too.
    """
    if isinstance(topic, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.topic)
            .option("startingOffsets", starting_offsets)
            .options(**topic.options)
        )
        return _kafka_envelope(reader.load())
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(topic.max_files_per_trigger))
    stream = reader.parquet(topic.path)
    if starting_offsets == "earliest":
        return stream
    if starting_offsets != "latest":
        raise ValueError(f"a file topic starts at 'earliest' or 'latest', not {starting_offsets!r}")
    if start_marker is None:
        raise ValueError("a file topic read from 'latest' needs start_marker beside its checkpoint")
    since = first_start(spark, start_marker)
    newer = F.col("_metadata.file_modification_time") > F.lit(since)
    return stream.where(newer).select(*ENVELOPE_SCHEMA.fieldNames())


def read_topic_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything the topic holds now, as a batch of envelope rows."""
    if isinstance(topic, KafkaTopic):
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.topic)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
        )
        return _kafka_envelope(reader.load())
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.parquet(topic.path)


def _headers(**values) -> F.Column:
    return F.array(
        *[
            F.struct(F.lit(k).alias("key"), F.encode(v.cast("string"), "UTF-8").alias("value"))
            for k, v in values.items()
        ]
    )


def publish(
    messages: DataFrame,
    topic: Topic,
    value: str = "message",
    headers: tuple[str, ...] = (),
    time_col: str | None = None,
) -> None:
    """Publish each row's ``value`` bytes to ``topic``, unkeyed.

    ``headers`` columns travel as message headers, never as the key. A broker
    assigns partitions, offsets and times; a file topic takes the Spark
    partition, an offset beyond all stored ones and the time in ``time_col``, by
    default the write time.
    """
    if time_col and isinstance(topic, KafkaTopic):
        raise ValueError("a broker sets the message times itself")
    spark = messages.sparkSession
    header_col = _headers(**{h: F.col(h) for h in headers})
    if isinstance(topic, KafkaTopic):
        (
            messages.select(F.col(value).alias("value"), header_col.alias("headers"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.topic)
            .options(**topic.options)
            .save()
        )
        return
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(topic.path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stored = read_topic_batch(spark, topic).agg(F.max("topic_offset")).first()[0] if fs.exists(jvm_path) else None
    begin = 0 if stored is None else stored + 1
    (
        messages.select(
            F.spark_partition_id().alias("topic_partition"),
            (F.monotonically_increasing_id() + begin).alias("topic_offset"),
            (F.col(time_col) if time_col else F.current_timestamp()).alias("msg_time"),
            F.col(value).alias("payload"),
            header_col.alias("headers"),
        )
        .write.mode("append")
        .parquet(topic.path)
    )


def read_published(spark: SparkSession, topic: FileTopic) -> DataFrame:
    """A file topic's messages with their headers, as written by ``publish``."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(topic.path)


def header_value(name: str) -> F.Column:
    """The text of header ``name`` of a published message."""
    found = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.decode(F.get(found, 0)["value"], "UTF-8")
