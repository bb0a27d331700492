"""Batch reads of the recorded tables in a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Only the columns a job selects are read: Spark prunes the scan to them and
pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "weather_messages"
RESPONSES = "api_responses"
CITIES = "poll_cities"
ARCHIVE_OBJECTS = "archive_objects"


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One recorded table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic log: ``topic_partition, topic_offset, msg_time, payload``."""
    return read_table(spark, data_dir, MESSAGES)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded API responses: ``request_id, requested_at, city, status, body, error``."""
    return read_table(spark, data_dir, RESPONSES)


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poll key list: ``city_id, city, country, lat, lon, added_at``."""
    return read_table(spark, data_dir, CITIES)


def read_archive_object_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy archive as stored objects: ``object_name, last_modified, size_bytes, content``."""
    return read_table(spark, data_dir, ARCHIVE_OBJECTS)
