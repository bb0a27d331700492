"""Jobs over the legacy archive of one JSON object per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.time import parse_iso_instant
from isobar.operators.asof import with_latest_event
from isobar.operators.decode import flatten_observations
from isobar.operators.summary import avg_temp_by_city
from isobar.schemas import ARCHIVE_TABLE_SCHEMA
from isobar.session import job_dir, use_utc, written_once
from isobar.sources.archive import read_archive_objects as decode_objects
from isobar.sources.archive import read_day_archive, write_day_archive
from isobar.sources.summary import overwrite_summary, read_summary
from isobar.sources.tables import read_archive_object_table, read_messages


def read_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived object as a typed record with its folder's date parts."""
    use_utc(spark)
    return decode_objects(read_archive_object_table(spark, data_dir))


def archive_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects filed under a folder date other than the UTC date of their event_time."""
    use_utc(spark)
    records = decode_objects(read_archive_object_table(spark, data_dir))
    # Filters on exploded values stay above the decode, so each object is parsed once.
    fields = F.array(F.struct("event_time", "year", "month", "day"))
    records = records.select("object_name", F.explode(fields).alias("r")).select("object_name", "r.*")
    folder_date = F.try_to_date(F.concat_ws("-", "year", "month", "day"), "yyyy-MM-dd")
    event_date = F.to_date(parse_iso_instant(F.col("event_time")))
    return (
        records.select(
            "object_name",
            "event_time",
            folder_date.alias("folder_date"),
            event_date.alias("event_date"),
        )
        .where(F.col("event_date").isNotNull())
        .where(~F.col("folder_date").eqNullSafe(F.col("event_date")))
    )


def compact_archive(objects: DataFrame, path: str) -> None:
    """Rewrite one-object-per-record as JSON lines by day folder, replacing earlier output."""
    # Object names start with their day folder.
    ordered = objects.repartitionByRange("object_name")
    records = decode_objects(ordered).select(*ARCHIVE_TABLE_SCHEMA.fieldNames())
    write_day_archive(records, path, mode="overwrite")


def compact_archive_objects(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Compact the legacy archive, replacing an earlier compaction below ``at``, and read it back."""
    use_utc(spark)
    path = f"{job_dir(spark, 'compacted-archive', at)}/archive"
    compact_archive(read_archive_object_table(spark, data_dir), path)
    return read_day_archive(spark, path)


def archive_city_means(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """All-time mean temperature per city over the archive, written over the previous summary."""
    use_utc(spark)
    records = decode_objects(read_archive_object_table(spark, data_dir))
    path = f"{job_dir(spark, 'archive-summary', at)}/avg_temp_by_city"
    overwrite_summary(avg_temp_by_city(records), path)
    return read_summary(spark, path)


def archive_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived record beside its city's latest message before it, and how far their temperatures differ."""
    use_utc(spark)
    recorded_at = parse_iso_instant(F.col("event_time")).alias("recorded_at")
    records = decode_objects(read_archive_object_table(spark, data_dir))
    records = written_once(records.select("object_name", "city", "country", recorded_at, "temperature_c"), "archive-records")
    position = ("msg_time", "topic_partition", "topic_offset")
    sent = flatten_observations(read_messages(spark, data_dir), keep=position)
    # A record without a city has no source.
    sent = sent.select(*position, "city", "country", "temperature_c").where("city is not null")
    found = with_latest_event(records, written_once(sent, "observations"), ("city", "country"), "recorded_at", position)
    return found.select(
        "object_name",
        "city",
        "recorded_at",
        "temperature_c",
        F.col("source.msg_time").alias("source_time"),
        F.col("source.temperature_c").alias("source_temperature_c"),
        (F.col("temperature_c") - F.col("source.temperature_c")).alias("difference_c"),
    )
