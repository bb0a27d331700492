"""Temperature figures by hour, day and month that are kept up to date as messages arrive.

Each micro-batch of readings becomes sums, counts and bounds of the periods it
touches. Those are added to what the table holds for the same periods, and only
they are written. A version of the table is one micro-batch, so a batch that is
delivered again after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.sources.versions import VersionedTable

PERIODS = ("hour", "day", "month")
ROLLUP_KEY = ("city", "period", "period_start")
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("total_c", T.DoubleType()),
        T.StructField("min_temp_c", T.DoubleType()),
        T.StructField("max_temp_c", T.DoubleType()),
    ]
)


def _combined(readings: Column) -> list[Column]:
    total, least, most = F.sum("total_c"), F.min("min_temp_c"), F.max("max_temp_c")
    return [readings.alias("readings"), total.alias("total_c"), least.alias("min_temp_c"), most.alias("max_temp_c")]


def period_rollups(readings: DataFrame) -> DataFrame:
    """``ROLLUP_SCHEMA`` of ``event_time, city, temperature_c``; days and months are made from the hours."""
    temp = F.col("temperature_c")
    known = readings.where(temp.isNotNull()).select(
        "city", F.date_trunc("hour", "event_time").alias("hour"), *[temp.alias(c) for c in ("total_c", "min_temp_c", "max_temp_c")]
    )
    hours = known.groupBy("city", "hour").agg(*_combined(F.count(F.lit(1))))
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("period_start")) for p in PERIODS])
    spread = hours.withColumn("at", F.explode(starts)).select("city", "at.*", "readings", "total_c", "min_temp_c", "max_temp_c")
    return spread.groupBy(*ROLLUP_KEY).agg(*_combined(F.sum("readings")))


def add_readings(table: VersionedTable, readings: DataFrame, batch_id: int) -> None:
    """Add one micro-batch to ``table``, writing only the periods it has readings of; for ``foreachBatch``."""
    spark = readings.sparkSession
    if batch_id < table.newest(spark):
        return
    # The stored periods that can change begin between the batch's first month and its last hour.
    span = readings.agg(F.date_trunc("month", F.min("event_time")).alias("a"), F.max("event_time").alias("b"))
    first, last = span.select(F.unix_micros("a"), F.unix_micros("b")).first()
    new = period_rollups(readings)
    if first is None:
        table.publish(new, batch_id + 1)
        return
    between = F.col("period_start").between(*(F.timestamp_micros(F.lit(t)) for t in (first, last)))
    stored = table.latest(table.rows(spark).where(between)).drop("version")
    both = new.withColumn("is_new", F.lit(True)).unionByName(stored.withColumn("is_new", F.lit(False)))
    changed = both.groupBy(*ROLLUP_KEY).agg(*_combined(F.sum("readings")), F.max("is_new").alias("is_new"))
    table.publish(changed.where("is_new"), batch_id + 1)


def rollup_figures(table: VersionedTable, spark) -> DataFrame:
    """``city, period, period_start, readings, avg_temp_c, min_temp_c, max_temp_c, last_run``: the newest figures.

    ``last_run`` numbers the micro-batch that last brought the period a reading.
    """
    mean = (F.col("total_c") / F.col("readings")).alias("avg_temp_c")
    latest = table.latest(table.rows(spark))
    return latest.select(*ROLLUP_KEY, "readings", mean, "min_temp_c", "max_temp_c", F.col("version").alias("last_run"))
