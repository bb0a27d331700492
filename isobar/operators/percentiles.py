"""Temperature percentiles from summaries that can be merged without the readings.

Each city and hour keeps one quantile sketch: some readings with weights, whose
size doesn't grow with their number. The sketch of a day or month is made from
those of its hours, so a longer period never reads the topic again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = (0.1, 0.5, 0.9)
#: Readings a sketch keeps at its finest level; ranks are then right to about half a hundredth.
SKETCH_SIZE = 800


def hourly_summaries(readings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``city, hour, readings, sketch`` from ``event_time, city, temperature_c``; readings without temperature don't count.

    A NULL city is a city of its own.
    """
    return (
        readings.where(F.col("temperature_c").isNotNull())
        .groupBy("city", F.date_trunc("hour", "event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("temperature_c", size).alias("sketch"))
    )


def temperature_percentiles(summaries: DataFrame) -> DataFrame:
    """``city, period, period_start, readings, p10, p50, p90`` for every hour, day and month of ``summaries``."""
    longer = [
        summaries.groupBy("city", F.date_trunc(period, "hour").alias("period_start"))
        .agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch"))
        .withColumn("period", F.lit(period))
        for period in ("day", "month")
    ]
    every = summaries.withColumnRenamed("hour", "period_start").withColumn("period", F.lit("hour"))
    for period in longer:
        every = every.unionByName(period)
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in SHARES]
    return every.select("city", "period", "period_start", "readings", *found)
