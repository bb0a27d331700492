"""Window means that count a message once, however often it was sent.

A message sent again has the same time and the same payload, whatever its
position in the topic. Copies are merged first, by time and a digest of the
payload, then the windows are averaged. Both steps keep a message only while its
window is open, so a stream forgets what the watermark has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.windows import CITY_WINDOW


def means_without_replays(readings: DataFrame, size: str = CITY_WINDOW) -> DataFrame:
    """``window_start, window_end, city, messages, avg_temp_c`` from ``event_time, city, temperature_c, digest``.

    ``messages`` counts different messages, those without temperature too. For a
    stream, ``readings`` has a watermark on ``event_time``.
    """
    # A stream has one event time: beside the window, the exact time is a plain number.
    sent_at = F.unix_micros("event_time").alias("sent_at")
    once = readings.groupBy(F.window("event_time", size).alias("w"), sent_at, "digest", "city", "temperature_c").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        once.groupBy(F.window(F.window_time("w"), size).alias("w"), "city")
        .agg(F.count(F.lit(1)).alias("messages"), F.avg("temperature_c").alias("avg_temp_c"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "messages", "avg_temp_c")
    )
