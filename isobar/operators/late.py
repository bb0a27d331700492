"""Late readings: which messages reach the window jobs after their window has closed.

A watermarked stream drops a reading whose window ends at or before the
watermark, and keeps no side output of it. This report recovers those readings
from the topic log, given the micro-batch that delivered each message and the
watermark that the stream reported for the batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.time import tumbling_bounds
from isobar.operators.windows import CITY_WINDOW, EVENT_WINDOW


def late_readings(
    messages: DataFrame,
    watermarks: Mapping[int, datetime | None],
    sizes: Sequence[str] = (EVENT_WINDOW, CITY_WINDOW),
    batch: str = "batch",
    keep: Sequence[str] = ("topic_partition", "topic_offset", "msg_time"),
) -> DataFrame:
    """``keep`` columns, then ``window_size, window_start, window_end, watermark``.

    One row per reading and window size whose window had closed when it arrived.
    The column ``batch`` of ``messages`` names the micro-batch that delivered a
    message; ``watermarks`` has the watermark each batch met, as
    ``isobar.streaming.live.met_watermarks`` reads it from the running query.
    """
    marks = [(number, mark) for number, mark in watermarks.items() if mark is not None]
    closed = messages.sparkSession.createDataFrame(marks, f"{batch} int, watermark timestamp")
    per_size = []
    for size in sizes:
        start, end = tumbling_bounds(F.col("msg_time"), size)
        per_size.append(F.struct(F.lit(size).alias("window_size"), start.alias("window_start"), end.alias("window_end")))
    return (
        # One row per micro-batch of the query's recent past.
        messages.join(F.broadcast(closed), batch)
        .where(F.col("msg_time") < F.col("watermark"))
        .select(*keep, "watermark", F.explode(F.array(*per_size)).alias("w"))
        .select(*keep, "w.*", "watermark")
        .where(F.col("window_end") <= F.col("watermark"))
    )
