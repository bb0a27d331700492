"""Repair of stored city means that lost late readings.

A live job drops readings that arrive after their window closed, so the stored
mean of that window misses them. The topic log still has them: the means of the
windows they belong to are computed again from all their messages.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.time import tumbling_bounds
from isobar.operators.decode import timed_readings
from isobar.operators.late import late_readings
from isobar.operators.windows import CITY_WINDOW, avg_temp_per_window

_KEY = ["window_start", "window_end", "city"]


def late_city_means(
    messages: DataFrame, watermarks: Mapping[int, datetime | None], stored: DataFrame, batch: str = "batch"
) -> DataFrame:
    """The windows and cities with late readings, their stored and their full mean.

    ``messages`` is the topic log with the micro-batch that delivered each
    message, ``watermarks`` what each batch met, and ``stored`` the city windows
    the live job left. Returns
    ``window_start, window_end, city, late_readings, was_stored,
    stored_avg_temp_c, avg_temp_c``. A NULL city is a city of its own.
    """
    late = late_readings(messages, watermarks, (CITY_WINDOW,), batch=batch, keep=("msg_time", "payload"))
    counts = (
        timed_readings(late, keep=("window_start", "window_end"))
        .groupBy(*_KEY)
        .agg(F.count(F.lit(1)).alias("late_readings"))
    )
    # Only messages of the windows concerned are decoded: late windows are few next to the log.
    windows = late.select(F.col("window_start").alias("__minute")).distinct()
    minute, _ = tumbling_bounds(F.col("msg_time"), CITY_WINDOW)
    # However long the log, they are at most the minutes it spans.
    concerned = messages.withColumn("__minute", minute).join(F.broadcast(windows), "__minute", "left_semi")
    means = avg_temp_per_window(timed_readings(concerned))
    c, m, s = counts.alias("c"), means.alias("m"), stored.alias("s")

    def same(a: str, b: str):
        return (F.col(f"{a}.window_start") == F.col(f"{b}.window_start")) & F.col(f"{a}.city").eqNullSafe(
            F.col(f"{b}.city")
        )

    return (
        c.join(m, same("c", "m"))
        .join(s, same("c", "s"), "left")
        .select(
            *[f"c.{k}" for k in _KEY],
            "c.late_readings",
            F.col("s.window_start").isNotNull().alias("was_stored"),
            F.col("s.avg_temp_c").alias("stored_avg_temp_c"),
            F.col("m.avg_temp_c").alias("avg_temp_c"),
        )
    )


def means_to_correct(report: DataFrame) -> DataFrame:
    """The city windows of ``late_city_means`` whose stored mean is missing or differs.

    Sums in another order may change a mean's last digits; that is no difference.
    """
    old, new = F.col("stored_avg_temp_c"), F.col("avg_temp_c")
    same = old.eqNullSafe(new) | F.coalesce(F.abs(old - new) < 1e-9, F.lit(False))
    return report.where(~(F.col("was_stored") & same)).select(*_KEY, "avg_temp_c")
