"""The latest event before each record, however long before.

A plain window over one key would put its whole history into one task. So events
and records are put in order inside slices of time, and a small table of one row
per slice carries the latest event into the slices after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_event(
    records: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    record_time: str,
    event_order: Sequence[str],
    segment: str = "day",
) -> DataFrame:
    """``records`` with the struct ``source``: the last of ``events`` with the same keys at or before ``record_time``.

    ``event_order`` names the time of an event, then what decides between events of
    one time: the greatest wins. ``source`` has these columns, then the others.
    NULL keys equal each other. A record without time or earlier event has a NULL
    source. Both inputs are read twice, so they should be stored.
    """
    keys, first = list(keys), event_order[0]
    others = [c for c in events.columns if c not in (*keys, *event_order)]
    named = events.select(*keys, F.col(first).alias("__time"), F.struct(*event_order, *others).alias("source"))
    timed = records.select(*keys, F.col(record_time).alias("__time"), F.struct(*records.columns).alias("__record"))
    both = named.unionByName(timed, allowMissingColumns=True).withColumn("__slice", F.date_trunc(segment, "__time"))

    # Of one time, events come before records.
    in_slice = Window.partitionBy(*keys, "__slice").orderBy("__time", F.col("__record").isNotNull(), "source")
    placed = both.withColumn("__near", F.last("source", ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))

    slices = both.groupBy(*keys, "__slice").agg(F.max("source").alias("__last"))
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, "__slice", F.last("__last", ignorenulls=True).over(before).alias("__carried")).alias("c")
    found = placed.where(F.col("__record").isNotNull()).alias("p")
    same = F.lit(True)
    for key in (*keys, "__slice"):
        same = same & F.col(f"p.`{key}`").eqNullSafe(F.col(f"c.`{key}`"))
    source = F.when(F.col("p.__time").isNotNull(), F.coalesce("p.__near", "c.__carried"))
    return found.join(carried, same, "left").select("p.__record.*", source.alias("source"))
