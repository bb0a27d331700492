"""Gap filling and the trend grid of the temperature chart.

A forward fill replaces a NULL with the same series' nearest earlier value at
any distance, a backward fill with the nearest later one. A plain window over
one series would put a city's whole history into one task, so the fill runs in
two levels:

1. inside each (series, segment) slice, where a segment is a bounded span of
   the order column (a day by default), a running ``last(..., ignorenulls)``;
2. for slices that start with a gap, the value carried in from the nearest
   earlier (or later) slice, found on a small table of one row per slice.

Both levels partition on the same columns, so the join that applies the carry
reuses the shuffle of the first level. NULL keys form a series of their own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.serving import ALL_CITIES, DEFAULT_ROWS, recent_city_windows
from isobar.session import materialize

DEFAULT_SEGMENT = "day"

_KEY_NULL = "__key_is_null"
_KEY = "__key"
_SEG = "__segment"


def _series_columns(key: str, order: str, segment: str) -> dict[str, Column]:
    # A NULL key is its own series; a non-NULL surrogate keeps the join an
    # ordinary equi-join that can reuse the window's partitioning.
    return {
        _KEY_NULL: F.col(key).isNull(),
        _KEY: F.coalesce(F.col(key).cast("string"), F.lit("")),
        _SEG: F.date_trunc(segment, F.col(order)),
    }


def _fill(
    df: DataFrame, key: str, order: str, value: str, segment: str, forward: bool
) -> DataFrame:
    columns = df.columns
    staged = df.withColumns(_series_columns(key, order, segment))
    slice_cols = [_KEY_NULL, _KEY, _SEG]
    time_order = F.col(order).asc() if forward else F.col(order).desc()
    running = Window.partitionBy(*slice_cols).orderBy(time_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.withColumn("__local", F.last(value, ignorenulls=True).over(running))

    v = F.col(value)
    timed = F.when(v.isNotNull(), F.col(order))
    edge = F.max_by(v, timed) if forward else F.min_by(v, timed)
    slices = staged.groupBy(*slice_cols).agg(edge.alias("__edge"))
    seg_order = F.col(_SEG).asc() if forward else F.col(_SEG).desc()
    before = Window.partitionBy(_KEY_NULL, _KEY).orderBy(seg_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = slices.select(
        *slice_cols, F.last("__edge", ignorenulls=True).over(before).alias("__carry")
    )
    filled = local.join(carried, slice_cols, "left")
    return filled.select(
        *[
            F.coalesce(F.col("__local"), F.col("__carry")).alias(c) if c == value else F.col(c)
            for c in columns
        ]
    )


def forward_fill(
    df: DataFrame,
    key: str = "city",
    order: str = "window_start",
    value: str = "avg_temp_c",
    segment: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Replace a NULL ``value`` with the same key's nearest earlier non-NULL value."""
    return _fill(df, key, order, value, segment, forward=True)


def backward_fill(
    df: DataFrame,
    key: str = "city",
    order: str = "window_start",
    value: str = "avg_temp_c",
    segment: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Replace a NULL ``value`` with the same key's nearest later non-NULL value.

    Runs the running frame in descending order rather than an
    ``unboundedFollowing`` frame, which Spark evaluates in quadratic time.
    """
    return _fill(df, key, order, value, segment, forward=False)


def trend_grid(rows: DataFrame) -> DataFrame:
    """Align city series on one time axis and fill every cell.

    ``rows`` is ``window_start, city, avg_temp_c``. Rows with a NULL city or mean
    are dropped; the axis holds only the remaining times (no minute is
    invented) and the grid is axis x remaining cities. A cell takes its own
    value (the larger one if a cell repeats), else the city's nearest earlier,
    else its nearest later value.

    Each present cell owns the times from its own up to the city's next value;
    the first also owns the leading gap. An owned range is cut by day and
    expanded from the sorted times of that day, so the grid, which is the output
    and much larger than the cells, is never shuffled.
    """
    present = rows.where(F.col("city").isNotNull() & F.col("avg_temp_c").isNotNull())
    # One row per present cell: small next to the grid, and read several times below.
    cells = materialize(present.groupBy("window_start", "city").agg(F.max("avg_temp_c").alias("avg_temp_c")))
    axis = cells.select("window_start").distinct().withColumn("day", F.to_date("window_start"))
    in_day = Window.partitionBy("day").orderBy("window_start")
    positions = axis.withColumn("pos", F.row_number().over(in_day))
    days = axis.groupBy("day").agg(F.array_sort(F.collect_list("window_start")).alias("times"))

    series = Window.partitionBy("city").orderBy("window_start")
    placed = cells.join(positions, "window_start").withColumns(
        {
            "first": F.row_number().over(series) == 1,
            "next_day": F.lead("day").over(series),
            "next_pos": F.lead("pos").over(series),
        }
    )
    first_day, last_day = (cells.agg(F.to_date(f("window_start"))).scalar() for f in (F.min, F.max))
    owned = placed.withColumns(
        {
            "from_day": F.when(F.col("first"), first_day).otherwise(F.col("day")),
            "from_pos": F.when(F.col("first"), 1).otherwise(F.col("pos")),
            "to_day": F.coalesce("next_day", last_day),
        }
    )
    by_day = owned.withColumn("day", F.explode(F.sequence("from_day", "to_day")))
    # A fixed width: by the size of these rows Spark would merge them into a few tasks.
    width = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    begin = F.when(F.col("day") == F.col("from_day"), F.col("from_pos")).otherwise(1)
    end = F.when(F.col("day") == F.col("next_day"), F.col("next_pos")).otherwise(F.size("times") + 1)
    return (
        by_day.repartition(width, "city", "day")
        .join(days, "day")
        .select(F.explode(F.slice("times", begin, end - begin)).alias("window_start"), "city", "avg_temp_c")
    )


def city_trend(
    city_windows: DataFrame,
    rows: int | None = DEFAULT_ROWS,
    city: str = ALL_CITIES,
    wide: bool = False,
) -> DataFrame:
    """The trend chart's data: recent rows (limit first, then city), gap filled.

    ``rows=None`` takes the whole history. With ``wide`` the result is pivoted to
    one column per city, as the chart draws it; the ``DataFrame`` returned
    is otherwise the long form ``window_start, city, avg_temp_c``.
    """
    if rows is None:
        base = city_windows if city == ALL_CITIES else city_windows.where(F.col("city") == city)
    else:
        base = recent_city_windows(city_windows, rows, city)
    long = trend_grid(base.select("window_start", "city", "avg_temp_c"))
    if wide:
        return pivot_city_series(long)
    # A limited trend is small enough to hand over in time order; the whole
    # history is left unsorted rather than range-shuffled for an order no
    # consumer of the long form needs.
    return long if rows is None else long.orderBy("window_start", "city")


def city_columns(cities: Iterable[str], taken: Iterable[str] = ("window_start",)) -> dict[str, str]:
    """A column name for each city, unique without regard to case as Spark compares them.

    A city keeps its name unless an earlier one, in code point order, took it;
    then a number is added: ``Zahle``, ``zahle (2)``.
    """
    used = {name.lower() for name in taken}
    names = {}
    for city in sorted(set(cities)):
        name, n = city, 1
        while name.lower() in used:
            n += 1
            name = f"{city} ({n})"
        used.add(name.lower())
        names[city] = name
    return names


def pivot_city_series(rows: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Time-by-city matrix: one row per ``window_start`` ascending, one column per city.

    NULL cities and NULL means are dropped first, so all-NULL rows and columns
    vanish. A repeated cell keeps the larger value. ``city_columns`` tells which
    column belongs to which city. Give ``cities`` to fix the columns and skip
    the pass that finds them.
    """
    present = rows.where(F.col("city").isNotNull() & F.col("avg_temp_c").isNotNull())
    if cities is None:
        # As many names as the matrix has columns.
        cities = [r["city"] for r in present.select("city").distinct().collect()]
    names = city_columns(cities)
    if not names:
        return present.select("window_start").distinct().orderBy("window_start")
    wide = present.groupBy("window_start").pivot("city", list(names)).agg(F.max("avg_temp_c"))
    return wide.toDF("window_start", *names.values()).orderBy("window_start")
