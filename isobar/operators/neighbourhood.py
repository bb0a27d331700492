"""Each city's daily mean temperature beside that of the cities around it.

Positions become points on a unit sphere inside a grid of cubes as wide as the
greatest distance between neighbours, so a city's neighbours lie in its own cube
or one that touches it. Neither the date line nor the poles are special there.
"""

from __future__ import annotations

from math import sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def neighbours(cities: DataFrame, distance_km: float = 500.0) -> DataFrame:
    """``city_id, neighbour_id`` for every two cities at most ``distance_km`` apart, in both orders.

    ``cities`` has ``city_id, lat, lon`` in degrees. A city without a position on the globe has no neighbours.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    # NaN is greater than any number in Spark, so it is outside these bounds too.
    located = cities.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    point = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    located = located.select("city_id", lat.alias("lat"), lon.alias("lon"), point.alias("point"))
    # A little wider than the straight line between neighbours, for rounding.
    width = 2 * sin(min(distance_km / EARTH_RADIUS_KM, 3.14) / 2) * 1.000001
    near = F.array(F.lit(-1), F.lit(0), F.lit(1))
    own = located.withColumn("cube", F.transform("point", lambda x: F.floor(x / width)))
    around = own
    for axis in range(3):
        around = around.withColumn(f"step{axis}", F.explode(near))
    steps = F.array("step0", "step1", "step2")
    around = around.withColumn("cube", F.zip_with("cube", steps, lambda c, s: c + s)).drop("step0", "step1", "step2")
    a, b = around.alias("a"), own.alias("b")
    half = [F.sin((F.col(f"a.{c}") - F.col(f"b.{c}")) / 2) for c in ("lat", "lon")]
    square = half[0] * half[0] + F.cos("a.lat") * F.cos("b.lat") * half[1] * half[1]
    apart = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))
    pairs = a.join(b, "cube").where((F.col("a.city_id") != F.col("b.city_id")) & (apart <= distance_km))
    return pairs.select("a.city_id", F.col("b.city_id").alias("neighbour_id"))


def beside_neighbours(climate: DataFrame, pairs: DataFrame) -> DataFrame:
    """``city_id, day, avg_temp_c, neighbours, neighbour_temp_c`` where a neighbour has a mean on the same day.

    ``climate`` is ``city_id, day, avg_temp_c``. Each neighbour counts once, however many messages it sent.
    """
    means = climate.where(F.col("avg_temp_c").isNotNull()).select("city_id", "day", "avg_temp_c")
    around = (
        means.withColumnRenamed("city_id", "neighbour_id")
        .join(pairs, "neighbour_id")
        .groupBy("city_id", "day")
        .agg(F.count(F.lit(1)).alias("neighbours"), F.avg("avg_temp_c").alias("neighbour_temp_c"))
    )
    return means.join(around, ["city_id", "day"])
