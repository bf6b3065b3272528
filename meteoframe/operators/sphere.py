"""Distances and neighbours on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Farther than any two points of the globe.
WHOLE_EARTH_KM = 20_100.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance (haversine) on a sphere."""
    north, east = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def located_stations(catalogue: DataFrame) -> DataFrame:
    """``sid, lat, lon`` of the stations that the catalogue lists at one position only."""
    places = catalogue.groupBy("sid").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("lat", "lon") for f in (F.min, F.max)])
    same = (F.col("min_lat") == F.col("max_lat")) & (F.col("min_lon") == F.col("max_lon"))
    return places.filter(same).select("sid", F.col("min_lat").alias("lat"), F.col("min_lon").alias("lon"))


def cube(km: Column) -> list[Column]:
    """``x, y, z`` of the cube with edges of ``km`` that holds a position on the globe, seen from the earth's centre."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(a * EARTH_RADIUS_KM / km).cast("int").alias(name) for name, a in axes.items()]


def neighbours(stations: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """``sid, other_sid, km`` for every pair at most ``km`` apart; both tables have ``sid, lat, lon``."""
    return neighbours_in_rings(stations.withColumn("ring", F.lit(float(km))), others, [km])


def neighbours_in_rings(stations: DataFrame, others: DataFrame, rings: list[float], keep: tuple[str, ...] = ()) -> DataFrame:
    """``sid, other_sid, km`` for every station and the others at most ``ring`` km away, with the columns ``keep`` of these.

    ``stations`` has ``sid, lat, lon, ring``, where each ``ring`` is one of ``rings``.

    The straight line between two points is never longer than the way over the surface, so both lie
    in the same cube of the ring's size or in cubes that touch. One side is copied to the 27 cubes around it and
    the sides are joined on the cube. Neither poles nor the date line need care.
    """
    axes = ["x", "y", "z"]
    around = stations.select("sid", "lat", "lon", "ring", *cube(F.col("ring")))
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    placed = others.withColumn("ring", F.explode(F.array(*[F.lit(float(km)) for km in rings]))).select(
        F.col("sid").alias("other_sid"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "ring", *cube(F.col("ring")), *keep
    )
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    pairs = around.join(placed, ["ring", *axes]).withColumn("km", apart)
    return pairs.filter("km <= ring").select("sid", "other_sid", "km", *keep)
