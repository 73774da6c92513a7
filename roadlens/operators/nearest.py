"""Nearest places on the sphere, within a given distance.

Latitude and longitude cells have no fixed size, shrink towards the poles and break at the date line. Points are placed
in cubes of space instead: a place within reach along the surface is at most as far in a straight line, so it can only
lie in a cube that the reach around it touches. Each place is listed in those cubes (at most eight), and each point looks
into its own cube alone: an equi-join in which every point keeps exactly one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.position import EARTH_RADIUS_KM, haversine_km
from roadlens.operators.dimensions import Dimension, measured_bytes

# Added to the reach in km, so that rounding never hides a place from the exact distance test.
ROUNDING_KM = 1e-6


def _in_space(lat: Column, lon: Column) -> list[Column]:
    """Coordinates in km from the centre of the sphere."""
    phi, theta = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(theta) * EARTH_RADIUS_KM, F.cos(phi) * F.sin(theta) * EARTH_RADIUS_KM,
            F.sin(phi) * EARTH_RADIUS_KM]


def nearest_place(points: DataFrame, lat: str, lon: str, places: Dimension, fields: list[str], within_km: float,
                  allowed: Callable[[Column], Column] | None = None) -> DataFrame:
    """``points`` with a column ``nearest``: a struct of ``distance_km`` and ``fields`` of the nearest place.

    ``places`` has ``lat`` and ``lon``, neither null. Of equally near places the one with the least ``fields`` counts.
    ``nearest`` is null where no place lies within ``within_km``, and for points without coordinates. ``allowed`` tells
    for a struct of ``fields`` whether the place is a candidate for the point.
    """
    edge, reach = 2 * within_km, within_km + ROUNDING_KM
    cubes = ["_x", "_y", "_z"]
    listed = places.df.select("lat", "lon", *fields).distinct()
    for name, at in zip(cubes, _in_space(F.col("lat"), F.col("lon"))):
        touched = F.sequence(F.floor((at - reach) / edge), F.floor((at + reach) / edge))
        listed = listed.withColumn(name, F.explode(touched))
    by_cube = listed.groupBy(*cubes).agg(F.collect_list(F.struct("lat", "lon", *fields)).alias("_places"))
    side = Dimension(by_cube, places.max_bytes, size=measured_bytes(listed)).side()

    placed = points.withColumns({name: F.floor(at / edge)
                                 for name, at in zip(cubes, _in_space(F.col(lat), F.col(lon)))})
    candidates = F.filter("_places", allowed) if allowed else F.col("_places")
    found = F.array_min(F.transform(candidates, lambda place: F.struct(
        haversine_km(F.col(lat), F.col(lon), place["lat"], place["lon"]).alias("distance_km"),
        *[place[name].alias(name) for name in fields])))
    joined = placed.join(side, cubes, "left").withColumn("nearest", found)
    return joined.withColumn("nearest", F.when(F.col("nearest.distance_km") <= within_km, F.col("nearest"))).drop(
        *cubes, "_places")
