"""Nearest places on the globe.

Points are compared in space rather than on the map: a cube grid over the unit sphere has no
poles and no date line.  A place within a distance of a point lies in the point's cube or in
one of the 26 around it if the cubes are at least as wide as that distance, so an equi-join on
cubes finds all candidates.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletalk.session import stored

EARTH_KM = 6371.0
FIRST_KM = 50.0


def is_located() -> Column:
    """``geoLat`` and ``geoLon`` are within the globe's ranges."""
    return F.col("geoLat").between(-90, 90) & F.col("geoLon").between(-180, 180)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _cube(width: float) -> list[Column]:
    """Grid coordinates of the row's point on the unit sphere."""
    lat, lon = F.radians("geoLat"), F.radians("geoLon")
    return [F.floor(c / width) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _nearest_within(points: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Per point with a place within ``km``: the nearest place's address, the smallest at a tie."""
    # The straight line through the globe, with a margin for rounding.
    width = 2 * math.sin(min(km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9) + 1e-12
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    cells = places.select("address", F.col("geoLat").alias("lat"), F.col("geoLon").alias("lon"), F.struct(
        *[c.alias(n) for c, n in zip(_cube(width), "xyz")]).alias("c"))
    for axis in "xyz":
        cells = cells.withColumn(f"d{axis}", F.explode(around))
    cells = cells.select("address", "lat", "lon", *[(F.col(f"c.{a}") + F.col(f"d{a}")).alias(a) for a in "xyz"])
    near = points.withColumns(dict(zip("xyz", _cube(width)))).join(cells, list("xyz")).select(
        "geoLat", "geoLon", distance_km(F.col("geoLat"), F.col("geoLon"), F.col("lat"), F.col("lon")).alias("km"), "address")
    return near.filter(F.col("km") <= km).groupBy("geoLat", "geoLon").agg(
        F.min(F.struct("km", "address")).alias("best")).select("geoLat", "geoLon", "best.address")


def nearest_places(points: DataFrame, places: DataFrame, max_km: float) -> DataFrame:
    """``geoLat``, ``geoLon`` and the ``address`` nearest to each distinct point within ``max_km``.

    Points without a place that near are left out.  A wide search first takes the points with
    a place close by, then widens the grid for the rest, so busy regions meet few candidates.
    """
    places = stored(places.filter(is_located()).select("address", "geoLat", "geoLon").distinct(), "places")
    points = stored(points.select("geoLat", "geoLon").distinct(), "points")
    found, km = [], min(FIRST_KM, max_km)
    while True:
        found.append(stored(_nearest_within(points, places, km), "nearest-places"))
        if km >= max_km:
            return reduce(DataFrame.unionByName, found)
        points = stored(points.join(found[-1], ["geoLat", "geoLon"], "left_anti"), "points")
        if points.isEmpty():
            return reduce(DataFrame.unionByName, found)
        km = min(3 * km, max_km)


def posts_by_place(posts: DataFrame, places: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Geotagged posts and their authors per nearest address; null for posts without one."""
    tagged = posts.filter(is_located() & ~((F.col("geoLat") == 0) & (F.col("geoLon") == 0)))
    tagged = tagged.groupBy("geoLat", "geoLon", "userID").agg(F.count(F.lit(1)).alias("posts"))
    placed = tagged.join(nearest_places(tagged, places, max_km), ["geoLat", "geoLon"], "left")
    return placed.groupBy("address").agg(F.sum("posts").alias("posts"), F.countDistinct("userID").alias("authors"))
