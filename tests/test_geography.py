"""Nearest places against a search over all of them, and free-text places."""

import math

import numpy as np
import pytest

from tabletalk.operators import geography, locations
from tabletalk.schemas import GAZETTEER_SCHEMA


def km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("max_km", [50, 700, 30000])
def test_nearest_places_equal_a_full_search(spark, max_km):
    random = np.random.default_rng(max_km)
    places = [(f"p{i}", *map(float, (random.uniform(-90, 90), random.uniform(-180, 180)))) for i in range(60)]
    places += [("north", 90.0, 12.0), ("east", 10.0, 179.9), ("twin b", 40.0, 40.0), ("twin a", 40.0, 40.0), ("off", 95.0, 0.0)]
    points = [(float(random.uniform(-90, 90)), float(random.uniform(-180, 180))) for _ in range(200)]
    points += [(89.9, -170.0), (10.0, -179.9), (40.1, 40.1), (40.0, 40.0), (-90.0, 0.0)]
    points += [(lat + 0.1 if lat < 89 else lat, lon) for _, lat, lon in places[:40]]
    found = geography.nearest_places(spark.createDataFrame(points, "geoLat double, geoLon double"),
                                     spark.createDataFrame(places, "address string, geoLat double, geoLon double"), max_km)
    want = {}
    for point in points:
        distance, address = min((km(point, p[1:]), p[0]) for p in places if abs(p[1]) <= 90)
        if distance <= max_km:
            want[point] = address
    assert {(r.geoLat, r.geoLon): r.address for r in found.collect()} == want


def test_free_text_locations(spark):
    places = spark.createDataFrame([("Radlett, UK", "Radlett, United Kingdom", 1.0, 1.0), ("radlett , uk", "B", 2.0, 2.0),
                                    ("Krakow,Poland", "Krakow", 3.0, 3.0)], GAZETTEER_SCHEMA)
    texts = {"radlett , uk": ("exact", "B"), "RADLETT,  UK": ("loose", "Radlett, United Kingdom"),
             "home / krakow , poland | Radlett, UK": ("part", "Krakow"), "|;·/": ("none", "|;·/"), "Mars": ("none", "Mars")}
    counts = spark.createDataFrame([(t, 2) for t in texts], "location string, count long")
    found = locations.resolve_free_text(counts, places).collect()
    assert {r.location: (r.matched, r.address) for r in found} == texts and all(r["count"] == 2 for r in found)
