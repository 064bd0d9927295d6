"""The nearest place by distance, also across the date line and at the poles."""

from __future__ import annotations

import math
import random

from dimforge.plans import climate
from dimforge.plans.climate import nearest_place


def plain_distance(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_nearest_place_equals_all_pairs(spark):
    r = random.Random(8)
    places = [(f"p{i}", r.uniform(20, 60), r.uniform(-130, -60)) for i in range(80)]
    places += [("east", 0.0, 179.9), ("twin", 10.0, 10.0), ("same", 10.0, 10.0), ("north", 89.0, 5.0), ("lost", None, 1.0)]
    points = [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(150)]
    points += [(0.0, -179.9), (10.0, 10.0), (89.5, -175.0), (10.0, 10.0), (None, 3.0)]
    found = nearest_place(spark.createDataFrame(points, "latitude double, longitude double"),
                          spark.createDataFrame(places, "city string, latitude double, longitude double"))
    got = {(x["latitude"], x["longitude"]): x["nearest"]["city"] for x in found.collect()}
    assert got == {p: min((plain_distance(p, c[1:]), c[0]) for c in places if c[1] is not None)[1] for p in points if p[0] is not None}
    assert found.count() == len(got)


def test_no_places(spark):
    none = spark.createDataFrame([], "city string, latitude double, longitude double")
    assert nearest_place(spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double"), none).isEmpty()


def test_far_points_are_compared_with_few_places(spark, monkeypatch):
    r = random.Random(9)
    places = [(f"p{i}", r.uniform(30, 45), r.uniform(-110, -80)) for i in range(2_000)]
    points = [(r.uniform(-40, 0), r.uniform(60, 120)) for _ in range(40)]
    nearest, pairs = climate._nearest, []
    monkeypatch.setattr(climate, "_nearest", lambda df: pairs.append(df.count()) or nearest(df))
    found = nearest_place(spark.createDataFrame(points, "latitude double, longitude double"),
                          spark.createDataFrame(places, "city string, latitude double, longitude double"))
    got = {(x["latitude"], x["longitude"]): x["nearest"]["city"] for x in found.collect()}
    assert got == {p: min((plain_distance(p, c[1:]), c[0]) for c in places)[1] for p in points}
    assert sum(pairs) < len(points) * len(places) / 10
