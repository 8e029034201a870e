"""The search for nearest stations against all distances, over the whole globe."""

from __future__ import annotations

import math
import random

from smogline.operators.stations import nearest_points


def distance(a, b):
    lat, lon, other_lat, other_lon = map(math.radians, (*a, *b))
    h = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


def test_nearest_points_equal_a_search_of_all(spark):
    rng = random.Random(6)
    place = lambda: (rng.uniform(36, 42), rng.uniform(26, 45)) if rng.random() < 0.6 else (rng.uniform(-90, 90), rng.uniform(-180, 180))
    odd = [(90.0, 0.0), (-90.0, 10.0), (10.0, 180.0), (10.0, -180.0), (0.0, 0.0)]
    points = [(n, *p) for n, p in enumerate([*odd, *(place() for _ in range(60))])]
    targets = [(1000 - n, *p) for n, p in enumerate([(10.0, 179.99), (89.0, 100.0), points[9][1:], points[9][1:], *(place() for _ in range(40))])]
    schema = "location_id long, lat double, lon double"
    for count in (len(targets), 1, 0):
        near = nearest_points(spark.createDataFrame(points, schema), spark.createDataFrame(targets[:count], schema))
        want = {p[0]: min((distance(p[1:], t[1:]), t[0]) for t in targets[:count]) for p in points if count}
        got = {r.location_id: (r.distance_km, r.nearest_id) for r in near.collect()}
        assert got.keys() == want.keys()
        for key, (km, nearest) in want.items():
            assert abs(got[key][0] - km) <= 0.001 and (got[key][1] == nearest or got[key][0] != km)


def test_steps_of_the_search_are_not_repeated(spark):
    points = spark.createDataFrame([(1, 10.0, 10.0), (2, 50.0, 10.0)], "location_id long, lat double, lon double")
    near = nearest_points(points, points.where("location_id = 1"))
    assert "Join" not in near._jdf.queryExecution().toString()
    assert {r.location_id: r.nearest_id for r in near.collect()} == {1: 1, 2: 1}
