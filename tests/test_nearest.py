"""Nearest boundary records against every edge measured in the test."""

import math
import random

from golden import ZONE_SCHEMA, box
from zonemetrics.operators.nearest import nearest_zones


def _away(x, y, a, b):
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    length = dx * dx + dy * dy
    t = 0 if length == 0 else min(1, max(0, ((x - a["x"]) * dx + (y - a["y"]) * dy) / length))
    return math.hypot(x - a["x"] - t * dx, y - a["y"] - t * dy)


def test_near_far_and_equally_near_points(spark):
    rng = random.Random(3)
    boxes = [(i, [[box(x, y, x + 1, y + 2)]]) for i, (x, y) in enumerate([(0, 0), (2, 0), (-40, 30), (100, -60), (2, 0)])]
    rows = [(i, f"n{i}", {}, parts) for i, parts in boxes] + [(9, "none", {}, None)]
    zones = spark.createDataFrame(rows, ZONE_SCHEMA)
    points = {(1.5, 1.0), (1.5, -3.0), (179.9, 89.9), (-180.0, -90.0), (1.0, 2.0), (0.5, 2.5), (3.25, 1.0)}
    points |= {(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(150)} | {(rng.uniform(-2, 5), rng.uniform(-2, 5)) for _ in range(150)}
    found = spark.createDataFrame(sorted(points), "lon double, lat double")
    expected = {}
    for x, y in points:
        away = {i: min(_away(x, y, a, b) for ring in parts[0] for a, b in zip(ring, ring[1:])) for i, parts in boxes}
        expected[x, y] = min(i for i in away if away[i] <= min(away.values()) + 1e-9), min(away.values())
    for edges_at_once in (2_000_000, 7):
        got = {(r.lon, r.lat): (r.zone_id, r.distance) for r in nearest_zones(found, zones, edges_at_once=edges_at_once).collect()}
        assert got.keys() == expected.keys()
        assert all(got[p][0] == expected[p][0] and abs(got[p][1] - expected[p][1]) < 1e-9 for p in expected)
    assert expected[1.5, 1.0][0] == 0  # halfway between two records


def test_layer_without_edges(spark):
    zones = spark.createDataFrame([(1, "a", {}, None)], ZONE_SCHEMA)
    assert nearest_zones(spark.createDataFrame([(0.0, 0.0)], "lon double, lat double"), zones).collect() == []
