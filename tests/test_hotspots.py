"""Density clusters against a brute-force computation on made-up points."""

import random

import pytest

from zonemetrics.plans import hotspots as H
from zonemetrics.plans.hotspots import hotspots


def brute(points, eps, min_rows):
    weights = {}
    for p in points:
        weights[p] = weights.get(p, 0) + 1
    locs = list(weights)

    def near(a, b):
        return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= eps * eps

    nb = {p: sum(weights[q] for q in locs if near(p, q)) for p in locs}
    core = [p for p in locs if nb[p] >= min_rows]
    label = {p: p for p in core}
    changed = True
    while changed:
        changed = False
        for p in core:
            for q in core:
                if near(p, q) and label[q] < label[p]:
                    label[p], changed = label[q], True
    return {p: (label[p], nb[p]) for p in core}


def test_matches_brute_force(spark):
    rnd = random.Random(4)
    pts = []
    for cx, cy in [(10.0, 10.0), (-20.0, 5.0)]:
        pts += [(round(cx + rnd.uniform(-0.03, 0.03), 4), round(cy + rnd.uniform(-0.03, 0.03), 4)) for _ in range(60)]
    pts += [(30.0 + 0.04 * i, 0.0) for i in range(10) for _ in range(25)]  # a chain of repeated locations
    pts += [(rnd.uniform(-170, 170), rnd.uniform(-80, 80)) for _ in range(200)]
    pts += [(0.0, 0.0)] * 30 + [(-0.0, 0.0)] * 5 + [(200.0, 0.0)] * 40  # -0.0 equals 0.0; off-globe skipped
    df = spark.createDataFrame(pts, "lon double, lat double").selectExpr("lon + 0.0 AS lon", "lat")
    got = {(r.lon, r.lat): ((r.cluster_lon, r.cluster_lat), r.neighbours) for r in hotspots(df, 0.05, 25).collect()}
    valid = [(x + 0.0, y) for x, y in pts if -180 <= x <= 180 and -90 <= y <= 90]
    want = brute(valid, 0.05, 25)
    assert got == want
    assert len({c for c, _ in got.values()}) >= 4


def test_dense_cluster_uses_whole_subcells_correctly(spark):
    rnd = random.Random(8)
    # made-up dense cluster: many distinct locations inside a 0.06-degree box, plus a sparse ring around it
    pts = [(round(5.0 + rnd.uniform(0, 0.06), 5), round(5.0 + rnd.uniform(0, 0.06), 5)) for _ in range(400)]
    pts += [(5.03 + 0.07 * rnd.choice([-1, 1]), 5.03 + rnd.uniform(-0.07, 0.07)) for _ in range(40)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = {(r.lon, r.lat): ((r.cluster_lon, r.cluster_lat), r.neighbours) for r in hotspots(df, 0.05, 25).collect()}
    assert got == brute(pts, 0.05, 25) and len(got) > 300


@pytest.mark.parametrize("crowded", [H.CROWDED, 20])
def test_locations_are_sent_to_few_tiles(spark, monkeypatch, crowded):
    monkeypatch.setattr(H, "CROWDED", crowded)
    monkeypatch.setattr(H, "PAIRS", 50)
    rnd = random.Random(5)
    # made-up locations on both sides of tile borders, many of them exactly a radius apart
    pts = [(round(rnd.uniform(-0.5, 0.5), 2), round(rnd.uniform(-0.2, 0.2), 2)) for _ in range(400)]
    df = spark.createDataFrame(pts, "lon double, lat double").selectExpr("lon + 0.0 AS lon", "lat + 0.0 AS lat")
    got = {(r.lon, r.lat): ((r.cluster_lon, r.cluster_lat), r.neighbours) for r in hotspots(df, 0.05, 8).collect()}
    assert got == brute([(x + 0.0, y + 0.0) for x, y in pts], 0.05, 8) and got
    places = H.weighted_points(df)
    tiles = H._in_tiles(places, 0.05).count()
    assert tiles.selectExpr("sum(count)").first()[0] <= 2 * places.count()
