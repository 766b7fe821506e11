"""Places within a distance against every pair of them."""

import math
import random

from zonemetrics.operators.proximity import places_near
from zonemetrics.plans.elements import near_duplicates

DISTANCE = 0.05


def _near(a, b, distance):
    return math.dist(a, b) <= distance + 1e-12


def test_places_near_dense_and_distant_others(spark):
    rng = random.Random(5)
    spot = lambda width: (round(rng.uniform(-width, width), 7), round(rng.uniform(-width, width), 7))
    others = [spot(0.03) for _ in range(400)] + [spot(0.4) for _ in range(20)] + [(1.0, 1.0)]
    places = [spot(0.3) for _ in range(500)] + [(1.05, 1.0), (1.0500001, 1.0), (0.97, 0.96), (-179.9, 0.0)]  # exactly at the limit, and just beyond
    frames = [spark.createDataFrame(rows, "lon double, lat double") for rows in (places + places[:9], others)]
    found = {tuple(r) for r in places_near(*frames, DISTANCE).collect()}
    assert found == {p for p in places if any(_near(p, o, DISTANCE) for o in others)}
    assert (1.05, 1.0) in found and (1.0500001, 1.0) not in found
    assert places_near(frames[0], frames[1].limit(0), DISTANCE).count() == 0


def test_near_duplicates_at_crowded_places(spark):
    rng = random.Random(6)
    spots = [(round(rng.uniform(0, 0.001), 7), round(rng.uniform(0, 0.001), 7)) for _ in range(60)] + [(5.0, 5.0), (7.0, 7.0)]
    rows = [("way" if i % 2 else "node", i // 2, *rng.choice(spots[:-1])) for i in range(200)] + [("way", 900, *spots[-1])]
    elements = spark.createDataFrame(rows, "feature_type string, feature_id long, lon double, lat double")
    expected = set()
    for kind, number, *at in rows:
        near = sorted((n, k) for k, n, *other in rows if (k, n) != (kind, number) and _near(at, other, 0.0001))
        if near:
            expected.add((kind, number, len(near), near[0][1], near[0][0]))
    rows_found = [tuple(r) for r in near_duplicates(elements, 0.0001).collect()]
    assert len(rows_found) == len(set(rows_found)) and set(rows_found) == expected
