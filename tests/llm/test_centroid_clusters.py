"""Clusters and bounds against plain k-means."""

import hashlib
import math
import random

import numpy as np

from zonemetrics.llm.centroid_clusters import NearestCentroid, cluster_vectors, pivot_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def plain_clusters(rows, components, clusters, rounds):
    """Every row's cluster and distance, and the centroids, by comparing all with all."""
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(points, key=lambda p: (p[0] is None, hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [v for _, v in order[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in points]

    for _ in range(rounds):
        found = assigned()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, label) in zip(points, found) if label == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, label, distance) for (i, _), (distance, label) in zip(points, assigned())], centroids


def odd_vectors(components=6):
    """Made-up vectors: clumps, copies, and rows that can't be used."""
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, 0.0, 2.0]) + rng.gauss(0, 0.3) for _ in range(components)]) for i in range(300)]
    rows = [(i, np.array(v, dtype=np.float32).tolist()) for i, v in rows]
    rows += [rows[0], rows[0], (301, rows[1][1]), (None, rows[2][1])]
    return rows + [(400, None), (401, []), (402, [1.0]), (403, [None] * components), (404, [math.nan] * components), (405, [1.0] * (components - 1) + [-math.inf])]


def test_clusters_equal_plain_ones(spark):
    rows = odd_vectors()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    assigned, centroids = cluster_vectors(docs, components=6, clusters=9, rounds=3)
    expected, centres = plain_clusters(rows, 6, 9, 3)
    assert sorted(map(str, assigned.collect())) == sorted(f"Row(vec_id={i}, cluster={c}, distance={d})" for i, c, d in expected)
    table = {r.cluster: r for r in centroids.collect()}
    assert [table[n].centroid for n in range(9)] == centres
    for n, r in table.items():
        own = [d for _, c, d in expected if c == n]
        assert (r.size, r.inertia, r.total_inertia) == (len(own), sum(own), sum(d for _, _, d in expected))


def test_fewer_vectors_than_clusters(spark):
    docs = spark.createDataFrame([(1, [0.5, 1.0], "x", 1), (2, [0.5, 1.0], "x", 1)], SCHEMA)
    assigned, centroids = cluster_vectors(docs, components=2)
    assert {(r.vec_id, r.cluster, r.distance) for r in assigned.collect()} == {(1, 0, 0), (2, 0, 0)}
    assert sorted((r.cluster, r.size) for r in centroids.collect()) == [(0, 2), (1, 0)]


def test_no_usable_vectors(spark):
    assigned, centroids = cluster_vectors(spark.createDataFrame([(1, None, "x", 1)], SCHEMA))
    assert assigned.collect() == centroids.collect() == []


def test_bounds_hold_and_pass_over_far_centroids():
    rng = np.random.default_rng(1)
    centres = rng.integers(-10**7, 10**7, (30, 4))
    points = np.repeat(centres, 20, axis=0) + rng.integers(-10**5, 10**5, (600, 4))
    find = NearestCentroid(centres, centres[:12])
    bounds = find.lower_bounds(pivot_distances(points, centres[:12]))
    exact = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (bounds <= exact).all()
    assert (bounds <= exact.min(axis=1, keepdims=True)).mean() < 0.2
    assert (find(points, pivot_distances(points, centres[:12]))[0] == exact.argmin(axis=1)).all()
