"""Connected components against a union-find written out in the test."""

import random

from zonemetrics.operators.graph import connected_components


def _expected(n, edges):
    parent = list(range(n))

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {v: root(v) for v in range(n)}


def _components(spark, n, edges):
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
    links = spark.createDataFrame(edges, "src long, dst long")
    return {r.id: r.component for r in connected_components(vertices, links).collect()}


def test_long_chain_with_shuffled_numbers(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert set(_components(spark, 61, edges).values()) == {0, 60}


def test_random_graph_with_loops_and_repeats(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(55)]
    edges += edges[:5] + [(3, 3)]
    assert _components(spark, 80, edges) == _expected(80, edges)


def test_no_edges(spark):
    assert _components(spark, 3, []) == {0: 0, 1: 1, 2: 2}
