"""The grid-indexed join against a brute-force point-in-polygon check, for several cell sizes."""

import random

import pytest
from pyspark.sql import functions as F

from zonemetrics.operators import spatial_join as sj
from zonemetrics.sources import tables


def brute_location(edges, x, y):
    on, n = False, 0
    for x1, y1, x2, y2 in edges:
        c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            on = True
        if (y1 <= y < y2 and c > 0) or (y2 <= y < y1 and c < 0):
            n += 1
    return 1 if on else (2 if n % 2 else 0)


@pytest.fixture(scope="module")
def layer(spark, small_tables):
    zones = tables.zones(spark, small_tables).where(F.col("zone_id") < 40)
    edges = {}
    for r in zones.collect():
        if r.geometry is None:
            continue
        es = edges.setdefault(r.zone_id, [])
        for part in r.geometry:
            for ring in part:
                for a, b in zip(ring, ring[1:]):
                    es.append((a.x, a.y, b.x, b.y))
    return zones, edges


def sample_points(edges, n=400, seed=3):
    rnd = random.Random(seed)
    pts = []
    all_edges = [e for es in edges.values() for e in es]
    xs = [v for e in all_edges for v in (e[0], e[2])]
    ys = [v for e in all_edges for v in (e[1], e[3])]
    for _ in range(n):
        pts.append((rnd.uniform(min(xs), max(xs)), rnd.uniform(min(ys), max(ys))))
    for e in rnd.sample(all_edges, 150):
        pts.append((e[0], e[1]))  # a vertex: always on a ring
        pts.append(((e[0] + e[2]) / 2, (e[1] + e[3]) / 2))
    for _ in range(50):  # points on cell lines
        pts.append((float(rnd.randint(-170, 170)), rnd.uniform(-50, 70)))
        pts.append((rnd.uniform(-170, 170), float(rnd.randint(-50, 70))))
    return pts


@pytest.mark.parametrize("cell_size", [0.125, 0.5, 1.0, 3.0, 10.0])
def test_matches_brute_force(spark, layer, cell_size):
    zones, edges = layer
    pts = sample_points(edges)
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "pid int, lon double, lat double")
    index = sj.build_index(zones, cell_size)
    got = {
        (r.pid, m.zone_id): m.location
        for r in sj.locate(df, index).collect()
        for m in r.matches
    }
    want = {}
    for i, (x, y) in enumerate(pts):
        for zid, es in edges.items():
            loc = brute_location(es, x, y)
            if loc:
                want[(i, zid)] = loc
    assert got == want


def test_shuffle_join_path_equals_broadcast(spark, layer):
    zones, edges = layer
    pts = sample_points(edges, n=200, seed=9)
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "pid int, lon double, lat double")
    index = sj.build_index(zones, 1.0)
    a = sorted((r.pid, r.zone_id, r.on_boundary) for r in sj.join_intersects(df, index).collect())
    b = sorted((r.pid, r.zone_id, r.on_boundary) for r in sj.join_intersects(df, index, broadcast_bytes=0, rows_per_task=3).collect())
    assert a == b and len(a) > 0


def test_null_and_far_points_match_nothing(spark, layer):
    zones, _ = layer
    df = spark.createDataFrame(
        [(1, None, 1.0), (2, 1.0, None), (3, 1e300, 5.0), (4, -1e300, -1e300)], "pid int, lon double, lat double"
    )
    rows = sj.locate(df, sj.build_index(zones, 1.0)).collect()
    assert len(rows) == 4 and all(r.matches == [] for r in rows)


def test_saved_index_gives_same_matches(spark, layer, tmp_path):
    zones, edges = layer
    pts = sample_points(edges, n=100, seed=12)
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "pid int, lon double, lat double")
    built = sj.build_index(zones, 2.0)
    sj.save_index(built, str(tmp_path / "index"))
    loaded = sj.load_index(spark, str(tmp_path / "index"))
    assert (loaded.cell_size, loaded.entries, loaded.edges) == (2.0, built.entries, built.edges)
    a = sorted((r.pid, r.zone_id, r.on_boundary) for r in sj.join_intersects(df, built).collect())
    b = sorted((r.pid, r.zone_id, r.on_boundary) for r in sj.join_intersects(df, loaded).collect())
    assert a == b
