"""Property checks: the grid join equals the brute-force rule whatever the shapes, cell size or partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_geometry import brute_location
from zonemetrics.operators import spatial_join as sj

ZONE_SCHEMA = (
    "zone_id int, country_na string, properties map<string,string>, "
    "geometry array<array<array<struct<x:double,y:double>>>>"
)

quarter = st.integers(min_value=-40, max_value=40).map(lambda v: v / 4.0)


@st.composite
def polygon(draw):
    n = draw(st.integers(min_value=3, max_value=7))
    pts = [(draw(quarter), draw(quarter)) for _ in range(n)]
    return pts + [pts[0]]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    shapes=st.lists(polygon(), min_size=1, max_size=4),
    points=st.lists(st.tuples(quarter, quarter), min_size=1, max_size=60),
    cell=st.sampled_from([0.25, 1.0, 2.5]),
    parts=st.integers(min_value=1, max_value=7),
)
def test_grid_join_equals_rule(spark, shapes, points, cell, parts):
    # Made-up self-intersecting rings are allowed: the even-odd rule still defines the answer.
    zones = spark.createDataFrame(
        [(i, f"z{i}", {"COUNTRY_NA": f"z{i}"}, [[[{"x": x, "y": y} for x, y in ring]]]) for i, ring in enumerate(shapes)],
        ZONE_SCHEMA,
    )
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "pid int, lon double, lat double")
    got = {
        (r.pid, m.zone_id): m.location
        for r in sj.locate(df.repartition(parts), sj.build_index(zones, cell)).collect()
        for m in r.matches
    }
    want = {}
    for i, (x, y) in enumerate(points):
        for z, ring in enumerate(shapes):
            loc = brute_location([(a[0], a[1], b[0], b[1]) for a, b in zip(ring, ring[1:])], x, y)
            if loc:
                want[(i, z)] = loc
    assert got == want
