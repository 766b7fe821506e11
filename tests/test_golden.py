"""The three report families on a hand-checked layer: borders, holes, overlaps, repeated names."""

import pytest

from golden import EXPECTED_FIRST_MATCH, EXPECTED_MONTHLY, EXPECTED_TOTALS, write_tables
from zonemetrics.plans import reports, spatial


@pytest.fixture(scope="module", params=[False, True], ids=["clockwise", "reversed"])
def golden_dir(spark, tmp_path_factory, request):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), reverse=request.param)


def test_monthly_zone_metrics(spark, golden_dir):
    got = {
        (r.country_name, str(r.datetime)): (r.unique_users, r.building_count, r.highway_count)
        for r in reports.monthly_zone_metrics(spark, golden_dir).collect()
    }
    assert got == EXPECTED_MONTHLY


def test_monthly_metrics_from_parts_equals_fused(spark, golden_dir):
    parts = sorted(tuple(r) for r in reports.monthly_metrics_from_parts(spark, golden_dir).collect())
    fused = sorted(tuple(r) for r in reports.monthly_zone_metrics(spark, golden_dir).collect())
    assert parts == fused


def test_zone_totals(spark, golden_dir):
    rows = reports.zone_totals(spark, golden_dir).collect()
    assert {r.zone_id: (r.building_count, r.highway_count) for r in rows} == EXPECTED_TOTALS
    assert [r.country_name for r in sorted(rows, key=lambda r: r.zone_id)][4] == "Alpha"


def test_zone_feature_counts(spark, golden_dir):
    rows = reports.zone_feature_counts(spark, golden_dir).collect()
    assert {r.zone_id: r.feature_count for r in rows} == EXPECTED_FIRST_MATCH


def test_join_families_nest(spark, golden_dir):
    def keys(df):
        return sorted((r.feature_id, r.zone_id) for r in df.collect())

    inter = spatial.join_intersects(spark, golden_dir)
    cont = keys(spatial.join_contains(spark, golden_dir))
    first = keys(spatial.join_first_match(spark, golden_dir))
    on_border = sorted((r.feature_id, r.zone_id) for r in inter.collect() if r.on_boundary)
    assert on_border == [(4, 0), (4, 1), (6, 0)]
    assert set(first) <= set(cont) <= set(keys(inter))
    assert len({f for f, _ in first}) == len(first)
    # point 9 lies in Beta and Overlap; its first match is Beta
    assert (9, 1) in first and (9, 3) in cont and (9, 3) not in first
