"""Approximate jobs stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from zonemetrics.plans import contributors, reports
from zonemetrics.sources import tables


def test_approx_unique_users_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {(r.country_name, r.datetime): r.unique_users for r in reports.monthly_unique_users(spark, d).collect()}
    approx = {(r.country_name, r.datetime): r.approx_unique_users for r in contributors.approx_monthly_unique_users(spark, d).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_heavy_hitters(spark, data_root):
    d = f"{data_root}/sf0.01"
    counts = {r.user: r.n for r in tables.map_features(spark, d).where(F.col("user").isNotNull())
              .groupBy("user").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r.user_id: r.features for r in contributors.approx_top_contributors(spark, d).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[u] >= 0.005 * n and abs(f - counts[u]) <= 0.001 * n for u, f in got.items())


def test_quantiles_rank_bound(spark, data_root):
    d = f"{data_root}/sf0.01"
    per_user = sorted(r.n for r in tables.map_features(spark, d).where(F.col("user").isNotNull())
                      .groupBy("user").agg(F.count(F.lit(1)).alias("n")).collect())
    m = len(per_user)
    for r in contributors.approx_rows_per_user_quantiles(spark, d).collect():
        lo = sum(v < r.rows_at_q for v in per_user) / m
        hi = sum(v <= r.rows_at_q for v in per_user) / m
        assert lo - 0.01 <= r.q <= hi + 0.01


def test_sample_sizes_and_membership(spark, data_root):
    d = f"{data_root}/sf0.01"
    pairs = reports.named_intersects(spark, d).where(F.col("country_name").isNotNull())
    sizes = {r.country_name: r.n for r in pairs.groupBy("country_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = contributors.sample_rows_per_zone(spark, d).collect()
    got = {}
    for r in sample:
        got[r.country_name] = got.get(r.country_name, 0) + 1
    assert got == {k: min(100, v) for k, v in sizes.items()}
    again = sorted(tuple(r) for r in contributors.sample_rows_per_zone(spark, d).collect())
    assert again == sorted(tuple(r) for r in sample)
