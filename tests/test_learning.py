"""Learning jobs checked against held-out data or a brute-force computation."""

import numpy as np
from pyspark.sql import functions as F

from zonemetrics.plans import learning
from zonemetrics.sources import tables


def test_category_model_held_out_accuracy(spark, data_root):
    rows = tables.map_features(spark, f"{data_root}/sf0.01").select(
        F.col("building_or_hwy").alias("category"), "tags"
    )
    labelled = rows.where(F.col("category").isin("building", "highway") & F.col("tags").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = learning.category_model(train)
    scored = learning.predict_category(model, test).collect()
    accuracy = sum(r.predicted_category == r.category for r in scored) / len(scored)
    assert accuracy > 0.95


def test_forecast_equals_least_squares(spark):
    rows = [("A", "2016-01-31", 4), ("A", "2016-02-29", 6), ("A", "2016-04-30", 12), ("B", "2016-03-31", 5)]
    df = spark.createDataFrame(rows, "country_name string, d string, building long").select(
        "country_name", F.to_date("d").alias("datetime"), "building"
    )
    out = {r.country_name: r for r in learning.forecast_next_month(df, ["building"]).collect()}
    t = np.array([0, 1, 2, 3.0])
    y = np.array([4, 6, 0, 12.0])  # March has no rows and counts as zero
    slope, icpt = np.polyfit(t, y, 1)
    assert abs(out["A"].building_forecast - max(0.0, icpt + slope * 4)) < 1e-9
    assert str(out["A"].forecast_month) == "2016-05-31" and out["A"].history_months == 4
    assert out["B"].building_forecast == 5.0 and str(out["B"].forecast_month) == "2016-04-30"


def test_kmeans_centres_are_cluster_means(spark):
    rnd = np.random.default_rng(5)
    blobs = [(10, 10), (-40, 20), (100, -30)]
    pts = [(float(x + rnd.normal(0, 0.5)), float(y + rnd.normal(0, 0.5))) for x, y in blobs for _ in range(50)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    out = learning.activity_centres(df, k=3, seed=1).collect()
    assert sorted(r.rows for r in out) == [50, 50, 50]
    for r in out:
        members = np.array([p for p in pts if min(blobs, key=lambda b: (b[0] - p[0]) ** 2 + (b[1] - p[1]) ** 2)
                            == min(blobs, key=lambda b: (b[0] - r.lon) ** 2 + (b[1] - r.lat) ** 2)])
        assert np.allclose(members.mean(axis=0), [r.lon, r.lat], atol=1e-6)
