"""Export files with their columns in any order and number, and reports that keep their text."""

import csv

import pytest
from zonemetrics.streaming.deliveries import delivered_points, load_deliveries, rejected_files


def _write(path, header, *records):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *records])
    return str(path)


@pytest.fixture
def bucket(tmp_path):
    """Made-up export files."""
    many = [f"extra{i}" for i in range(40)]
    return tmp_path / "bucket", [
        _write(tmp_path / "bucket/2020-01-01/plain.csv", ["feature_id", "lat", "lon", "user"], [1, " 1.5", "2.5", "NA"]),
        _write(tmp_path / "bucket/2020-01-01/with space.csv", [*many, "user", "lon", "lat"], [*["x"] * 40, 'a "b"\nc', "4", "3"]),
        _write(tmp_path / "bucket/2020-01-01/header only.csv", ["lat", "lon"]),
    ]


def test_deliveries_load_once(spark, tmp_path):
    header = "﻿user,x,timestamp,lat,lon,building_or_hwy\r\n"
    rows = [("d/a.csv", header + 'NA,1,t, 1.0,,"b ""q"", r"\r\nNA,1,t, 1.0,,x'), ("d/b.csv", "lat,lon\n1,2\n"), ("d/c.csv", header)]
    table = spark.createDataFrame(rows, "key string, content string").selectExpr("key", "timestamp'2020-01-01' as last_modified", "content")
    deliveries, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    table.write.parquet(deliveries)
    for _ in range(2):
        load_deliveries(spark, deliveries, out, checkpoint)
        found = sorted(tuple(r) for r in delivered_points(spark, out).collect())
        assert found == [("d/a.csv", " 1.0", None, 'b "q", r', "NA", "t"), ("d/a.csv", " 1.0", None, "x", "NA", "t")]
        assert [tuple(r) for r in rejected_files(spark, out).collect()] == [("d/b.csv", ["building_or_hwy", "user", "timestamp"])]


def test_sample_is_the_same_for_any_partitions(spark, small_tables, monkeypatch):
    from zonemetrics.plans import contributors

    whole = contributors.named_intersects
    samples = []
    for partitions in (1, 7):
        monkeypatch.setattr(contributors, "named_intersects", lambda *a, n=partitions: whole(*a).repartition(n))
        samples.append(sorted(tuple(r) for r in contributors.sample_rows_per_zone(spark, small_tables, per_name=5).collect()))
    assert samples[0] == samples[1] and samples[0]
