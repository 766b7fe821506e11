"""Small operators: point and polygon constructors, partial count merging, listing order, CRS labels."""

import datetime as dt

from pyspark.sql import functions as F

from zonemetrics.functions.geometry import crs_of, geometry_from_geojson, make_point, polygon_area, with_crs
from zonemetrics.operators import metrics as M
from zonemetrics.operators import snapshots as S
from zonemetrics.operators import spatial_join as sj


def test_geojson_and_area(spark):
    texts = [
        '{"type":"Polygon","coordinates":[[[0,0],[0,10],[10,10],[10,0],[0,0]],[[4,4],[6,4],[6,6],[4,6],[4,4]]]}',
        '{"type":"MultiPolygon","coordinates":[[[[30,0],[30,2],[32,2],[32,0],[30,0]]],[[[34,0],[34,2],[36,2],[36,0],[34,0]]]]}',
        '{"type":"Point","coordinates":[1,2]}',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(geometry_from_geojson("t").alias("g"))
    rows = df.select(F.size("g").alias("parts"), polygon_area(F.col("g")).alias("a")).collect()
    assert [(r.parts, r.a) for r in rows[:2]] == [(1, 96.0), (2, 8.0)]
    assert rows[2].parts in (-1, None)


def test_make_point_and_crs(spark):
    df = with_crs(spark.createDataFrame([(1.5, -2.0)], "lon double, lat double"))
    assert crs_of(df) == "EPSG:4326"
    assert df.select(make_point().alias("p")).first().p.asDict() == {"x": 1.5, "y": -2.0}


def test_index_has_no_more_partitions_than_its_size_needs(spark, small_tables):
    cells = sj.build_index(spark.read.parquet(f"{small_tables}/zones.parquet"), 5.0).cells
    dealt = cells.repartition(40)
    packed = sj._packed(sj.ZoneIndex(dealt.persist(), 5.0, entries=100, edges=100)).cells
    assert (cells.rdd.getNumPartitions(), packed.rdd.getNumPartitions()) == (1, 1)
    assert packed.count() == cells.count() > 0


def test_merge_counts(spark):
    parts = spark.createDataFrame([("a", 1, 2), ("b", 1, 3), ("a", 2, 5)], "f string, zone_id int, n long")
    got = {r.zone_id: r.n for r in M.merge_counts(parts, ["zone_id"], ["n"]).collect()}
    assert got == {1: 5, 2: 5}


def test_recency_ties_and_snapshot_choice(spark):
    t = dt.datetime(2018, 4, 1, 9, 0, 0)
    listing = spark.createDataFrame(
        [
            ("2018-03-12/a.csv", dt.datetime(2018, 3, 12, 10, 0, 0), 5),
            ("2018-03-12/sub/b.csv", dt.datetime(2018, 3, 12, 10, 5, 0), 5),
            ("2018-03-12/c.CSV", dt.datetime(2018, 3, 12, 10, 6, 0), 5),
            ("2018-04-01/e.csv", t, 5),
            ("2018-04-01/d.csv", t.replace(microsecond=500000), 5),
            ("2018-03-12/a.csv.metadata", dt.datetime(2018, 4, 2, 8, 0, 0), 1),
        ],
        "key string, last_modified timestamp, size_bytes bigint",
    )
    assert S.latest_file(listing).first().key == "2018-04-01/d.csv"
    assert S.latest_snapshot_name(listing) == "2018-03-12"
    keys = sorted(r.key for r in S.snapshot_csv_keys(listing).collect())
    assert keys == ["2018-03-12/a.csv", "2018-03-12/sub/b.csv"]
    ranks = {r.key: r.rank for r in S.sort_by_recency(listing).collect()}
    assert ranks["2018-04-01/d.csv"] == 2 and ranks["2018-04-01/e.csv"] == 3


def test_missing_keys_fail_unless_skipped(spark, small_tables):
    import pytest

    from zonemetrics.plans import reports

    keys = reports.second_newest_folder_keys(spark, small_tables)
    with pytest.raises(FileNotFoundError, match="absent/none.csv"):
        reports.zone_totals_for_keys_from(spark, small_tables, keys + ["absent/none.csv"])
    totals, absent = reports.zone_totals_for_keys_from(spark, small_tables, keys + ["absent/none.csv"], missing="skip")
    assert absent == ["absent/none.csv"]
    plain, none_missing = reports.zone_totals_for_keys_from(spark, small_tables, keys)
    assert none_missing == [] and sorted(tuple(r) for r in totals.collect()) == sorted(tuple(r) for r in plain.collect())
