"""Extracts of made-up countries whose names make poor folder names."""

from zonemetrics.operators.spatial_join import build_index
from zonemetrics.plans.extracts import read_extract, rows_by_country, write_extracts


def _square(x, size=2.0):
    return [[[{"x": x, "y": 0.0}, {"x": x, "y": size}, {"x": x + size, "y": size}, {"x": x + size, "y": 0.0}, {"x": x, "y": 0.0}]]]


def test_extracts_are_separate_and_replaced(spark, tmp_path):
    names = ["", "007", "A/B", "a/b", "A/B", None]
    zones = [(i, name, {"REGION": ""}, _square(3.0 * i)) for i, name in enumerate(names)] + [(6, "A/B", {}, _square(6.0))]
    schema = "zone_id int, country_na string, properties map<string,string>, geometry array<array<array<struct<x:double,y:double>>>>"
    layer = spark.createDataFrame(zones, schema)
    edits = [(i, str(3 * i + 1), " 1.0") for i in range(6)] + [(2, "7", " 1.0"), (9, "n/a", "1")]
    rows = spark.createDataFrame(edits, "feature_id long, lon string, lat string")
    root = f"{tmp_path}/extracts"
    held = rows_by_country(rows, layer, build_index(layer, 1.0))
    write_extracts(spark, held, root)
    write_extracts(spark, held, root)
    found = sorted(tuple(r) for r in read_extract(spark, root).collect())
    assert found == sorted([("", *edits[0]), ("007", *edits[1]), ("A/B", *edits[2]), ("A/B", *edits[2]), ("a/b", *edits[3]), ("A/B", *edits[4])])
    assert [tuple(r) for r in read_extract(spark, root, "a/b").collect()] == [("a/b", *edits[3])]
    write_extracts(spark, held.where("country_name = '007'"), root)
    assert [tuple(r) for r in read_extract(spark, root).collect()] == [("007", *edits[1])]
