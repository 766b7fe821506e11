"""Declared coordinate systems are compared while a join is planned."""

import pytest

from golden import ZONE_SCHEMA, zone_rows
from zonemetrics.functions.geometry import CrsMismatch, with_crs
from zonemetrics.operators.spatial_join import build_index, join_intersects, load_index, save_index


@pytest.fixture(scope="module")
def layer(spark):
    return spark.createDataFrame(zone_rows(), ZONE_SCHEMA)


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame([(1, 1.0, 1.0), (2, 15.0, 5.0)], "id int, lon double, lat double")


def test_equal_systems_join_and_different_ones_do_not(spark, layer, points, tmp_path):
    index = build_index(with_crs(layer, ("geometry",), "EPSG:4326"))
    save_index(index, str(tmp_path / "index"))
    for known in (index, load_index(spark, str(tmp_path / "index"))):
        assert {(r.id, r.zone_id) for r in join_intersects(with_crs(points, crs="epsg:4326"), known).collect()} == {(1, 0), (2, 1)}
        with pytest.raises(CrsMismatch, match="lon in EPSG:3857.*boundaries in EPSG:4326"):
            join_intersects(with_crs(points, crs="EPSG:3857"), known)


def test_labels_of_one_point_must_agree(layer, points):
    with pytest.raises(CrsMismatch):
        join_intersects(with_crs(with_crs(points, ("lon",), "EPSG:4326"), ("lat",), "EPSG:3857"), build_index(layer))


def test_inputs_without_a_label_join(layer, points):
    assert join_intersects(with_crs(points, crs="EPSG:3857"), build_index(layer)).count() == 2
