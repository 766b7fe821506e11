"""Shared inputs of the table-driven jobs: typed points, the zone index, zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.operators.spatial_join import ZoneIndex, build_index, spread, zone_attributes
from zonemetrics.operators.zones import choose_cell_size
from zonemetrics.sources import tables
from zonemetrics.sources.points import typed_points


def points(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None, scan: bool = True) -> DataFrame:
    """Typed points of all export rows (or of the given rows).

    ``scan`` says the rows are a plain (possibly filtered) table scan, which
    may then be spread over all cores for the exact tests; pass ``False`` for
    rows that already went through a shuffle or a join.
    """
    pts = typed_points(tables.map_features(spark, tables_dir) if rows is None else rows)
    return spread(pts) if scan else pts


def layer(spark: SparkSession, tables_dir: str, name: str = "zones") -> DataFrame:
    return tables.read_table(spark, tables_dir, name)


_INDEXES: dict[tuple[str, str, str, float], ZoneIndex] = {}


def index(spark: SparkSession, tables_dir: str, name: str = "zones", cell_size: float | None = None) -> ZoneIndex:
    """The grid index of a boundary layer, built once per session, layer and cell size.

    Without a cell size, one suited to the layer's detail is chosen
    (:func:`zonemetrics.operators.zones.choose_cell_size`).  The index is
    persisted in the session; jobs of the same session reuse it.  Call
    :func:`forget_indexes` after replacing a layer's files in place.
    """
    key = (spark.sparkContext.applicationId, tables_dir, name, cell_size)
    if key not in _INDEXES:
        zones = layer(spark, tables_dir, name)
        size = choose_cell_size(zones) if cell_size is None else float(cell_size)
        _INDEXES[key] = build_index(zones, size)
    return _INDEXES[key]


def forget_indexes() -> None:
    """Drop the remembered indexes and their cached data."""
    for idx in _INDEXES.values():
        idx.cells.unpersist()
    _INDEXES.clear()


def with_names(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach ``country_name`` (and ``region``) to pairs by a broadcast lookup on zone_id."""
    attrs = zone_attributes(zones).select("zone_id", F.col("country_na").alias("country_name"), "region")
    return pairs.join(attrs, "zone_id")
