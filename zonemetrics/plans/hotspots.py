"""Density clusters of edit locations (core points linked within a distance, as in DBSCAN).

Repeated rows at one location are first collapsed into one weighted point, so
a location holding a large share of all rows is a single row from then on.
Locations are compared within tiles, which also get copies of what lies within
``eps`` of them; clusters are connected components of sub-cells holding core
locations within ``eps``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from zonemetrics.operators.graph import connected_components
from zonemetrics.plans import inputs
from zonemetrics.session import written
from zonemetrics.sources.points import in_range

EPS = 0.05
MIN_ROWS = 25


def weighted_points(points: DataFrame) -> DataFrame:
    """Distinct usable locations with their row counts (``w``)."""
    usable = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & in_range())
    return usable.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("w"))


SUBDIVISIONS = 2
# Ranges are widened by this much, and those taken without a test narrowed, so
# rounding can only send a location to the exact test, never misclassify it.
MARGIN = 1e-9
#: Side of a small tile in radii; so many of them in each direction are one tile unless it has more locations than ``CROWDED``.
SMALL_TILE_RADII = 8
TILE_PARTS = 8
CROWDED = 100_000
#: Pairs of locations compared at a time.
PAIRS = 2_000_000


def _with_subcell(df: DataFrame, side: float) -> DataFrame:
    s = F.lit(side)
    return df.withColumn("sx", F.floor(F.col("lon") / s)).withColumn("sy", F.floor(F.col("lat") / s))


def _in_tiles(points: DataFrame, eps: float) -> GroupedData:
    """Locations by tile: its own (``own``) and copies of all others within ``eps`` of it."""

    def cell(value: Column) -> Column:
        return F.floor(value / F.lit(eps * SMALL_TILE_RADII))

    def tile(number: Column) -> Column:
        return F.floor(number / TILE_PARTS)

    x, y, reach = F.col("lon"), F.col("lat"), eps + MARGIN
    # at most one row for every ``CROWDED`` locations
    counts = points.groupBy(tile(cell(x)).alias("tx"), tile(cell(y)).alias("ty")).count()
    crowded = F.broadcast(counts.where(F.col("count") > CROWDED).select("tx", "ty", F.lit(True).alias("crowded")))
    copies = points.select("*", F.explode(F.sequence(tile(cell(x - reach)), tile(cell(x + reach)))).alias("tx"))
    copies = copies.select("*", F.explode(F.sequence(tile(cell(y - reach)), tile(cell(y + reach)))).alias("ty")).join(crowded, ["tx", "ty"], "left")

    def parts(value: Column, number: str) -> Column:
        first = F.col(number) * TILE_PARTS
        within = F.sequence(F.greatest(cell(value - reach), first), F.least(cell(value + reach), first + TILE_PARTS - 1))
        return F.explode(F.when(F.col("crowded"), within).otherwise(F.array(F.lit(None).cast("long"))))

    copies = copies.select("*", parts(x, "tx").alias("px")).select("*", parts(y, "ty").alias("py"))
    in_part = F.coalesce((F.col("px") == cell(x)) & (F.col("py") == cell(y)), F.lit(True))
    own = (F.col("tx") == tile(cell(x))) & (F.col("ty") == tile(cell(y))) & in_part
    return copies.select(*points.columns, own.alias("own"), "tx", "ty", "px", "py").groupBy("tx", "ty", "px", "py")


def _expanded(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from ``first`` up to ``end`` with the row it belongs to."""
    sizes = np.maximum(end - first, 0)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[rows]


def _near(x: np.ndarray, y: np.ndarray, own: np.ndarray, eps: float) -> Iterator[tuple[np.ndarray, ...]]:
    """What lies within ``eps`` of the ``own`` locations, for locations sorted by column of sub-cells, then ``y``.

    Yields ``at, first, end, one, other``: all from ``first`` up to ``end`` are
    near the location ``at``, and so is ``other`` to ``one``.  Only the ends of a
    column's stretch are compared one by one.
    """
    side = eps / SUBDIVISIONS
    column = np.floor(x / side)
    key = (column - column[0]) * 1000 + y  # latitudes span less than 1000
    for step in range(-SUBDIVISIONS - 1, SUBDIVISIONS + 2):
        left = (column[own] + step) * side
        nearest = np.maximum(0, np.maximum(left - x[own], x[own] - left - side) - MARGIN)
        farthest = np.maximum(np.abs(x[own] - left), np.abs(x[own] - left - side)) + MARGIN
        base = key[own] + step * 1000
        outer = np.sqrt(np.maximum(eps * eps - nearest**2, 0)) + MARGIN
        inner = np.sqrt(np.maximum(eps * eps - farthest**2, 0)) - MARGIN
        low, high = np.searchsorted(key, base - outer), np.searchsorted(key, base + outer, "right")
        first = np.where(inner > 0, np.searchsorted(key, base - inner), high)
        end = np.where(inner > 0, np.searchsorted(key, base + inner, "right"), high)
        turn = np.cumsum(first - low + high - end) // PAIRS
        for rows in np.split(np.arange(len(own)), np.flatnonzero(np.diff(turn)) + 1):
            before, after = _expanded(low[rows], first[rows]), _expanded(end[rows], high[rows])
            one, other = own[rows][np.concatenate([before[0], after[0]])], np.concatenate([before[1], after[1]])
            near = (x[one] - x[other]) ** 2 + (y[one] - y[other]) ** 2 <= eps * eps
            yield own[rows], first[rows], end[rows], one[near], other[near]


def _by_column(tile: pd.DataFrame, side: float) -> pd.DataFrame:
    return tile.iloc[np.lexsort((tile["lat"], np.floor(tile["lon"] / side)))]


def neighbour_weights(pts: DataFrame, eps: float) -> DataFrame:
    """Rows within ``eps`` of every distinct location (its own rows included).

    Every location is sent to its tile and the few tiles within ``eps``, so what
    is moved grows with the locations and not with their neighbours.
    """

    def count(tile: pd.DataFrame) -> pd.DataFrame:
        tile = _by_column(tile, eps / SUBDIVISIONS)
        weights, found = tile["w"].to_numpy(), np.zeros(len(tile), dtype=np.int64)
        total = np.concatenate([[0], np.cumsum(weights)])
        for at, first, end, one, other in _near(tile["lon"].to_numpy(), tile["lat"].to_numpy(), np.flatnonzero(tile["own"]), eps):
            found[at] += total[end] - total[first]
            np.add.at(found, one, weights[other])
        return tile.assign(neighbours=found).loc[tile["own"], ["lon", "lat", "neighbours"]]

    return _in_tiles(pts.select("lon", "lat", "w"), eps).applyInPandas(count, "lon double, lat double, neighbours long")


def core_links(core: DataFrame, eps: float) -> DataFrame:
    """Edges between sub-cells holding core locations that lie within ``eps`` of each other.

    Sub-cells are small enough (diagonal below ``eps``) that all core
    locations of one sub-cell are linked, so each becomes one vertex.
    """
    side = eps / SUBDIVISIONS

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        tile = _by_column(tile, side)
        cells = tile[["sx", "sy"]].to_numpy()
        number = np.concatenate([[0], np.cumsum((np.diff(cells, axis=0) != 0).any(axis=1))])  # sub-cells in the same order
        cells, links = cells[np.flatnonzero(np.diff(number, prepend=-1))], [np.empty((0, 2), dtype=np.int64)]
        for at, first, end, one, other in _near(tile["lon"].to_numpy(), tile["lat"].to_numpy(), np.flatnonzero(tile["own"]), eps):
            at, first, end = (v[end > first] for v in (at, first, end))
            rows, reached = _expanded(number[first], number[end - 1] + 1)
            pairs = np.concatenate([np.stack([number[at][rows], reached], 1), np.stack([number[one], number[other]], 1)])
            links.append(np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0))
        src, dst = np.unique(np.concatenate(links), axis=0).T
        return pd.DataFrame({"ax": cells[src, 0], "ay": cells[src, 1], "qx": cells[dst, 0], "qy": cells[dst, 1]})

    links = _in_tiles(_with_subcell(core.select("lon", "lat"), side), eps).applyInPandas(link, "ax long, ay long, qx long, qy long")
    return links.select(
        F.struct(F.col("ax").alias("x"), F.col("ay").alias("y")).alias("src"),
        F.struct(F.col("qx").alias("x"), F.col("qy").alias("y")).alias("dst"),
    )


def hotspots(points: DataFrame, eps: float = EPS, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row per core location: its cluster's smallest (lon, lat) core location and its neighbour rows."""
    pts = weighted_points(points).persist()
    core = written(neighbour_weights(pts, eps).where(F.col("neighbours") >= min_rows), "core")
    side = eps / SUBDIVISIONS
    core_cells = _with_subcell(core, side).select(
        "lon", "lat", "neighbours", F.struct(F.col("sx").alias("x"), F.col("sy").alias("y")).alias("cell")
    )
    vertices = core_cells.select(F.col("cell").alias("id")).distinct()
    comp = connected_components(vertices, core_links(core.select("lon", "lat"), eps))
    labelled = core_cells.join(comp.withColumnRenamed("id", "cell"), "cell")
    first = labelled.groupBy("component").agg(F.min(F.struct("lon", "lat")).alias("rep"))
    return labelled.join(first, "component").select(
        "lon",
        "lat",
        F.col("rep.lon").alias("cluster_lon"),
        F.col("rep.lat").alias("cluster_lat"),
        F.col("neighbours").cast("long").alias("neighbours"),
    )


def hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspots(inputs.points(spark, tables_dir))
