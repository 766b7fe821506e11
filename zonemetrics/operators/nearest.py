"""Nearest boundary record of points that lie in none.

A grid cell's points can only be nearest to few edges: if the edge nearest to
the cell's centre is ``d`` away, and no point of the cell is more than ``h`` from
the centre, then every point's nearest edge is at most ``d + 2 h`` from the
centre.  These candidates are found once per cell that holds points, at whatever
distance they are, and only they are measured exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.operators.zones import zone_edges

#: Records this close to the least distance, in degrees, count as equally near.
TIE = 1e-9
CELL_SIZE = 0.5
#: Edges sent to every task at once (40 bytes each); larger layers take several passes.
EDGES_AT_ONCE = 2_000_000


def edge_distances(edges: np.ndarray, x: float | np.ndarray, y: float | np.ndarray) -> np.ndarray:
    """Distance of points to segments (rows ``x1, y1, x2, y2``); arrays are broadcast against each other."""
    x1, y1, x2, y2 = edges.T
    dx, dy = x2 - x1, y2 - y1
    length = dx * dx + dy * dy
    along = ((x - x1) * dx + (y - y1) * dy) / np.where(length > 0, length, 1)
    along = np.clip(along, 0, 1)
    return np.hypot(x - (x1 + along * dx), y - (y1 + along * dy))


def _nearest_in(points: DataFrame, zone_ids: np.ndarray, edges: np.ndarray, cell_size: float) -> DataFrame:
    """Every point's records at most ``TIE`` farther than the nearest of these edges."""
    shared = points.sparkSession.sparkContext.broadcast((zone_ids, edges))
    reach = cell_size * math.sqrt(2) + 2 * TIE

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, segments = shared.value
        cell, near = None, np.empty(0, dtype=int)
        for batch in batches:
            found = []
            for key, group in batch.groupby(["cell_x", "cell_y"], sort=False):
                if key != cell:  # a cell's points come together
                    from_centre = edge_distances(segments, (key[0] + 0.5) * cell_size, (key[1] + 0.5) * cell_size)
                    cell, near = key, np.flatnonzero(from_centre <= from_centre.min() * (1 + 1e-12) + reach)
                for at in range(0, len(group), 1 + 1_000_000 // len(near)):
                    some = group.iloc[at : at + 1 + 1_000_000 // len(near)]
                    away = edge_distances(segments[near], some["lon"].to_numpy()[:, None], some["lat"].to_numpy()[:, None])
                    point, edge = np.nonzero(away <= away.min(axis=1, keepdims=True) + TIE)
                    found.append(pd.DataFrame({"lon": some["lon"].to_numpy()[point], "lat": some["lat"].to_numpy()[point], "zone_id": ids[near[edge]], "distance": away[point, edge]}))
            if found:
                yield pd.concat(found).groupby(["lon", "lat", "zone_id"], as_index=False, sort=False)["distance"].min()

    return points.mapInPandas(find, "lon double, lat double, zone_id int, distance double")


def nearest_zones(points: DataFrame, zones: DataFrame, cell_size: float = CELL_SIZE, edges_at_once: int = EDGES_AT_ONCE) -> DataFrame:
    """``lon, lat, zone_id, distance`` of the boundary record nearest to each distinct point, at any distance.

    The distance is planar, in degrees, to any edge of any ring, without wrapping
    at 180 degrees.  Of records within ``TIE`` of the least distance the
    smallest id is taken.  ``points`` has ``lon, lat`` without nulls, each
    point once; without any edges the result is empty.
    """
    edges = zone_edges(zones).select("zone_id", "x1", "y1", "x2", "y2").persist()
    passes = -(-edges.count() // edges_at_once)
    cells = [F.floor(F.col(c) / cell_size).alias(name) for c, name in (("lon", "cell_x"), ("lat", "cell_y"))]
    # ranges keep a cell's points together and still divide a crowded cell
    ordered = points.select("lon", "lat", *cells).repartitionByRange("cell_x", "cell_y", "lon", "lat").sortWithinPartitions("cell_x", "cell_y")
    found = points.sparkSession.createDataFrame([], "lon double, lat double, zone_id int, distance double")
    for turn in range(passes):
        part = edges.where(F.pmod(F.xxhash64("x1", "y1", "x2", "y2"), F.lit(passes)) == turn).toPandas()
        if len(part):
            found = found.unionByName(_nearest_in(ordered, part["zone_id"].to_numpy(), part[["x1", "y1", "x2", "y2"]].to_numpy(), cell_size))
    edges.unpersist()
    near = found.groupBy("lon", "lat").agg(F.min("distance").alias("distance"), F.collect_set(F.struct("zone_id", F.col("distance").alias("away"))).alias("near"))
    tied = F.filter("near", lambda n: n["away"] <= F.col("distance") + TIE)
    return near.select("lon", "lat", F.array_min(F.transform(tied, lambda n: n["zone_id"])).alias("zone_id"), "distance")
