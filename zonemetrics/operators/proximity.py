"""Locations within a distance of each other, joined on grid cells.

Distances are planar, in degrees, without wrapping at 180.  Coordinates come
from decimal text, so a distance that is exactly the limit on paper may differ
from it by binary rounding; ``ROUNDING`` keeps such pairs in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDING = 1e-12
#: Side of the grid cells, in units of the distance: each box is copied to 2.25 cells on average.
CELL_DISTANCES = 4
#: Parts of the distance that a cluster of locations is wide.
CLUSTER_PARTS = 16


def _cells(low: str, high: str, distance: float) -> Column:
    """Numbers of the grid cells that an extent, widened by the distance, touches."""
    side, reach = distance * CELL_DISTANCES, distance * (1 + 1e-6)
    return F.explode(F.sequence(F.floor((F.col(low) - reach) / side), F.floor((F.col(high) + reach) / side)))


def boxes_in_reach(places: DataFrame, boxes: DataFrame, distance: float) -> DataFrame:
    """Places (``lon``, ``lat``) with every box (``x0, x1, y0, y1``) at most ``distance`` away.

    ``wholly`` tells whether all of the box is that near.
    """
    side = distance * CELL_DISTANCES
    homes = places.withColumn("_cx", F.floor(F.col("lon") / side)).withColumn("_cy", F.floor(F.col("lat") / side))
    copies = boxes.withColumn("_cx", _cells("x0", "x1", distance)).withColumn("_cy", _cells("y0", "y1", distance))
    nearest = F.hypot(F.greatest(F.lit(0.0), F.col("x0") - F.col("lon"), F.col("lon") - F.col("x1")), F.greatest(F.lit(0.0), F.col("y0") - F.col("lat"), F.col("lat") - F.col("y1")))
    farthest = F.hypot(F.greatest(F.abs(F.col("lon") - F.col("x0")), F.abs(F.col("lon") - F.col("x1"))), F.greatest(F.abs(F.col("lat") - F.col("y0")), F.abs(F.col("lat") - F.col("y1"))))
    met = homes.join(copies, ["_cx", "_cy"]).where(nearest <= distance + ROUNDING)
    return met.withColumn("wholly", farthest <= distance + ROUNDING).drop("_cx", "_cy")


def as_boxes(places: DataFrame) -> DataFrame:
    """Locations as boxes without width."""
    return places.withColumnsRenamed({"lon": "x0", "lat": "y0"}).withColumn("x1", F.col("x0")).withColumn("y1", F.col("y0"))


def places_near(places: DataFrame, others: DataFrame, distance: float) -> DataFrame:
    """The distinct ``places`` (``lon``, ``lat``) that have one of ``others`` at most ``distance`` away.

    Others are first seen as small clusters with their extents.  A cluster that
    is near as a whole settles a place; only places that no cluster settles are
    compared with single locations, and only in clusters that lie across the
    limit.  Dense areas thus never meet location by location.
    """
    width = distance / CLUSTER_PARTS
    cluster = [F.floor(F.col("lon") / width).alias("kx"), F.floor(F.col("lat") / width).alias("ky")]
    others = others.select("lon", "lat", *cluster).distinct()
    extents = [F.min("lon").alias("x0"), F.max("lon").alias("x1"), F.min("lat").alias("y0"), F.max("lat").alias("y1")]
    clusters = others.groupBy("kx", "ky").agg(*extents)

    met = boxes_in_reach(places.select("lon", "lat").distinct(), clusters, distance)
    settled = met.groupBy("lon", "lat").agg(F.max("wholly").alias("settled"), F.collect_list(F.when(~F.col("wholly"), F.struct("kx", "ky"))).alias("open"))  # at most the clusters around one place
    sure = settled.where("settled").select("lon", "lat")
    single = settled.where("not settled").select("lon", "lat", F.inline("open"))
    members = others.select("kx", "ky", F.col("lon").alias("x"), F.col("lat").alias("y"))
    close = F.hypot(F.col("lon") - F.col("x"), F.col("lat") - F.col("y")) <= distance + ROUNDING
    return sure.unionByName(single.join(members, ["kx", "ky"]).where(close).select("lon", "lat").distinct())
