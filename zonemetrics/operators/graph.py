"""Connected components of an edge list by alternating star contractions.

Every round points each vertex's larger neighbours, then its smaller ones, at
the smallest vertex around it.  Chains halve instead of moving one step a
round, so the number of rounds grows with the logarithm of a component's size
and needs no limit.  Each round is two aggregations and joins; its edges are
written to the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.session import written


def _large_star(links: DataFrame) -> DataFrame:
    """Every vertex's larger neighbours, pointed at the smallest vertex around it."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
    return (
        both.join(lowest, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Every vertex and its smaller neighbours, pointed at the smallest of them."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("root"))
    moved = links.join(lowest, "src").where(F.col("dst") != F.col("root")).select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.unionByName(lowest.withColumnRenamed("root", "dst")).distinct()


def star_roots(edges: DataFrame) -> DataFrame:
    """``src, dst`` for every linked vertex but the smallest of its component, which is ``dst``.

    ``edges``: columns ``src``, ``dst`` of one orderable type, in either direction.
    """
    ends = edges.where(F.col("src") != F.col("dst"))
    links = written(ends.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before or state[0] == 0:
            return links
        before = state
        links = written(_small_star(_large_star(links)), "links")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest vertex id) of every vertex.

    ``vertices``: column ``id``; ``edges``: columns ``src``, ``dst`` (either
    direction).  Returns ``id, component``.
    """
    roots = star_roots(edges).select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return vertices.select("id").join(roots, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
