"""Exact k-means over integer vectors, with Ptolemaic lower bounds.

For a vector, a centroid and two pivots, Ptolemy's inequality says that the
product of the distances vector-centroid and pivot-pivot is at least the
difference of the products of the other two opposite sides.  The distances of
all vectors to a few fixed pivots are stored once, so every round has lower bounds
for all centroids without looking at the vectors' components.  Bounds are rounded
down; only centroids that can still be the nearest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.session import written

PIVOT_PAIRS = 6
ROWS_AT_ONCE = 4_096
#: Larger components could make squared distances overflow 64 bits.
LARGEST_COMPONENT = 1 << 27
#: Relative error, far above that of the few floating-point steps in a bound.
ROUNDING = 2.0**-46


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distance of every row to one point."""
    gaps = points - centre
    return np.einsum("ij,ij->i", gaps, gaps)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every point (row) to every pivot (column)."""
    return np.stack([np.sqrt(squared_distances(points, pivot)) for pivot in pivots], axis=1)


class NearestCentroid:
    """Finds each vector's nearest centroid; the first of equally near ones.

    Pivots ``2 i`` and ``2 i + 1`` form a pair.
    """

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        self.sides = pivot_distances(centroids, pivots)
        self.widths = [float(np.sqrt(squared_distances(pivots[i : i + 1], pivots[i + 1])[0])) for i in range(0, len(pivots) - 1, 2)]

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """Squared distance that each vector (row) has at least to each centroid (column)."""
        bounds = np.zeros((len(to_pivots), len(self.centroids)))
        for pair, width in enumerate(self.widths):
            if width:
                one = np.outer(to_pivots[:, 2 * pair], self.sides[:, 2 * pair + 1])
                other = np.outer(to_pivots[:, 2 * pair + 1], self.sides[:, 2 * pair])
                np.maximum(bounds, (np.abs(one - other) - (one + other) * ROUNDING) / width, out=bounds)
        return bounds * bounds * (1 - ROUNDING)

    def __call__(self, points: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, for every vector."""
        bounds = self.lower_bounds(to_pivots)
        first = bounds.argmin(axis=1)
        nearest, distance = first.copy(), np.einsum("ij,ij->i", *[points - self.centroids[first]] * 2)
        for number, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((bounds[:, number] <= distance) & (first != number))
            found = squared_distances(points[rows], centroid)
            better = (found < distance[rows]) | ((found == distance[rows]) & (number < nearest[rows]))
            nearest[rows[better]], distance[rows[better]] = number, found[better]
        return nearest, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _prepared(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Integer vectors with their distances to the pivots, stored for all rounds."""
    width = pivots.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                points = _matrix(some.column(1), width)
                if np.abs(points).max() > LARGEST_COMPONENT:
                    raise ValueError(f"scaled components must not exceed {LARGEST_COMPONENT}")
                lists = [pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]) for values in (points.astype(np.int32), pivot_distances(points, pivots))]
                kinds = pa.list_(pa.int32()), pa.list_(pa.float64())
                yield pa.RecordBatch.from_arrays([some.column(0), *[values.cast(kind) for values, kind in zip(lists, kinds)]], ["id", "vector", "to_pivots"])

    return written(rows.mapInArrow(measure, "id long, vector array<int>, to_pivots array<double>"), "vectors")


def _nearest(batches: Iterator[pa.RecordBatch], find: NearestCentroid, pivots: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroids and distances, some rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            some = batch.slice(start, ROWS_AT_ONCE)
            points = _matrix(some.column(1), find.centroids.shape[1]).astype(np.int64)
            yield some.column(0), points, *find(points, _matrix(some.column(2), pivots))


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of the mean of the vectors nearest to each."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, points, nearest, _ in _nearest(batches, NearestCentroid(centroids, pivots), len(pivots)):
            np.add.at(sums, nearest, points)
            sizes += np.bincount(nearest, minlength=len(sizes))
        clusters, places = np.indices(sums.shape).reshape(2, -1)
        own = sizes[clusters] > 0
        values = clusters[own], places[own], sizes[clusters][own], sums.ravel()[own]
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], ["cluster", "place", "size", "total"])

    parts = vectors.mapInArrow(add_up, "cluster long, place long, size long, total long")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum("size").alias("size"), F.sum("total").alias("total")).collect():
        moved[row["cluster"], row["place"]] = row["total"] // row["size"]
    return moved


def cluster_vectors(vectors: DataFrame, components: int = 64, scale: int = 256, clusters: int = 40, rounds: int = 5, seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """k-means clusters of all vectors with ``components`` finite components.

    Returns ``vec_id, cluster, distance`` (squared) for every such row, and
    ``cluster, centroid, size, inertia, total_inertia`` for every centroid; both
    inertias are sums of squared distances.  Components become
    ``floor(scale * x)``, and all later steps are exact, so the result depends on
    neither partitions nor order.

    Centroids start as the vectors whose ids have the smallest hashes under
    ``seed``; with fewer vectors there are fewer.  Empty clusters keep their
    centroid.  Null vectors and those with another length, a null or a component
    that isn't finite are left out.  Repeated rows count each time; null ids
    are kept and start a cluster last.
    """
    spark, values = vectors.sparkSession, F.col(vector_col)
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # not a number counts as larger
    rows = vectors.where((F.size(values) == components) & finite)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long, total_inertia long")
    centroids = np.array([row["vector"] for row in first], dtype=np.int64)
    pivots = centroids[: 2 * PIVOT_PAIRS]
    prepared = _prepared(rows, pivots)
    for _ in range(rounds):
        centroids = _moved(prepared, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distance in _nearest(batches, NearestCentroid(centroids, pivots), len(pivots)):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    assigned = written(prepared.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = {row["cluster"]: (row["size"], row["inertia"]) for row in assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia for _, inertia in sums.values())
    table = [(number, centroid, *sums.get(number, (0, 0)), total) for number, centroid in enumerate(centroids.tolist())]
    return assigned, spark.createDataFrame(table, "cluster int, centroid array<long>, size long, inertia long, total_inertia long")
