"""Operators on boundary layers: names, edges, grid covers and the spatial index.

A boundary layer is a DataFrame ``(zone_id int, country_na string,
properties map<string,string>, geometry array<array<array<struct<x,y>>>>)``
holding parts, rings and vertices in record order.  Layers are dimension
tables: their size depends on the map, not on the number of edits, so the
index built here stays the same when the edit tables grow a thousandfold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.functions.geometry import pair_starts

EDGE_TYPE = "struct<x1:double,y1:double,x2:double,y2:double>"
DEFAULT_CELL_SIZE = 1.0


def zone_names(zones: DataFrame, field: str = "COUNTRY_NA") -> DataFrame:
    """Each record's display name as stored in its attribute map (null when absent)."""
    return zones.select("zone_id", F.try_element_at("properties", F.lit(field)).alias("zone_name"))


def zone_bbox(zones: DataFrame) -> DataFrame:
    """``zone_id, xmin, ymin, xmax, ymax`` over all vertices of records with geometry."""
    verts = F.flatten(F.flatten("geometry"))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return (
        zones.where(F.col("geometry").isNotNull())
        .select(
            "zone_id",
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
        )
        .where(F.col("xmin").isNotNull())
    )


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per ring edge with the record's bounding box repeated on each row.

    Columns: zone_id, part, ring, edge, x1, y1, x2, y2, xmin, ymin, xmax, ymax.
    Edges of zero length are kept; a ring of n vertices gives n - 1 edges.
    """
    parts = zones.where(F.col("geometry").isNotNull()).select(
        "zone_id", F.posexplode("geometry").alias("part", "rings")
    )
    rings = parts.select("zone_id", "part", F.posexplode("rings").alias("ring", "verts"))
    edges = rings.select(
        "zone_id",
        "part",
        "ring",
        F.posexplode(
            F.transform(
                pair_starts(F.size("verts")),
                lambda i: F.struct(
                    F.col("verts")[i]["x"].alias("x1"),
                    F.col("verts")[i]["y"].alias("y1"),
                    F.col("verts")[i + 1]["x"].alias("x2"),
                    F.col("verts")[i + 1]["y"].alias("y2"),
                ),
            )
        ).alias("edge", "e"),
    ).select("zone_id", "part", "ring", "edge", "e.x1", "e.y1", "e.x2", "e.y2")
    return edges.join(zone_bbox(zones), "zone_id")


def _cells(lo: Column, hi: Column, cell_size: float) -> Column:
    return F.sequence(F.floor(lo / F.lit(cell_size)), F.floor(hi / F.lit(cell_size)))


def zone_cover(zones: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Grid cells touched by each record's bounding box: ``zone_id, cell_x, cell_y``."""
    bbox = zone_bbox(zones)
    return bbox.select(
        "zone_id",
        F.explode(_cells(F.col("xmin"), F.col("xmax"), cell_size)).alias("cell_x"),
        F.explode(_cells(F.col("ymin"), F.col("ymax"), cell_size)).alias("cell_y"),
    ).select("zone_id", "cell_x", "cell_y")


def _swept(banded: DataFrame, cell_size: float) -> DataFrame:
    """Crossings to the right of every cell, from one sweep leftwards along each record's latitude bands.

    Gives runs of cells (``first_x`` to ``last_x``) of a record and band: single
    cells that its edges reach, with ``base`` and ``breaks`` as in
    :func:`zone_index`, and longer runs that lie inside it (``inside``).  The
    sweep carries the heights at which the number of crossings changes between
    even and odd, so every edge is taken up once.
    """

    def sweep(edges: list[tuple], band: int) -> Iterator[tuple]:
        low, high = band * cell_size, (band + 1) * cell_size
        middle, odd, base, at, right = (band + 0.5) * cell_size, set(), 0, 0, None
        for x in sorted({x for edge in edges for x in range(edge[2], edge[3] + 1)}, reverse=True):
            while edges[at][2] > x:
                for end in edges[at][4:]:
                    if end < low:
                        base ^= 1
                    elif end < high:
                        odd ^= {end}
                at += 1
            if right is not None and right - x > 1 and (base + sum(end <= middle for end in odd)) % 2:
                yield x + 1, right - 1, True, 0, []
            yield x, x, False, base, sorted(odd)
            right = x

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        found = ((*key, *cells) for key, edges in groupby(rows, key=lambda row: row[:2]) for cells in sweep(list(edges), key[1]))
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.list_(pa.float64())]
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], ["zone_id", "cell_y", "first_x", "last_x", "inside", "base", "breaks"])

    ordered = banded.repartition("zone_id", "cell_y").sortWithinPartitions("zone_id", "cell_y", F.desc("kx0"))
    return ordered.mapInArrow(run, "zone_id int, cell_y long, first_x long, last_x long, inside boolean, base int, breaks array<double>")


def zone_index(zones: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Pruned grid index of a boundary layer, one row per grid cell.

    Columns: ``cell_x, cell_y`` (bigint) and ``zones``, an array sorted by
    ``zone_id`` of ``struct<zone_id, inside, edges, base, breaks, region>``.  A point
    ``(x, y)`` lies in cell ``(floor(x / s), floor(y / s))`` and can only touch
    the zones listed there:

    * ``inside = true``: no edge of the zone reaches the cell and the cell lies
      in the zone's interior, so every point of the cell is inside;
    * otherwise ``edges`` holds the zone's edges whose bounding box reaches the
      cell, tested exactly, and ``base``/``breaks`` summarise the edges wholly
      to the right of the cell in its latitude band.  A ray to +x crosses such
      an edge exactly when ``ymin <= y < ymax``, so their crossing parity at
      height ``y`` is ``base + #(breaks <= y)`` mod 2, where ``breaks`` are the
      edge end heights inside the band that do not cancel in pairs (a vertex
      shared by two such edges cancels).

    Cells wholly outside a zone are left out.  A point joins at most one index
    row, so pairs never need de-duplication.  The build reads only the layer:
    its size follows the map's detail, not the number of points.
    """
    s = float(cell_size)
    cs = F.lit(s)
    edges = zone_edges(zones).select(
        "zone_id",
        F.struct("x1", "y1", "x2", "y2").alias("e"),
        F.floor(F.least("x1", "x2") / cs).alias("kx0"),
        F.floor(F.greatest("x1", "x2") / cs).alias("kx1"),
        F.least("y1", "y2").alias("eymin"),
        F.greatest("y1", "y2").alias("eymax"),
    )
    # Each edge in every latitude band (row of cells) its bounding box reaches.
    banded = edges.select(
        "*", F.explode(F.sequence(F.floor(F.col("eymin") / cs), F.floor(F.col("eymax") / cs))).alias("cell_y")
    )
    # Cells reached by an edge's bounding box keep those edges for the exact test.
    local = (
        banded.select("zone_id", "cell_y", F.explode(F.sequence("kx0", "kx1")).alias("cell_x"), "e")
        .groupBy("zone_id", "cell_x", "cell_y")
        .agg(F.collect_list("e").alias("edges"))
    )
    # Cells without edges are wholly inside or outside; those inside come as runs.
    swept = _swept(banded.select("zone_id", "cell_y", "kx0", "kx1", "eymin", "eymax"), s)
    cells = swept.select("zone_id", "cell_y", F.explode(F.sequence("first_x", "last_x")).alias("cell_x"), "inside", "base", "breaks")
    found = cells.join(local, ["zone_id", "cell_x", "cell_y"], "left").withColumn("edges", F.coalesce("edges", F.array().cast(f"array<{EDGE_TYPE}>")))
    # Each entry also carries the record's region attribute, so jobs grouping
    # by region can read it from the match without another join.
    regions = zones.select("zone_id", F.nullif(F.try_element_at("properties", F.lit("REGION")), F.lit("")).alias("region"))
    entries = found.join(F.broadcast(regions), "zone_id")
    return entries.groupBy("cell_x", "cell_y").agg(
        F.array_sort(F.collect_list(F.struct("zone_id", "inside", "edges", "base", "breaks", "region"))).alias("zones")
    )


def choose_cell_size(
    zones: DataFrame, edges_per_cell: float = 2.0, max_entries: int = 2_000_000, lo: float = 1 / 64, hi: float = 4.0
) -> float:
    """A grid cell size suited to a layer, as a power of two in degrees.

    The exact test costs about the number of edges stored per cell, so the
    cell should span a few edges (``edges_per_cell`` times the mean edge
    length); it must also stay large enough that the cells covering all
    bounding boxes fit an entry budget (``max_entries``), which bounds the
    index that is broadcast.  One small aggregation over the layer.
    """
    e = zone_edges(zones)
    length = F.sqrt((F.col("x2") - F.col("x1")) ** 2 + (F.col("y2") - F.col("y1")) ** 2)
    stats = e.agg(F.avg(length).alias("mean_len")).first()
    area = zone_bbox(zones).agg(F.sum((F.col("xmax") - F.col("xmin") + 1) * (F.col("ymax") - F.col("ymin") + 1))).first()[0]
    if stats is None or stats["mean_len"] is None:
        return DEFAULT_CELL_SIZE
    want = max(edges_per_cell * stats["mean_len"], math.sqrt((area or 0.0) / max_entries))
    want = min(max(want, lo), hi)
    return 2.0 ** round(math.log2(want))


def zone_layer_checks(zones: DataFrame) -> DataFrame:
    """Structural checks per record: shapes, rings, holes, vertices, unclosed rings, repeated names."""
    g = F.col("geometry")
    has = g.isNotNull()
    ring_sizes = F.flatten(F.transform(g, lambda part: F.transform(part, lambda r: F.size(r))))
    rings_per_part = F.transform(g, lambda part: F.size(part))
    unclosed = F.flatten(
        F.transform(
            g,
            lambda part: F.transform(
                part,
                lambda r: F.when(
                    (F.size(r) > 0) & ((r[0]["x"] != r[F.size(r) - 1]["x"]) | (r[0]["y"] != r[F.size(r) - 1]["y"])),
                    1,
                ).otherwise(0),
            ),
        )
    )

    def total(arr: Column, zero: Column) -> Column:
        return F.coalesce(F.aggregate(arr, zero, lambda a, b: a + b), zero)

    checks = zones.select(
        "zone_id",
        "country_na",
        has.alias("has_geometry"),
        F.when(has, F.size(g)).otherwise(0).alias("parts"),
        F.when(has, total(rings_per_part, F.lit(0))).otherwise(0).alias("rings"),
        F.when(has, total(F.transform(rings_per_part, lambda n: F.greatest(n - 1, F.lit(0))), F.lit(0)))
        .otherwise(0)
        .alias("holes"),
        F.when(has, total(F.transform(ring_sizes, lambda n: n.cast("long")), F.lit(0).cast("long")))
        .otherwise(F.lit(0).cast("long"))
        .alias("vertices"),
        F.when(has, total(unclosed, F.lit(0))).otherwise(0).alias("unclosed"),
    )
    repeats = (
        zones.where(F.col("country_na").isNotNull())
        .groupBy("country_na")
        .agg((F.count("*") - 1).cast("int").alias("name_repeats"))
    )
    return checks.join(F.broadcast(repeats), "country_na", "left").select(
        "zone_id",
        "has_geometry",
        F.col("parts").cast("int").alias("parts"),
        F.col("rings").cast("int").alias("rings"),
        F.col("holes").cast("int").alias("holes"),
        F.col("vertices").cast("long").alias("vertices"),
        F.col("unclosed").cast("int").alias("unclosed"),
        F.coalesce("name_repeats", F.lit(0)).cast("int").alias("name_repeats"),
    )
