"""Planar point-in-polygon tests written as Spark higher-order expressions.

A polygon is held as an array of edges ``struct<x1, y1, x2, y2>``.  For a point
``(x, y)`` and an edge, ``c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)``:

* the point is on the boundary when ``c = 0`` for some edge and the point lies
  in that edge's bounding box;
* an edge is crossed by the ray going to +x when ``y1 <= y < y2`` and ``c > 0``,
  or ``y2 <= y < y1`` and ``c < 0``;
* an odd number of crossings over all rings means the point is inside.

This is the even-odd crossing rule (Hormann and Agathos, "The point in polygon
problem for arbitrary polygons", 2001).  It needs no division, ignores ring
direction and handles holes and multi-part shapes.  Results are exact for
coordinates whose products are exact in doubles; very close to a slanted edge
the sign of ``c`` can be affected by rounding, as in any floating-point test.

Location codes: 0 outside, 1 on the boundary, 2 inside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTSIDE = 0
BOUNDARY = 1
INSIDE = 2


def edge_side(e: Column, x: Column, y: Column) -> Column:
    """The cross product ``c`` of an edge and a point (see module docstring)."""
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def on_edge(e: Column, x: Column, y: Column) -> Column:
    # Bounding-box comparisons first: most edges fail them before any product is computed.
    return (
        (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
        & (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (edge_side(e, x, y) == 0)
    )


def crosses(e: Column, x: Column, y: Column) -> Column:
    c = edge_side(e, x, y)
    return ((e["y1"] <= y) & (y < e["y2"]) & (c > 0)) | ((e["y2"] <= y) & (y < e["y1"]) & (c < 0))


def location(edges: Column, x: Column, y: Column, extra_crossings: Column | None = None) -> Column:
    """Location code of point ``(x, y)`` against an array of edges.

    ``extra_crossings`` adds crossings of edges that were summarised instead of
    stored (see the grid index).  The border test stops at the first edge the
    point lies on; the crossing count is only needed when there is none.
    """
    extra = F.lit(0) if extra_crossings is None else extra_crossings
    es = F.coalesce(edges, F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))
    on = F.exists(es, lambda e: on_edge(e, x, y))
    n = F.size(F.filter(es, lambda e: crosses(e, x, y)))
    return F.when(on, F.lit(BOUNDARY)).when((n + extra) % 2 == 1, F.lit(INSIDE)).otherwise(F.lit(OUTSIDE))


def pair_starts(n: Column) -> Column:
    """Indexes 0 .. n-2 of consecutive pairs in an array of size ``n``; empty when n < 2."""
    return F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: i < n - 1)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a closed ring ``array<struct<x, y>>`` (planar units)."""
    terms = F.transform(
        pair_starts(F.size(ring)),
        lambda i: ring[i]["x"] * ring[i + 1]["y"] - ring[i + 1]["x"] * ring[i]["y"],
    )
    return F.coalesce(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2, F.lit(0.0))


def polygon_area(geometry: Column) -> Column:
    """Area of a multi-part polygon: per part, outer ring minus holes, summed.

    Ring direction is ignored; rings are taken by absolute area.
    """

    def part_area(part: Column) -> Column:
        areas = F.transform(part, lambda ring: F.abs(ring_signed_area(ring)))
        outer = F.coalesce(areas[0], F.lit(0.0))
        holes = F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))), F.lit(0.0), lambda a, b: a + b)
        return F.when(F.size(areas) >= 1, outer - holes).otherwise(F.lit(0.0))

    return F.aggregate(F.transform(geometry, part_area), F.lit(0.0), lambda a, b: a + b)


def with_crs(df, columns: tuple[str, str] = ("lon", "lat"), crs: str = "EPSG:4326"):
    """Label coordinate columns with their coordinate reference system (values are unchanged).

    All predicates here are planar in the labelled system.  Spatial joins compare
    the labels of points and boundaries (see :func:`same_crs`).
    """
    out = df
    for c in columns:
        out = out.withMetadata(c, {**out.schema[c].metadata, "crs": crs})
    return out


def crs_of(df, column: str = "lon") -> str | None:
    return df.schema[column].metadata.get("crs")


class CrsMismatch(ValueError):
    """Coordinates declared in different reference systems were to be compared."""


def same_crs(labels: dict[str, str | None]) -> str | None:
    """The one coordinate system declared by the named inputs, or None if none declares any.

    Inputs without a label are taken to be in the others' system.  Different
    labels raise :class:`CrsMismatch`; nothing is reprojected.
    """
    declared = {name: crs for name, crs in labels.items() if crs is not None}
    if len({crs.strip().upper() for crs in declared.values()}) > 1:
        raise CrsMismatch("different coordinate systems: " + ", ".join(f"{name} in {crs}" for name, crs in declared.items()))
    return next(iter(declared.values()), None)


def make_point(lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
    """A point struct ``<x, y>`` with longitude as x and latitude as y."""
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    return F.struct(x.alias("x"), y.alias("y"))


def geometry_from_geojson(text: Column | str) -> Column:
    """A GeoJSON ``Polygon`` or ``MultiPolygon`` (text) as parts, rings and vertices; other types give null."""
    t = F.col(text) if isinstance(text, str) else text
    kind = F.get_json_object(t, "$.type")
    coords = F.get_json_object(t, "$.coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")

    def rings(part: Column) -> Column:
        return F.transform(part, lambda ring: F.transform(ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y"))))

    return (
        F.when(kind == "Polygon", F.array(rings(poly)))
        .when(kind == "MultiPolygon", F.transform(multi, rings))
    )
