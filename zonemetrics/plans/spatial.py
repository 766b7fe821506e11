"""Spatial jobs over the export rows and the main boundary layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.functions.geometry import BOUNDARY, INSIDE, polygon_area
from zonemetrics.functions.parsing import snapshot_of
from zonemetrics.operators import spatial_join as sj
from zonemetrics.operators import zones as Z
from zonemetrics.operators.nearest import nearest_zones
from zonemetrics.plans import inputs, pairs_sql
from zonemetrics.session import written
from zonemetrics.sources.points import ID_COLUMNS, in_range


def join_intersects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row paired with every record it touches, flagged when on a border."""
    pairs = sj.join_intersects(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    return pairs.select(*ID_COLUMNS, "zone_id", "on_boundary")


def join_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row paired with every record whose interior holds it."""
    pairs = sj.join_contains(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    return pairs.select(*ID_COLUMNS, "zone_id")


def join_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contained export row with its first containing record in record order."""
    first = sj.join_first_match(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    named = inputs.with_names(first, inputs.layer(spark, tables_dir))
    return named.select(*ID_COLUMNS, "zone_id", "country_name")


def _distinct_points_with(located: DataFrame, code: int, min_zones: int) -> DataFrame:
    """Distinct points whose matches with ``location == code`` number at least ``min_zones``."""
    hits = F.filter("matches", lambda m: m["location"] == F.lit(code)).zone_id
    # Every row of a point has the same matches, so filter rows first and
    # group only the qualifying ones; partial aggregation collapses hot points.
    per_point = (
        located.select("lon", "lat", F.array_sort(hits).alias("zone_ids"))
        .where(F.size("zone_ids") >= min_zones)
        .groupBy("lon", "lat")
        .agg(F.count(F.lit(1)).alias("rows"), F.first("zone_ids").alias("zone_ids"))
    )
    return per_point.select("lon", "lat", "zone_ids", "rows")


def points_on_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct points lying exactly on a ring edge, with the records whose borders they touch.

    The exact test runs once per row before grouping, so points are grouped
    with their match lists rather than joined again.
    """
    located = sj.locate(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    return _distinct_points_with(located, BOUNDARY, 1)


def points_in_several_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct points contained by two or more records."""
    located = sj.locate(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    return _distinct_points_with(located, INSIDE, 2)


def unmatched_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot folder: rows, rows without a usable point, rows outside every record."""
    located = sj.locate(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    has_point = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return located.groupBy(snapshot_of("source_key").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~has_point, 1)).alias("no_point"),
        F.count(F.when(has_point & (F.size("matches") == 0), 1)).alias("outside"),
    )


def nearest_zone_for_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct points on the globe that touch no boundary record, with the nearest one and its distance."""
    located = sj.locate(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    outside = located.where(in_range() & (F.size("matches") == 0)).groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("rows"))
    outside = written(outside, "outside")
    nearest = nearest_zones(outside, inputs.layer(spark, tables_dir))
    return nearest.join(outside, ["lon", "lat"]).select("lon", "lat", "zone_id", "distance", "rows")


def zone_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contained rows per square degree of each record with geometry."""
    zones = inputs.layer(spark, tables_dir)
    pairs = sj.join_contains(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    counts = pairs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("features"))
    areas = zones.where(F.col("geometry").isNotNull()).select("zone_id", polygon_area(F.col("geometry")).alias("area"))
    out = areas.join(counts, "zone_id", "left").select(
        "zone_id", "area", F.coalesce("features", F.lit(0)).cast("long").alias("features")
    )
    return out.withColumn("density", F.when(F.col("area") > 0, F.col("features") / F.col("area")))


def zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.zone_names(inputs.layer(spark, tables_dir))


def zone_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.zone_edges(inputs.layer(spark, tables_dir))


def zone_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.zone_cover(inputs.layer(spark, tables_dir), 1.0)


def zone_layer_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.zone_layer_checks(inputs.layer(spark, tables_dir))


# Equivalent SQL (DuckDB) for the spatial jobs, used by the tests.
def _distinct_points_sql(code: int, min_zones: int) -> str:
    return pairs_sql.PAIRS_PREFIX + f"""
, hits AS (
  SELECT lon, lat, rid, list_sort(list(zone_id)) AS zone_ids FROM pairs WHERE location = {code} GROUP BY lon, lat, rid
)
SELECT lon, lat, any_value(zone_ids) AS zone_ids, count(*) AS rows
FROM hits WHERE len(zone_ids) >= {min_zones} GROUP BY lon, lat"""


POINTS_ON_BOUNDARIES_SQL = _distinct_points_sql(BOUNDARY, 1)
POINTS_IN_SEVERAL_ZONES_SQL = _distinct_points_sql(INSIDE, 2)

UNMATCHED_POINTS_SQL = pairs_sql.PAIRS_PREFIX + """
SELECT split_part(source_key, '/', 1) AS snapshot, count(*) AS rows,
       count(*) FILTER (WHERE lon IS NULL OR lat IS NULL) AS no_point,
       count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL
                        AND rid NOT IN (SELECT rid FROM pairs)) AS outside
FROM pts GROUP BY 1"""

ZONE_DENSITY_SQL = pairs_sql.PAIRS_PREFIX + """
, ring_areas AS (
  SELECT zone_id, p, r, abs(list_sum(list_transform(range(1, len(ring)),
         lambda i: ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y)) / 2) AS a
  FROM (SELECT zone_id, p, unnest(part) AS ring, generate_subscripts(part, 1) AS r
        FROM (SELECT zone_id, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS p
              FROM zones WHERE geometry IS NOT NULL))
), areas AS (
  SELECT zone_id, sum(CASE WHEN r = 1 THEN coalesce(a, 0) ELSE -coalesce(a, 0) END) AS area
  FROM ring_areas GROUP BY zone_id
), counts AS (SELECT zone_id, count(*) AS features FROM pairs WHERE location = 2 GROUP BY zone_id)
SELECT z.zone_id, coalesce(a.area, 0.0) AS area, coalesce(c.features, 0) AS features,
       CASE WHEN coalesce(a.area, 0.0) > 0 THEN coalesce(c.features, 0) / a.area END AS density
FROM zones z LEFT JOIN areas a USING (zone_id) LEFT JOIN counts c USING (zone_id)
WHERE z.geometry IS NOT NULL"""

ZONE_NAMES_SQL = "SELECT zone_id, properties['COUNTRY_NA'] AS zone_name FROM zones"

ZONE_EDGES_SQL = """
WITH bbox AS (
  SELECT zone_id, min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
  FROM (SELECT zone_id, unnest(flatten(flatten(geometry))) AS v FROM zones WHERE geometry IS NOT NULL)
  GROUP BY zone_id
), rings AS (
  SELECT zone_id, p - 1 AS part, r - 1 AS ring, verts FROM (
    SELECT zone_id, p, unnest(part) AS verts, generate_subscripts(part, 1) AS r
    FROM (SELECT zone_id, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS p
          FROM zones WHERE geometry IS NOT NULL))
)
SELECT zone_id, part, ring, i - 1 AS edge, verts[i].x AS x1, verts[i].y AS y1,
       verts[i + 1].x AS x2, verts[i + 1].y AS y2, xmin, ymin, xmax, ymax
FROM (SELECT *, unnest(range(1, len(verts))) AS i FROM rings) JOIN bbox USING (zone_id)"""

ZONE_COVER_SQL = """
WITH bbox AS (
  SELECT zone_id, min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
  FROM (SELECT zone_id, unnest(flatten(flatten(geometry))) AS v FROM zones WHERE geometry IS NOT NULL)
  GROUP BY zone_id
)
SELECT zone_id, CAST(cx AS BIGINT) AS cell_x, CAST(cy AS BIGINT) AS cell_y
FROM bbox, range(CAST(floor(xmin) AS BIGINT), CAST(floor(xmax) AS BIGINT) + 1) t(cx),
     range(CAST(floor(ymin) AS BIGINT), CAST(floor(ymax) AS BIGINT) + 1) u(cy)"""

ZONE_LAYER_CHECKS_SQL = """
WITH rings AS (
  SELECT zone_id, p, r, verts FROM (
    SELECT zone_id, p, unnest(part) AS verts, generate_subscripts(part, 1) AS r
    FROM (SELECT zone_id, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS p
          FROM zones WHERE geometry IS NOT NULL))
), per AS (
  SELECT zone_id, count(DISTINCT p) AS parts, count(*) AS rings, count(*) FILTER (WHERE r > 1) AS holes,
         sum(len(verts)) AS vertices,
         count(*) FILTER (WHERE len(verts) > 0 AND (verts[1].x <> verts[len(verts)].x
                                                 OR verts[1].y <> verts[len(verts)].y)) AS unclosed
  FROM rings GROUP BY zone_id
), parts AS (SELECT zone_id, len(geometry) AS n FROM zones WHERE geometry IS NOT NULL)
SELECT z.zone_id, z.geometry IS NOT NULL AS has_geometry,
       CAST(coalesce(parts.n, 0) AS INTEGER) AS parts, CAST(coalesce(per.rings, 0) AS INTEGER) AS rings,
       CAST(coalesce(per.holes, 0) AS INTEGER) AS holes, CAST(coalesce(per.vertices, 0) AS BIGINT) AS vertices,
       CAST(coalesce(per.unclosed, 0) AS INTEGER) AS unclosed,
       CAST(CASE WHEN z.country_na IS NULL THEN 0 ELSE
            (SELECT count(*) FROM zones o WHERE o.country_na = z.country_na) - 1 END AS INTEGER) AS name_repeats
FROM zones z LEFT JOIN per USING (zone_id) LEFT JOIN parts USING (zone_id)"""
