"""Equivalent SQL (DuckDB dialect) for typed points and point-zone pairs.

These statements restate the spatial rules without a grid: each point is
range-joined to the edges whose latitude span holds it, and the crossing rule
is evaluated per point and record.  Tests run them over the same tables and
compare with the Spark jobs.  Table names are ``map_features``, ``zones``,
``export_objects`` and ``report_zones``.
"""

from __future__ import annotations

# Typed points of all export rows; rid numbers the rows.
POINTS_CTE = r"""
pts AS (
  SELECT row_number() OVER () AS rid, source_key, feature_type, feature_id, version, changeset,
         building_or_hwy AS category, "user" AS user_id,
         CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(lon) AS DOUBLE) + 0.0 END AS lon,
         CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(lat) AS DOUBLE) + 0.0 END AS lat,
         CASE WHEN regexp_full_match("timestamp",
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                 ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM map_features
)"""

# Month label of a UTC instant: the last day of its UTC month.
MONTH_END_OF_TS = "last_day(CAST(timezone('UTC', ts) AS DATE))"

# One row per ring edge of records with geometry, with the edge's extent.
ZONE_EDGES_CTE = r"""
zone_parts AS (
  SELECT zone_id, unnest(geometry) AS part FROM zones WHERE geometry IS NOT NULL
), zone_rings AS (
  SELECT zone_id, unnest(part) AS ring FROM zone_parts
), zone_edge_list AS (
  SELECT zone_id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM (SELECT zone_id, ring, unnest(range(1, len(ring))) AS i FROM zone_rings)
), edges AS (
  SELECT *, least(y1, y2) AS ymin, greatest(y1, y2) AS ymax, least(x1, x2) AS xmin, greatest(x1, x2) AS xmax
  FROM zone_edge_list
)"""

# Location of every point against every record whose edges it can see:
# 1 on an edge, 2 inside (odd crossings to +x), 0 outside.
LOCATED_CTE = r"""
edge_hits AS (
  SELECT p.rid, e.zone_id, p.lon AS x, p.lat AS y, e.x1, e.y1, e.x2, e.y2, e.xmin,
         (e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) AS c
  FROM pts p JOIN edges e ON p.lat >= e.ymin AND p.lat <= e.ymax AND p.lon <= e.xmax
), located AS (
  SELECT rid, zone_id,
         CASE WHEN bool_or(c = 0 AND x >= xmin) THEN 1
              WHEN count(*) FILTER (WHERE (y1 <= y AND y < y2 AND c > 0) OR (y2 <= y AND y < y1 AND c < 0)) % 2 = 1
              THEN 2 ELSE 0 END AS location
  FROM edge_hits GROUP BY rid, zone_id
), pairs AS (
  SELECT p.*, l.zone_id, l.location, z.country_na AS country_name,
         nullif(z.properties['REGION'], '') AS region
  FROM located l JOIN pts p USING (rid) JOIN zones z USING (zone_id)
  WHERE l.location > 0
)"""

PAIRS_PREFIX = "WITH " + ",".join([POINTS_CTE, ZONE_EDGES_CTE, LOCATED_CTE])

JOIN_INTERSECTS_SQL = PAIRS_PREFIX + """
SELECT source_key, feature_type, feature_id, version, zone_id, location = 1 AS on_boundary FROM pairs"""

JOIN_CONTAINS_SQL = PAIRS_PREFIX + """
SELECT source_key, feature_type, feature_id, version, zone_id FROM pairs WHERE location = 2"""

FIRST_MATCH_CTE = """, first_match AS (
  SELECT rid, any_value(source_key) AS source_key, any_value(feature_type) AS feature_type,
         any_value(feature_id) AS feature_id, any_value(version) AS version, min(zone_id) AS zone_id
  FROM pairs WHERE location = 2 GROUP BY rid
)"""

JOIN_FIRST_MATCH_SQL = PAIRS_PREFIX + FIRST_MATCH_CTE + """
SELECT f.source_key, f.feature_type, f.feature_id, f.version, f.zone_id, z.country_na AS country_name
FROM first_match f JOIN zones z USING (zone_id)"""
