"""Jobs over map elements and their versions: changes, reverts, duplicates and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import parse_coordinate
from zonemetrics.operators.proximity import as_boxes, boxes_in_reach, places_near
from zonemetrics.plans.exports import STATE_COLUMNS, element_states
from zonemetrics.plans.pairs_sql import POINTS_CTE
from zonemetrics.plans.reports import latest_states
from zonemetrics.session import scratch_folder, written
from zonemetrics.sinks.tables import replace_tables
from zonemetrics.sources import tables
from zonemetrics.sources.points import in_range

ELEMENT = ["feature_type", "feature_id"]
IMPORT_ACCOUNT = "edit_import_team"
#: Degrees within which two buildings are taken for one, and within which a road has buildings near it.
SAME_PLACE = 0.0001
NEARBY = 0.05


def standing_without(states: DataFrame, account: str) -> DataFrame:
    """Each element's newest version, whether the account made it, and its newest state by anyone else (``rest``)."""
    own = F.coalesce(F.col("user") == account, F.lit(False))
    state = F.struct("version", *[c for c in STATE_COLUMNS if c not in (*ELEMENT, "version")])
    newest = F.max(F.struct("version", own.alias("own"))).alias("newest")
    return states.groupBy(*ELEMENT).agg(newest, F.max(F.when(~own, state)).alias("rest"))


def revert_import(spark: SparkSession, tables_dir: str, account: str = IMPORT_ACCOUNT, root: str | None = None) -> DataFrame:
    """Take one account's edits out of the current map, and report every element that this changes.

    The table ``current`` below ``root`` becomes the map without those edits:
    each element in its newest version by anyone else, or gone if it has none.
    """
    states = latest_states(tables.map_features(spark, tables_dir).select(*STATE_COLUMNS))
    standing = written(standing_without(states, account), "standing")
    replace_tables(spark, root or scratch_folder(spark, "reverted"), {"current": standing.where("rest is not null").select(*ELEMENT, "rest.*")})
    restored = [F.col(f"rest.{c}").alias(c) for c in ("lat", "lon", "building_or_hwy")]
    return standing.where("newest.own").select(*ELEMENT, F.col("newest.version").alias("reverted_version"), F.col("rest.version").alias("restored_version"), *restored)


def _tag_entries(tags: str) -> Column:
    return F.filter(F.split(F.coalesce(tags, F.lit("")), ";"), lambda entry: F.contains(entry, F.lit("=")))


def feature_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every edit of an existing element changed against the version before it.

    A tag's key counts as changed if its values differ as a set, so the order of
    tags and repeated ones don't matter.
    """
    columns = [*ELEMENT, "version", "lat", "lon", "building_or_hwy", "user", "tags", "source_key"]
    states = latest_states(tables.map_features(spark, tables_dir).select(*columns))
    placed = states.select(*ELEMENT, "version", parse_coordinate("lon").alias("x"), parse_coordinate("lat").alias("y"), F.col("building_or_hwy").alias("category"), "user", "tags")
    compared = ["version", "x", "y", "category", "user", "tags"]
    before = F.lag(F.struct(*compared)).over(Window.partitionBy(*ELEMENT).orderBy("version"))
    edits = placed.withColumn("before", before).where("before is not null").select("*", *[F.col(f"before.{c}").alias(f"previous_{c}") for c in compared])
    new, old = _tag_entries("tags"), _tag_entries("previous_tags")
    changed = F.array_union(F.array_except(new, old), F.array_except(old, new))
    keys = F.array_sort(F.array_distinct(F.transform(changed, lambda entry: F.substring_index(entry, "=", 1))))
    return edits.select(
        *ELEMENT,
        "version",
        "previous_version",
        F.hypot(F.col("x") - F.col("previous_x"), F.col("y") - F.col("previous_y")).alias("distance"),
        "previous_category",
        "category",
        (F.col("user") == F.col("previous_user")).alias("same_user"),
        keys.alias("changed_tags"),
    )


def standing_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element that has a usable point in its newest state: ``lon``, ``lat`` and ``category``."""
    states = element_states(tables.map_features(spark, tables_dir))
    points = states.select(*ELEMENT, parse_coordinate("lon").alias("lon"), parse_coordinate("lat").alias("lat"), F.col("building_or_hwy").alias("category"))
    return points.where(in_range())


def near_duplicates(elements: DataFrame, distance: float) -> DataFrame:
    """Elements with others at most ``distance`` away: how many, and the first of them by id and type.

    Elements at one location are counted once for all, and locations are
    compared instead of elements, so a thousand copies at a place don't become a
    million pairs.
    """
    place = ["lon", "lat"]
    named = elements.select(*place, F.struct("feature_id", "feature_type").alias("element"))
    places = named.groupBy(*place).agg(F.count(F.lit(1)).alias("here"), F.min("element").alias("first"))
    seconds = named.join(places, place).where("element != first").groupBy(*place).agg(F.min("element").alias("second"))
    boxes = as_boxes(places.withColumnsRenamed({"here": "there", "first": "other"}))
    around = boxes_in_reach(places.select(*place), boxes, distance).where("lon != x0 or lat != y0")
    around = around.groupBy(*place).agg(F.sum("there").alias("there"), F.min("other").alias("other"))
    known = places.join(seconds, place, "left").join(around, place, "left").where("here > 1 or there > 0")
    first = F.least(F.when(F.col("element") == F.col("first"), F.col("second")).otherwise(F.col("first")), F.col("other"))
    found = named.join(known, place).select("element", (F.col("here") - 1 + F.coalesce("there", F.lit(0))).alias("duplicates"), first.alias("nearby"))
    return found.select("element.feature_type", "element.feature_id", "duplicates", F.col("nearby.feature_type").alias("first_type"), F.col("nearby.feature_id").alias("first_id"))


def duplicate_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings that were probably mapped twice, as different elements at almost the same place."""
    buildings = standing_points(spark, tables_dir).where("category = 'building'")
    return near_duplicates(written(buildings, "buildings"), SAME_PLACE)


def mapping_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highways per one-degree cell, and how many of them have no building near them."""
    points = written(standing_points(spark, tables_dir).where("category in ('building', 'highway')").select("category", "lon", "lat"), "elements")
    highways = points.where("category = 'highway'").groupBy("lon", "lat").count()
    near = places_near(highways, points.where("category = 'building'"), NEARBY).withColumn("near", F.lit(True))
    cell = [F.floor("lon").cast("int").alias("cell_x"), F.floor("lat").cast("int").alias("cell_y")]
    alone = F.sum(F.when(F.col("near").isNull(), F.col("count")).otherwise(0)).alias("highways_alone")
    return highways.join(near, ["lon", "lat"], "left").groupBy(*cell).agg(F.sum("count").alias("highways"), alone)


# Equivalent SQL (DuckDB), used by the tests.
_STATES = """states AS (
  SELECT * FROM map_features QUALIFY row_number() OVER (PARTITION BY feature_type, feature_id, version ORDER BY source_key DESC) = 1
)"""

REVERT_IMPORT_SQL = f"""
WITH {_STATES}, newest AS (
  SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY feature_type, feature_id ORDER BY version DESC) = 1
), rest AS (
  SELECT * FROM states WHERE "user" IS DISTINCT FROM '{IMPORT_ACCOUNT}'
  QUALIFY row_number() OVER (PARTITION BY feature_type, feature_id ORDER BY version DESC) = 1
)
SELECT n.feature_type, n.feature_id, n.version AS reverted_version, r.version AS restored_version, r.lat, r.lon, r.building_or_hwy
FROM newest n LEFT JOIN rest r USING (feature_type, feature_id) WHERE n."user" = '{IMPORT_ACCOUNT}'"""

FEATURE_CHANGE_LOG_SQL = f"""
WITH {POINTS_CTE.replace("FROM map_features", "FROM (SELECT * FROM map_features QUALIFY row_number() OVER (PARTITION BY feature_type, feature_id, version ORDER BY source_key DESC) = 1)").replace("SELECT row_number() OVER () AS rid", "SELECT tags")},
entries AS (
  SELECT DISTINCT feature_type, feature_id, version, split_part(entry, '=', 1) AS key, entry
  FROM (SELECT *, unnest(string_split(tags, ';')) AS entry FROM pts) WHERE contains(entry, '=')
), edits AS (
  SELECT n.*, o.version AS previous_version, o.lon AS old_lon, o.lat AS old_lat, o.category AS previous_category, o.user_id AS old_user
  FROM pts n ASOF JOIN pts o ON n.feature_type = o.feature_type AND n.feature_id = o.feature_id AND n.version > o.version
), value_sets AS (
  SELECT feature_type, feature_id, version, key, list_sort(list(entry)) AS vals FROM entries GROUP BY ALL
), changes AS (
  SELECT e.feature_type, e.feature_id, e.version, v.key, count(*) AS sides, count(DISTINCT v.vals) AS kinds
  FROM edits e JOIN value_sets v ON v.feature_type = e.feature_type AND v.feature_id = e.feature_id AND v.version IN (e.version, e.previous_version)
  GROUP BY ALL HAVING sides = 1 OR kinds = 2
), keys AS (SELECT feature_type, feature_id, version, list_sort(list(key)) AS changed_tags FROM changes GROUP BY ALL)
SELECT feature_type, feature_id, version, previous_version, sqrt((lon - old_lon) ** 2 + (lat - old_lat) ** 2) AS distance,
       previous_category, category, user_id = old_user AS same_user, coalesce(changed_tags, []) AS changed_tags
FROM edits LEFT JOIN keys USING (feature_type, feature_id, version)"""

_STANDING = f"""WITH {POINTS_CTE}, standing AS (
  SELECT * FROM (SELECT * FROM pts QUALIFY row_number() OVER (PARTITION BY feature_type, feature_id ORDER BY version DESC, source_key DESC) = 1)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), buildings AS (SELECT * FROM standing WHERE category = 'building')"""

DUPLICATE_BUILDINGS_SQL = f"""{_STANDING}
SELECT a.feature_type, a.feature_id, count(*) AS duplicates,
       arg_min(b.feature_type, (b.feature_id, b.feature_type)) AS first_type, min(b.feature_id) AS first_id
FROM buildings a JOIN buildings b ON b.lat BETWEEN a.lat - 0.00011 AND a.lat + 0.00011 AND (a.feature_type, a.feature_id) <> (b.feature_type, b.feature_id)
WHERE sqrt((a.lon - b.lon) ** 2 + (a.lat - b.lat) ** 2) <= {SAME_PLACE} + 1e-12 GROUP BY 1, 2"""

MAPPING_GAPS_SQL = f"""{_STANDING}
SELECT CAST(floor(lon) AS INTEGER) AS cell_x, CAST(floor(lat) AS INTEGER) AS cell_y, count(*) AS highways,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM buildings b WHERE sqrt((h.lon - b.lon) ** 2 + (h.lat - b.lat) ** 2) <= {NEARBY} + 1e-12)) AS highways_alone
FROM standing h WHERE category = 'highway' GROUP BY 1, 2"""
