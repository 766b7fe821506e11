"""Jobs on the export listing and the raw export rows: snapshots, parsing, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import (
    folder_date,
    is_csv_key,
    month_end,
    parse_coordinate,
    parse_event_time,
    snapshot_of,
    starts_with,
)
from zonemetrics.operators import snapshots as S
from zonemetrics.plans import pairs_sql
from zonemetrics.plans.reports import second_newest_folder_keys, snapshot_rows
from zonemetrics.sources import tables
from zonemetrics.sources.points import ID_COLUMNS, in_range, positional_points, typed_points

POINT_COLUMNS = ["source_key", "lon", "lat", "category", "user_id", "ts"]


def list_export_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.list_objects(tables.export_objects(spark, tables_dir))


def sort_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sort_by_recency(tables.export_objects(spark, tables_dir))


def latest_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_file(tables.export_objects(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_snapshot(tables.export_objects(spark, tables_dir))


def snapshot_csv_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.snapshot_csv_keys(tables.export_objects(spark, tables_dir))


def input_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per CSV result (0 for header-only files) plus a total row with a null key."""
    listing = tables.export_objects(spark, tables_dir)
    csv_keys = listing.where(is_csv_key("key")).select("key")
    per_key = (
        tables.map_features(spark, tables_dir)
        .where(is_csv_key("source_key"))
        .groupBy(F.col("source_key").alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_file = csv_keys.join(per_key, "key", "left").select("key", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    return per_file.rollup("key").agg(F.sum("rows").cast("long").alias("rows"))


def read_points_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positional_points(tables.map_features(spark, tables_dir))


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed points of every CSV of the newest snapshot."""
    listing = tables.export_objects(spark, tables_dir)
    S.snapshot_csv_keys(listing)
    _, rows = snapshot_rows(spark, tables_dir)
    return typed_points(rows).select(*POINT_COLUMNS)


def read_points_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    key = S.latest_file(tables.export_objects(spark, tables_dir)).first()["key"]
    rows = tables.map_features(spark, tables_dir).where(F.col("source_key") == F.lit(key))
    return typed_points(rows).select(*POINT_COLUMNS)


def read_named_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed points of the second-newest folder's files; an absent extra key is reported and skipped."""
    keys = second_newest_folder_keys(spark, tables_dir) + ["absent/none.csv"]
    present, _ = S.check_keys(tables.export_objects(spark, tables_dir), keys, missing="skip")
    rows = tables.map_features(spark, tables_dir).where(F.col("source_key").isin(present))
    return typed_points(rows).select(*POINT_COLUMNS)


def filter_category_prefix(spark: SparkSession, tables_dir: str, pattern: str = "building") -> DataFrame:
    rows = tables.map_features(spark, tables_dir).where(starts_with("building_or_hwy", pattern))
    return rows.select("source_key", "feature_type", "feature_id", "version", "building_or_hwy")


def category_values_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw category value with its row count and how exact and prefix matching classify it."""
    counts = tables.map_features(spark, tables_dir).groupBy(F.col("building_or_hwy").alias("category")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    c = F.col("category")

    def classify(test):
        return F.when(test(c, "building"), F.lit("building")).when(test(c, "highway"), F.lit("highway"))

    return counts.select(
        "category",
        "rows",
        classify(lambda col, v: col == F.lit(v)).alias("exact_class"),
        classify(lambda col, v: starts_with(col, v)).alias("prefix_class"),
    )


def parse_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (lat, lon) text pair, what it reads as, and how many rows carry it."""
    pairs = tables.map_features(spark, tables_dir).groupBy(
        F.col("lat").alias("lat_text"), F.col("lon").alias("lon_text")
    ).agg(F.count(F.lit(1)).alias("rows"))
    lat, lon = parse_coordinate("lat_text"), parse_coordinate("lon_text")
    return pairs.select(
        "lat_text", "lon_text", lat.alias("lat"), lon.alias("lon"),
        (lat.isNotNull() & lon.isNotNull()).alias("valid"), "rows",
    )


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct edit-time text with its UTC instant, month label and row count."""
    texts = tables.map_features(spark, tables_dir).groupBy(F.col("timestamp").alias("ts_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    ts = parse_event_time("ts_text")
    return texts.select("ts_text", ts.alias("ts"), month_end(ts).alias("month_end"), "rows")


def validate_points(rows: DataFrame) -> DataFrame:
    """Typed rows with the first reason that makes them unusable, or a null reason.

    Reasons, in order: ``bad_coordinate`` (no point), ``out_of_range`` (off the
    globe), ``bad_time`` (missing or unparseable time).
    """
    pts = typed_points(rows, keep=ID_COLUMNS)
    reason = (
        F.when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("bad_coordinate"))
        .when(~in_range(), F.lit("out_of_range"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    return pts.select(*ID_COLUMNS, "lon", "lat", "ts", reason.alias("reason"))


def validate_and_quarantine_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_points(tables.map_features(spark, tables_dir))


STATE_COLUMNS = [
    "feature_type", "feature_id", "version", "lat", "lon", "building_or_hwy",
    "user", "timestamp", "changeset", "tags", "source_key",
]


def current_feature_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each map element's newest edit state: greatest version, then greatest source_key."""
    states = element_states(tables.map_features(spark, tables_dir))
    return states.select(*STATE_COLUMNS[:-1], snapshot_of("source_key").alias("last_seen_snapshot"))


def element_states(rows: DataFrame) -> DataFrame:
    """One row per (feature_type, feature_id) with the greatest (version, source_key).

    ``max_by`` over a struct key lets partial aggregation keep only the best
    row per element on each map task; repeated rows and older exports vanish
    before the shuffle, and merging in any order gives the same result.
    """
    keys, others = STATE_COLUMNS[:2], STATE_COLUMNS[2:]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct("version", "source_key")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def changeset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.map_features(spark, tables_dir)
    ts = parse_event_time("timestamp")
    return rows.groupBy("changeset").agg(
        F.max("user").alias("user_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("feature_type", "feature_id").alias("elements"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count_distinct(snapshot_of("source_key")).alias("folders"),
    )


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = tables.export_objects(spark, tables_dir)
    per_folder = listing.groupBy(snapshot_of("key").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(is_csv_key("key"), 1)).alias("csv_files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.max("last_modified").alias("newest"),
    )
    csv_keys = listing.where(is_csv_key("key")).select(F.col("key").alias("source_key"))
    rows = (
        tables.map_features(spark, tables_dir)
        .where(is_csv_key("source_key"))
        .groupBy("source_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(csv_keys, "source_key")
        .groupBy(snapshot_of("source_key").alias("snapshot"))
        .agg(F.sum("n").alias("rows"))
    )
    return per_folder.join(rows, "snapshot", "left").select(
        "snapshot", "objects", "csv_files", "bytes", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "newest"
    )


def late_rows_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: rows, rows without time, rows edited before the previous folder's date, rows ahead of their own."""
    rows = tables.map_features(spark, tables_dir)
    ts = parse_event_time("timestamp")
    per = rows.select(snapshot_of("source_key").alias("snapshot"), ts.alias("ts"))
    folders = per.select("snapshot").distinct()
    prev = folders.select(
        "snapshot", F.lag("snapshot").over(Window.orderBy("snapshot")).alias("previous")
    )
    joined = per.join(F.broadcast(prev), "snapshot")
    return joined.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_time"),
        F.count(F.when(F.col("ts") < folder_date("previous"), 1)).alias("late"),
        F.count(F.when(F.col("ts") > folder_date("snapshot"), 1)).alias("ahead"),
    )


def duplicate_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.map_features(spark, tables_dir)
    cols = rows.columns
    distinct_lines = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).groupBy("source_key").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    state = ["feature_type", "feature_id", "version"]
    states = rows.select("source_key", *state).distinct()
    shared = states.groupBy(*state).agg(F.count(F.lit(1)).alias("files")).where(F.col("files") > 1)
    reexported = states.join(shared, state, "left_semi").groupBy("source_key").agg(F.count(F.lit(1)).alias("reexported"))
    return distinct_lines.join(reexported, "source_key", "left").select(
        "source_key",
        F.col("rows").cast("long").alias("rows"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated"),
        F.coalesce("reexported", F.lit(0)).cast("long").alias("reexported"),
    )


def snapshot_new_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: elements seen, first seen there, and updated to a newer version there."""
    rows = tables.map_features(spark, tables_dir)
    per = rows.groupBy(snapshot_of("source_key").alias("snapshot"), "feature_type", "feature_id").agg(
        F.max("version").alias("v")
    )
    w = Window.partitionBy("feature_type", "feature_id").orderBy("snapshot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hist = per.withColumn("before", F.max("v").over(w))
    return hist.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count(F.when(F.col("before").isNull(), 1)).alias("new_elements"),
        F.count(F.when(F.col("before") < F.col("v"), 1)).alias("updated_elements"),
    )


def cell_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = typed_points(tables.map_features(spark, tables_dir)).where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & in_range())
    return pts.groupBy(
        F.floor("lon").cast("int").alias("cell_x"), F.floor("lat").cast("int").alias("cell_y")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("unique_users"))


def tag_usage_of(rows: DataFrame) -> DataFrame:
    """Per tag key: rows that have it, its different values, and the value that most rows have.

    Rows are first counted by key and value, combined before the shuffle; a key's
    values then meet as such counts, so a key that every row has is no burden.
    """
    entries = F.filter(F.split("tags", ";"), lambda e: F.contains(e, F.lit("=")))
    pairs = F.transform(entries, lambda e: F.struct(F.substring_index(e, "=", 1).alias("key"), F.substring(e, F.instr(e, "=") + 1, F.length(e)).alias("value")))
    keys = F.transform(pairs, lambda p: F.struct(p["key"].alias("key"), F.lit(None).cast("string").alias("value")))
    each = rows.select(F.inline(F.array_distinct(F.concat(pairs, keys))))  # a null value counts the row for its key
    counts = each.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))).alias("top")
    found = counts.groupBy(F.col("key").alias("tag_key")).agg(F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("rows"), F.count("value").alias("distinct_values"), top)
    return found.select("tag_key", "rows", "distinct_values", F.col("top.value").alias("top_value"), (-F.col("top.n")).alias("top_rows"))


def tag_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_usage_of(tables.map_features(spark, tables_dir))


# Equivalent SQL (DuckDB) for the listing and row jobs, used by the tests.
TAG_USAGE_SQL = """
WITH entries AS (
  SELECT DISTINCT rid, split_part(e, '=', 1) AS tag_key, substr(e, strpos(e, '=') + 1) AS value
  FROM (SELECT rid, unnest(string_split(tags, ';')) AS e FROM (SELECT row_number() OVER () AS rid, tags FROM map_features))
  WHERE contains(e, '=')
), per_value AS (
  SELECT tag_key, value, count(*) AS n, row_number() OVER (PARTITION BY tag_key ORDER BY count(*) DESC, value) AS place
  FROM entries GROUP BY 1, 2
), per_key AS (SELECT tag_key, count(DISTINCT rid) AS rows, count(DISTINCT value) AS distinct_values FROM entries GROUP BY 1)
SELECT tag_key, rows, distinct_values, value AS top_value, n AS top_rows
FROM per_key JOIN per_value USING (tag_key) WHERE place = 1"""

_SECONDS = "epoch(date_trunc('second', last_modified))"

LIST_EXPORT_OBJECTS_SQL = f"""
SELECT key, last_modified AS modified, CAST({_SECONDS} AS BIGINT) AS epoch_seconds,
       split_part(key, '/', 1) AS snapshot, ends_with(key, '.csv') AS is_csv
FROM export_objects"""

SORT_BY_RECENCY_SQL = f"""
SELECT key, last_modified, row_number() OVER (ORDER BY {_SECONDS} DESC, key ASC) AS rank
FROM export_objects"""

LATEST_FILE_SQL = f"""
SELECT key, last_modified FROM export_objects WHERE ends_with(key, '.csv')
ORDER BY {_SECONDS} DESC, key ASC LIMIT 1"""

LATEST_SNAPSHOT_SQL = f"""
SELECT split_part(key, '/', 1) AS snapshot FROM export_objects ORDER BY {_SECONDS} DESC, key ASC LIMIT 1"""

SNAPSHOT_CSV_KEYS_SQL = f"""
SELECT key, last_modified, size_bytes FROM export_objects
WHERE ends_with(key, '.csv') AND split_part(key, '/', 1) = ({LATEST_SNAPSHOT_SQL})"""

INPUT_ROW_COUNTS_SQL = """
WITH per_file AS (
  SELECT o.key, count(m.source_key) AS rows
  FROM export_objects o LEFT JOIN map_features m ON m.source_key = o.key
  WHERE ends_with(o.key, '.csv') GROUP BY o.key
)
SELECT key, rows FROM per_file
UNION ALL SELECT NULL, CAST(sum(rows) AS BIGINT) FROM per_file"""

READ_POINTS_POSITIONAL_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
SELECT source_key, lat, lon FROM pts"""

_POINT_SELECT = "SELECT source_key, lon, lat, category, user_id, ts FROM pts"

READ_SNAPSHOT_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
{_POINT_SELECT}
WHERE starts_with(source_key, ({LATEST_SNAPSHOT_SQL}) || '/') AND ends_with(source_key, '.csv')"""

READ_POINTS_BY_HEADER_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
{_POINT_SELECT} WHERE source_key = ({LATEST_FILE_SQL.replace("key, last_modified", "key", 1)})"""

READ_NAMED_KEYS_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
{_POINT_SELECT}
WHERE source_key IN (
  SELECT key FROM export_objects WHERE ends_with(key, '.csv') AND split_part(key, '/', 1) = (
    SELECT s FROM (SELECT DISTINCT split_part(key, '/', 1) AS s FROM export_objects WHERE ends_with(key, '.csv'))
    ORDER BY s DESC LIMIT 1 OFFSET 1))"""

FILTER_CATEGORY_PREFIX_SQL = """
SELECT source_key, feature_type, feature_id, version, building_or_hwy FROM map_features
WHERE starts_with(building_or_hwy, 'building')"""

CATEGORY_VALUES_PROFILE_SQL = """
SELECT building_or_hwy AS category, count(*) AS rows,
       CASE WHEN building_or_hwy = 'building' THEN 'building' WHEN building_or_hwy = 'highway' THEN 'highway' END AS exact_class,
       CASE WHEN starts_with(building_or_hwy, 'building') THEN 'building'
            WHEN starts_with(building_or_hwy, 'highway') THEN 'highway' END AS prefix_class
FROM map_features GROUP BY 1"""

PARSE_COORDINATES_SQL = f"""
WITH {pairs_sql.POINTS_CTE.replace("FROM map_features", "FROM (SELECT lat AS lat_text, lon AS lon_text, * FROM map_features)")}
SELECT m.lat AS lat_text, m.lon AS lon_text, any_value(p.lat) AS lat, any_value(p.lon) AS lon,
       any_value(p.lat IS NOT NULL AND p.lon IS NOT NULL) AS valid, count(*) AS rows
FROM (SELECT row_number() OVER () AS rid, lat, lon FROM map_features) m JOIN pts p USING (rid)
GROUP BY m.lat, m.lon"""

PARSE_EVENT_TIMES_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
SELECT m."timestamp" AS ts_text, any_value(p.ts) AS ts,
       any_value(last_day(CAST(timezone('UTC', p.ts) AS DATE))) AS month_end, count(*) AS rows
FROM (SELECT row_number() OVER () AS rid, "timestamp" FROM map_features) m JOIN pts p USING (rid)
GROUP BY m."timestamp" """

VALIDATE_AND_QUARANTINE_POINTS_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
SELECT source_key, feature_type, feature_id, version, lon, lat, ts,
       CASE WHEN lon IS NULL OR lat IS NULL THEN 'bad_coordinate'
            WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'out_of_range'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM pts"""

CURRENT_FEATURE_VERSIONS_SQL = """
SELECT feature_type, feature_id, version, lat, lon, building_or_hwy, "user", "timestamp", changeset, tags,
       split_part(source_key, '/', 1) AS last_seen_snapshot
FROM map_features
QUALIFY row_number() OVER (PARTITION BY feature_type, feature_id ORDER BY version DESC, source_key DESC) = 1"""

CHANGESET_SUMMARY_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
SELECT changeset, max(user_id) AS user_id, count(*) AS rows,
       count(DISTINCT (feature_type, feature_id)) AS elements, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT split_part(source_key, '/', 1)) AS folders
FROM pts GROUP BY changeset"""

SNAPSHOT_INVENTORY_SQL = """
WITH rows_per AS (
  SELECT split_part(o.key, '/', 1) AS snapshot, count(*) AS rows
  FROM map_features m JOIN export_objects o ON m.source_key = o.key
  WHERE ends_with(o.key, '.csv') GROUP BY 1
)
SELECT split_part(key, '/', 1) AS snapshot, count(*) AS objects,
       count(*) FILTER (WHERE ends_with(key, '.csv')) AS csv_files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       coalesce(any_value(r.rows), 0) AS rows, max(last_modified) AS newest
FROM export_objects LEFT JOIN rows_per r ON r.snapshot = split_part(key, '/', 1)
GROUP BY 1"""

LATE_ROWS_BY_SNAPSHOT_SQL = f"""
WITH {pairs_sql.POINTS_CTE}, folders AS (
  SELECT s, lag(s) OVER (ORDER BY s) AS prev
  FROM (SELECT DISTINCT split_part(source_key, '/', 1) AS s FROM map_features)
)
SELECT f.s AS snapshot, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS null_time,
       count(*) FILTER (WHERE ts < CAST(f.prev || 'T00:00:00Z' AS TIMESTAMPTZ)) AS late,
       count(*) FILTER (WHERE ts > CAST(f.s || 'T00:00:00Z' AS TIMESTAMPTZ)) AS ahead
FROM pts JOIN folders f ON f.s = split_part(source_key, '/', 1)
GROUP BY f.s"""

DUPLICATE_ROWS_BY_FILE_SQL = """
WITH lines AS (
  SELECT source_key, count(*) AS rows, count(DISTINCT (feature_id, feature_type, version, lat, lon, building_or_hwy,
         "user", "timestamp", changeset, tags)) AS distinct_rows
  FROM map_features GROUP BY source_key
), states AS (
  SELECT DISTINCT source_key, feature_type, feature_id, version FROM map_features
), shared AS (
  SELECT feature_type, feature_id, version FROM states GROUP BY ALL HAVING count(*) > 1
)
SELECT l.source_key, l.rows, l.distinct_rows, l.rows - l.distinct_rows AS repeated,
       (SELECT count(*) FROM states s JOIN shared h USING (feature_type, feature_id, version)
        WHERE s.source_key = l.source_key) AS reexported
FROM lines l"""

SNAPSHOT_NEW_FEATURES_SQL = """
WITH per AS (
  SELECT split_part(source_key, '/', 1) AS snapshot, feature_type, feature_id, max(version) AS v
  FROM map_features GROUP BY ALL
)
SELECT h.snapshot, count(*) AS elements,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM per p WHERE p.feature_type = h.feature_type
                        AND p.feature_id = h.feature_id AND p.snapshot < h.snapshot)) AS new_elements,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM per p WHERE p.feature_type = h.feature_type
                        AND p.feature_id = h.feature_id AND p.snapshot < h.snapshot)
                        AND NOT EXISTS (SELECT 1 FROM per p WHERE p.feature_type = h.feature_type
                        AND p.feature_id = h.feature_id AND p.snapshot < h.snapshot AND p.v >= h.v)) AS updated_elements
FROM per h GROUP BY h.snapshot"""

CELL_POINT_COUNTS_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
SELECT CAST(floor(lon) AS INTEGER) AS cell_x, CAST(floor(lat) AS INTEGER) AS cell_y, count(*) AS rows,
       count(DISTINCT user_id) AS unique_users
FROM pts WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY 1, 2"""
