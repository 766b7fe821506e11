"""Report jobs: monthly country metrics, zone totals and first-match counts.

Each function takes the Spark session and the folder of tables and returns a
lazy DataFrame; writing and publishing are separate steps (see
:mod:`zonemetrics.sinks.reports`).  Three families differ on purpose:

* monthly metrics use *intersects* pairs (border points count for every zone
  they touch), group by country **name** and month and count exact category
  values;
* zone totals use *contains* pairs (border points excluded), give one row per
  zone **record** (zeros included) and count category **prefixes**;
* first-match counts give each row only its first containing record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import month_end, starts_with
from zonemetrics.operators import metrics as M
from zonemetrics.operators import snapshots as S
from zonemetrics.operators import spatial_join as sj
from zonemetrics.plans import inputs, pairs_sql
from zonemetrics.sources import tables
from zonemetrics.sources.points import positional_points

TOTALS = ["building_count", "highway_count"]


def named_intersects(
    spark: SparkSession, tables_dir: str, rows: DataFrame | None = None, scan: bool = True
) -> DataFrame:
    pairs = sj.join_intersects(inputs.points(spark, tables_dir, rows, scan), inputs.index(spark, tables_dir))
    return inputs.with_names(pairs, inputs.layer(spark, tables_dir))


def _report(pairs: DataFrame) -> DataFrame:
    return M.monthly_zone_metrics(pairs).select(
        "country_name", "datetime", "unique_users", "building_count", "highway_count"
    )


def snapshot_rows(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> tuple[str, DataFrame]:
    """Export rows of a snapshot's CSV results (default: the newest snapshot)."""
    listing = tables.export_objects(spark, tables_dir)
    snap = S.latest_snapshot_name(listing) if snapshot is None else snapshot
    rows = tables.map_features(spark, tables_dir).where(S.in_snapshot("source_key", snap))
    return snap, rows


def monthly_zone_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report for the newest snapshot: editors, buildings and highways per name and month."""
    _, rows = snapshot_rows(spark, tables_dir)
    return _report(named_intersects(spark, tables_dir, rows))


def monthly_zone_metrics_from_bucket(spark: SparkSession, bucket_root: str, zones: DataFrame) -> tuple[str, DataFrame]:
    """The flagship report straight from export files: newest snapshot, every CSV of it, read by header."""
    from zonemetrics.sources.files import read_snapshot_files

    snapshot, rows = read_snapshot_files(spark, bucket_root)
    index = sj.build_index(zones)
    pairs = sj.join_intersects(inputs.points(spark, "", rows, scan=False), index)
    return snapshot, _report(inputs.with_names(pairs, zones))


def monthly_zone_metrics_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report of every snapshot folder, each from its own CSV rows only.

    One pass over all rows: the folder is part of the grouping key, so folders
    never add together and no per-folder loop runs on the driver.
    """
    rows = tables.map_features(spark, tables_dir).where(F.col("source_key").endswith(".csv"))
    pairs = named_intersects(spark, tables_dir, rows)
    keyed = pairs.where(F.col("country_name").isNotNull() & F.col("ts").isNotNull())
    snapshot = F.substring_index("source_key", "/", 1).alias("snapshot")
    return keyed.groupBy(snapshot, "country_name", month_end("ts").alias("datetime")).agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count(F.when(F.col("category") == "building", 1)).alias("building_count"),
        F.count(F.when(F.col("category") == "highway", 1)).alias("highway_count"),
    )


def latest_states(rows: DataFrame) -> DataFrame:
    """One row per edit state ``(feature_type, feature_id, version)``: the one with the greatest source_key.

    Implemented as ``max_by`` in an aggregation so that partial aggregation
    collapses repeated exports on the map side before the shuffle.
    """
    keys = ["feature_type", "feature_id", "version"]
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    best = rows.groupBy(*keys).agg(F.max_by(packed, F.col("source_key")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def monthly_zone_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics over the whole campaign, each distinct edit state counted once."""
    rows = latest_states(tables.map_features(spark, tables_dir))
    return _report(named_intersects(spark, tables_dir, rows, scan=False))


def monthly_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_unique_users(named_intersects(spark, tables_dir))


def monthly_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_category_counts(named_intersects(spark, tables_dir))


def monthly_metrics_from_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report assembled from its parts: users, pivoted counts, outer merge, zero fill."""
    pairs = named_intersects(spark, tables_dir)
    users = M.monthly_unique_users(pairs)
    pivoted = M.pivot_categories(M.monthly_category_counts(pairs))
    return M.merge_metrics(users, pivoted)


def distinct_users_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = named_intersects(spark, tables_dir).where(F.col("country_name").isNotNull())
    return pairs.groupBy("country_name").agg(
        F.count_distinct("user_id").alias("unique_users"), F.count(F.lit(1)).alias("rows")
    )


def regional_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics per region attribute plus an all-regions row, each recomputed.

    A row counts once per region however many records of that region it
    touches, and once in the total if it has any region.  The distinct
    regions of a row come from its own matches (the index carries each
    record's region), and one extra entry with a null region stands for the
    total, so a single aggregation produces both levels without de-duplicating
    pairs across the cluster.
    """
    located = sj.locate(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    regions = F.array_distinct(F.filter(F.transform("matches", lambda m: m["region"]), lambda r: r.isNotNull()))
    entries = F.when(
        F.size(regions) > 0,
        F.transform(F.concat(regions, F.array(F.lit(None).cast("string"))), lambda r: F.struct(r.alias("region"))),
    )
    # explode_outer keeps the optimizer from re-evaluating the matches in an inferred filter.
    occ = (
        located.where(F.col("ts").isNotNull())
        .select("user_id", "category", month_end("ts").alias("datetime"), F.explode_outer(entries).alias("_e"))
        .where(F.col("_e").isNotNull())
    )
    return occ.groupBy(F.col("_e.region").alias("region"), "datetime").agg(
        F.count(F.lit(1)).alias("features"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count(F.when(F.col("category") == "building", 1)).alias("building_count"),
        F.count(F.when(F.col("category") == "highway", 1)).alias("highway_count"),
    )


def _contains_pairs(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> DataFrame:
    return sj.join_contains(inputs.points(spark, tables_dir, rows), inputs.index(spark, tables_dir))


def zone_totals_from_rows(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Buildings and highways strictly inside each record, by category prefix, zeros included."""
    counts = M.prefix_counts(_contains_pairs(spark, tables_dir, rows), ["zone_id"])
    return M.complete_zones(inputs.layer(spark, tables_dir), counts, TOTALS)


def zone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone totals of the newest CSV export file."""
    key = S.latest_file(tables.export_objects(spark, tables_dir)).first()["key"]
    rows = tables.map_features(spark, tables_dir).where(F.col("source_key") == F.lit(key))
    return zone_totals_from_rows(spark, tables_dir, rows)


def second_newest_folder_keys(spark: SparkSession, tables_dir: str) -> list[str]:
    """CSV keys of the second-newest folder (by name among folders holding CSV results)."""
    listing = tables.export_objects(spark, tables_dir)
    folders = [r["snapshot"] for r in S.csv_folders(listing).orderBy(F.col("snapshot").desc()).limit(2).collect()]
    folder = folders[-1]
    return sorted(r["key"] for r in listing.where(S.in_snapshot("key", folder)).select("key").collect())


def zone_totals_for_keys_from(
    spark: SparkSession, tables_dir: str, keys: list[str], missing: str = "raise"
) -> tuple[DataFrame, list[str]]:
    """Zone totals for named export keys and the keys the bucket lacks.

    ``missing='raise'`` fails on an absent key; ``'skip'`` only reports it.
    """
    listing = tables.export_objects(spark, tables_dir)
    present, absent = S.check_keys(listing, keys, missing)
    rows = tables.map_features(spark, tables_dir).where(F.col("source_key").isin(present))
    return zone_totals_from_rows(spark, tables_dir, rows), absent


def key_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone totals of the second-newest folder's files plus one absent key, skipping the absent one."""
    keys = second_newest_folder_keys(spark, tables_dir) + ["absent/none.csv"]
    totals, _ = zone_totals_for_keys_from(spark, tables_dir, keys, missing="skip")
    return totals


def zone_totals_delta_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone totals of the newest snapshot beside those of the snapshot before it.

    Both snapshots are counted in one pass: the snapshot is a grouping key and
    a conditional count splits it into columns.
    """
    listing = tables.export_objects(spark, tables_dir)
    now = S.latest_snapshot_name(listing)
    before = S.previous_snapshot_name(listing, now)
    rows = tables.map_features(spark, tables_dir)
    in_now = S.in_snapshot("source_key", now)
    in_before = S.in_snapshot("source_key", before) if before is not None else F.lit(False)
    rows = rows.where(in_now | in_before)
    pairs = sj.join_contains(
        inputs.points(spark, tables_dir, rows).withColumn("_now", F.col("source_key").startswith(now + "/")),
        inputs.index(spark, tables_dir),
    )
    b, h = starts_with("category", "building"), starts_with("category", "highway")
    counts = pairs.groupBy("zone_id").agg(
        F.count(F.when(b & F.col("_now"), 1)).alias("building_now"),
        F.count(F.when(b & ~F.col("_now"), 1)).alias("building_before"),
        F.count(F.when(h & F.col("_now"), 1)).alias("highway_now"),
        F.count(F.when(h & ~F.col("_now"), 1)).alias("highway_before"),
    )
    cols = ["building_now", "building_before", "highway_now", "highway_before"]
    return M.complete_zones(inputs.layer(spark, tables_dir), counts, cols).select("zone_id", *cols)


def category_counts_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _contains_pairs(spark, tables_dir)
    return pairs.groupBy("zone_id", "category").agg(F.count(F.lit(1)).alias("features"))


def zone_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file and record, contained rows; these partial counts add up to whole-input totals."""
    pairs = _contains_pairs(spark, tables_dir)
    return pairs.groupBy("source_key", "zone_id").agg(F.count(F.lit(1)).alias("features"))


def zone_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _contains_pairs(spark, tables_dir)
    b, h = starts_with("category", "building"), starts_with("category", "highway")
    kept = pairs.where(F.col("ts").isNotNull() & (b | h))
    return kept.groupBy("zone_id", month_end("ts").alias("datetime")).agg(
        F.count(F.when(b, 1)).alias("building_count"), F.count(F.when(h, 1)).alias("highway_count")
    )


CATEGORY_PATTERNS = ("building", "highway(_link)?", "other|link", "(?i)building|highway")


def zone_counts_by_pattern(spark: SparkSession, tables_dir: str, patterns: Sequence[str] = CATEGORY_PATTERNS) -> DataFrame:
    """Rows inside each boundary record for categories given as regular expressions."""
    return M.pattern_counts(inputs.layer(spark, tables_dir), _contains_pairs(spark, tables_dir), patterns)


def first_match_counts_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = sj.join_first_match(inputs.points(spark, tables_dir), inputs.index(spark, tables_dir))
    named = inputs.with_names(first, inputs.layer(spark, tables_dir))
    return named.groupBy("country_name").agg(F.count(F.lit(1)).alias("feature_count"))


def zone_feature_counts_from(rows: DataFrame, zones: DataFrame, index: sj.ZoneIndex, report_zones: DataFrame) -> DataFrame:
    """Features per reporting-layer record: rows read by position, first match, looked up by exact name."""
    pts = sj.spread(positional_points(rows))
    first = sj.join_first_match(pts, index)
    per_zone = first.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = (
        per_zone.join(sj.zone_attributes(zones), "zone_id")
        .where(F.col("country_na").isNotNull())
        .groupBy(F.col("country_na").alias("country_name"))
        .agg(F.sum("n").alias("feature_count"))
    )
    report = report_zones.select("zone_id", F.col("country_na").alias("country_name"))
    return report.join(per_name, "country_name", "left").select(
        "zone_id", "country_name", F.coalesce("feature_count", F.lit(0)).cast("long").alias("feature_count")
    )


def zone_feature_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_feature_counts_from(
        tables.map_features(spark, tables_dir),
        inputs.layer(spark, tables_dir),
        inputs.index(spark, tables_dir),
        tables.report_zones(spark, tables_dir),
    )


# Equivalent SQL (DuckDB) for the report jobs, used by the tests.
_NEWEST_SNAPSHOT = (
    "(SELECT split_part(key, '/', 1) FROM export_objects "
    "ORDER BY epoch(date_trunc('second', last_modified)) DESC, key ASC LIMIT 1)"
)
_NEWEST_CSV = (
    "(SELECT key FROM export_objects WHERE ends_with(key, '.csv') "
    "ORDER BY epoch(date_trunc('second', last_modified)) DESC, key ASC LIMIT 1)"
)
_REPORT_MEASURES = f"""{pairs_sql.MONTH_END_OF_TS} AS datetime, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE category = 'building') AS building_count,
       count(*) FILTER (WHERE category = 'highway') AS highway_count"""

MONTHLY_ZONE_METRICS_SQL = pairs_sql.PAIRS_PREFIX + f"""
SELECT country_name, {_REPORT_MEASURES}
FROM pairs
WHERE country_name IS NOT NULL AND ts IS NOT NULL
  AND starts_with(source_key, {_NEWEST_SNAPSHOT} || '/') AND ends_with(source_key, '.csv')
GROUP BY 1, 2"""

MONTHLY_ZONE_METRICS_ALL_SNAPSHOTS_SQL = pairs_sql.PAIRS_PREFIX + f"""
SELECT split_part(source_key, '/', 1) AS snapshot, country_name, {_REPORT_MEASURES}
FROM pairs
WHERE country_name IS NOT NULL AND ts IS NOT NULL AND ends_with(source_key, '.csv')
GROUP BY 1, 2, 3"""

MONTHLY_ZONE_METRICS_HISTORY_SQL = pairs_sql.PAIRS_PREFIX.replace(
    "FROM map_features",
    "FROM (SELECT * FROM map_features QUALIFY row_number() OVER "
    "(PARTITION BY feature_type, feature_id, version ORDER BY source_key DESC) = 1)",
) + f"""
SELECT country_name, {_REPORT_MEASURES}
FROM pairs WHERE country_name IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2"""

MONTHLY_METRICS_FROM_PARTS_SQL = pairs_sql.PAIRS_PREFIX + f"""
SELECT country_name, {_REPORT_MEASURES}
FROM pairs WHERE country_name IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2"""

MONTHLY_UNIQUE_USERS_SQL = pairs_sql.PAIRS_PREFIX + f"""
SELECT country_name, {pairs_sql.MONTH_END_OF_TS} AS datetime, count(DISTINCT user_id) AS unique_users
FROM pairs WHERE country_name IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2"""

MONTHLY_CATEGORY_COUNTS_SQL = pairs_sql.PAIRS_PREFIX + f"""
SELECT country_name, {pairs_sql.MONTH_END_OF_TS} AS datetime, category, count(*) AS count
FROM pairs WHERE country_name IS NOT NULL AND ts IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2, 3"""

DISTINCT_USERS_BY_ZONE_SQL = pairs_sql.PAIRS_PREFIX + """
SELECT country_name, count(DISTINCT user_id) AS unique_users, count(*) AS rows
FROM pairs WHERE country_name IS NOT NULL GROUP BY 1"""

REGIONAL_MONTHLY_METRICS_SQL = pairs_sql.PAIRS_PREFIX + f"""
, occ AS (
  SELECT DISTINCT rid, region, {pairs_sql.MONTH_END_OF_TS} AS datetime, user_id, category
  FROM pairs WHERE region IS NOT NULL AND ts IS NOT NULL
), total AS (
  SELECT DISTINCT rid, datetime, user_id, category FROM occ
)
SELECT region, datetime, count(*) AS features, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE category = 'building') AS building_count,
       count(*) FILTER (WHERE category = 'highway') AS highway_count
FROM occ GROUP BY 1, 2
UNION ALL
SELECT NULL, datetime, count(*), count(DISTINCT user_id),
       count(*) FILTER (WHERE category = 'building'), count(*) FILTER (WHERE category = 'highway')
FROM total GROUP BY 2"""

_PREFIX_TOTALS = """count(*) FILTER (WHERE starts_with(category, 'building')) AS building_count,
       count(*) FILTER (WHERE starts_with(category, 'highway')) AS highway_count"""


def _zone_totals_sql(row_filter: str) -> str:
    return pairs_sql.PAIRS_PREFIX + f"""
, counts AS (
  SELECT zone_id, {_PREFIX_TOTALS}
  FROM pairs WHERE location = 2 AND ({row_filter}) GROUP BY zone_id
)
SELECT z.zone_id, z.country_na AS country_name,
       coalesce(c.building_count, 0) AS building_count, coalesce(c.highway_count, 0) AS highway_count
FROM zones z LEFT JOIN counts c USING (zone_id)"""


ZONE_TOTALS_SQL = _zone_totals_sql(f"source_key = {_NEWEST_CSV}")

_SECOND_FOLDER = (
    "(SELECT s FROM (SELECT DISTINCT split_part(key, '/', 1) AS s FROM export_objects "
    "WHERE ends_with(key, '.csv')) ORDER BY s DESC LIMIT 1 OFFSET 1)"
)
KEY_TOTALS_SQL = _zone_totals_sql(
    f"starts_with(source_key, {_SECOND_FOLDER} || '/') AND ends_with(source_key, '.csv') "
    "AND source_key IN (SELECT key FROM export_objects)"
)

_PREVIOUS_SNAPSHOT = (
    "(SELECT max(split_part(key, '/', 1)) FROM export_objects WHERE ends_with(key, '.csv') "
    f"AND split_part(key, '/', 1) < {_NEWEST_SNAPSHOT})"
)
ZONE_TOTALS_DELTA_BETWEEN_SNAPSHOTS_SQL = pairs_sql.PAIRS_PREFIX + f"""
, tagged AS (
  SELECT zone_id, category,
         starts_with(source_key, {_NEWEST_SNAPSHOT} || '/') AS now_,
         starts_with(source_key, {_PREVIOUS_SNAPSHOT} || '/') AS before_
  FROM pairs WHERE location = 2 AND ends_with(source_key, '.csv')
), counts AS (
  SELECT zone_id,
         count(*) FILTER (WHERE now_ AND starts_with(category, 'building')) AS building_now,
         count(*) FILTER (WHERE before_ AND starts_with(category, 'building')) AS building_before,
         count(*) FILTER (WHERE now_ AND starts_with(category, 'highway')) AS highway_now,
         count(*) FILTER (WHERE before_ AND starts_with(category, 'highway')) AS highway_before
  FROM tagged GROUP BY zone_id
)
SELECT z.zone_id, coalesce(building_now, 0) AS building_now, coalesce(building_before, 0) AS building_before,
       coalesce(highway_now, 0) AS highway_now, coalesce(highway_before, 0) AS highway_before
FROM zones z LEFT JOIN counts USING (zone_id)"""

CATEGORY_COUNTS_BY_ZONE_SQL = pairs_sql.PAIRS_PREFIX + """
SELECT zone_id, category, count(*) AS features FROM pairs WHERE location = 2 GROUP BY 1, 2"""

ZONE_COUNTS_BY_FILE_SQL = pairs_sql.PAIRS_PREFIX + """
SELECT source_key, zone_id, count(*) AS features FROM pairs WHERE location = 2 GROUP BY 1, 2"""

ZONE_TOTALS_BY_MONTH_SQL = pairs_sql.PAIRS_PREFIX + f"""
SELECT zone_id, {pairs_sql.MONTH_END_OF_TS} AS datetime, {_PREFIX_TOTALS}
FROM pairs
WHERE location = 2 AND ts IS NOT NULL
  AND (starts_with(category, 'building') OR starts_with(category, 'highway'))
GROUP BY 1, 2"""

_PATTERN_ROWS = ", ".join(f"('{pattern}')" for pattern in CATEGORY_PATTERNS)
ZONE_COUNTS_BY_PATTERN_SQL = pairs_sql.PAIRS_PREFIX + f"""
SELECT z.zone_id, r.pattern, count(p.rid) AS features
FROM zones z CROSS JOIN (VALUES {_PATTERN_ROWS}) r(pattern)
LEFT JOIN pairs p ON p.zone_id = z.zone_id AND p.location = 2 AND regexp_matches(p.category, '^(?:' || r.pattern || ')')
GROUP BY 1, 2"""

FIRST_MATCH_COUNTS_BY_NAME_SQL = pairs_sql.PAIRS_PREFIX + pairs_sql.FIRST_MATCH_CTE + """
SELECT z.country_na AS country_name, count(*) AS feature_count
FROM first_match f JOIN zones z USING (zone_id) GROUP BY 1"""

ZONE_FEATURE_COUNTS_SQL = pairs_sql.PAIRS_PREFIX + pairs_sql.FIRST_MATCH_CTE + """
, per_name AS (
  SELECT z.country_na AS name, count(*) AS n
  FROM first_match f JOIN zones z USING (zone_id) WHERE z.country_na IS NOT NULL GROUP BY 1
)
SELECT r.zone_id, r.country_na AS country_name, coalesce(p.n, 0) AS feature_count
FROM report_zones r LEFT JOIN per_name p ON p.name = r.country_na"""
