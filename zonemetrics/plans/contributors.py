"""Editor-centred jobs: top and new contributors, per-editor activity, approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import month_end
from zonemetrics.operators import spatial_join as sj
from zonemetrics.operators.sessions import session_starts
from zonemetrics.plans import inputs, pairs_sql
from zonemetrics.plans.reports import named_intersects
from zonemetrics.sources import tables
from zonemetrics.sources.points import typed_points

TOP_EDITORS = 3
SAMPLE_PER_NAME = 100
SAMPLE_SEED = 20160101


def top_contributors_by_zone(spark: SparkSession, tables_dir: str, top: int = TOP_EDITORS) -> DataFrame:
    """The ``top`` editors with most intersecting rows per country name.

    Rows are first reduced to one count per (name, editor); the ranking
    window then sorts editors, never raw rows.
    """
    pairs = named_intersects(spark, tables_dir).where(
        F.col("country_name").isNotNull() & F.col("user_id").isNotNull()
    )
    counts = pairs.groupBy("country_name", "user_id").agg(F.count(F.lit(1)).alias("features"))
    w = Window.partitionBy("country_name").orderBy(F.col("features").desc(), F.col("user_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("country_name", "rank", "user_id", "features")


def new_contributors_by_zone_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and month: editors active there and those appearing there for the first time."""
    pairs = named_intersects(spark, tables_dir).where(
        F.col("country_name").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    )
    active = pairs.select("country_name", month_end("ts").alias("datetime"), "user_id").distinct()
    w = Window.partitionBy("country_name", "user_id")
    marked = active.withColumn("first", F.min("datetime").over(w))
    return marked.groupBy("country_name", "datetime").agg(
        F.count(F.when(F.col("datetime") == F.col("first"), 1)).alias("new_users"),
        F.count(F.lit(1)).alias("active_users"),
    )


def user_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per editor and month: rows, buildings, highways and distinct country names touched.

    One aggregation over the rows with their matches exploded: the first
    match (or the unmatched row itself) carries the row counts, every match
    carries a name for the distinct count.
    """
    pts = inputs.points(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    located = sj.locate(pts, inputs.index(spark, tables_dir))
    exploded = located.select("*", F.posexplode_outer("matches").alias("_pos", "_m"))
    names = sj.zone_attributes(inputs.layer(spark, tables_dir)).select(
        F.col("zone_id").alias("_zid"), F.col("country_na").alias("_name")
    )
    with_names = exploded.join(names, F.col("_m.zone_id") == F.col("_zid"), "left")
    once = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return with_names.groupBy("user_id", month_end("ts").alias("datetime")).agg(
        F.count(F.when(once, 1)).alias("features"),
        F.count(F.when(once & (F.col("category") == "building"), 1)).alias("building_count"),
        F.count(F.when(once & (F.col("category") == "highway"), 1)).alias("highway_count"),
        F.count_distinct("_name").alias("zones_touched"),
    )


def approx_monthly_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct editors per name and month, counted over 64-bit hashes of the editor text.

    Distinct 8-byte hashes are far cheaper to shuffle and compare than editor
    strings; the count is off only when two editors of one group share a
    64-bit hash (expected collisions ~ n^2 / 2^65).  A HyperLogLog sketch
    would be cheaper still but cannot keep small groups within 5%.
    """
    pairs = named_intersects(spark, tables_dir).where(F.col("country_name").isNotNull() & F.col("ts").isNotNull())
    hashed = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return pairs.groupBy("country_name", month_end("ts").alias("datetime")).agg(
        F.count_distinct(hashed).cast("double").alias("approx_unique_users")
    )


def approx_top_contributors(spark: SparkSession, tables_dir: str, share: float = 0.0075) -> DataFrame:
    """Editors holding at least ``share`` of all rows with an editor.

    Per-editor counts are combined on the map side, so the shuffle carries
    one partial count per editor and task; the total comes from the same
    counts.  Counts are exact, which is within any approximation bound.
    """
    rows = tables.map_features(spark, tables_dir).where(F.col("user").isNotNull())
    counts = rows.groupBy(F.col("user").alias("user_id")).agg(F.count(F.lit(1)).alias("features")).persist()
    total = counts.agg(F.sum("features")).first()[0] or 0
    heavy = counts.where(F.col("features") >= F.lit(share * total))
    return heavy.select("user_id", F.col("features").cast("double").alias("features"))


def approx_rows_per_user_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99) of rows per editor; rank error at most 1 / accuracy."""
    qs = [0.5, 0.9, 0.99]
    per_user = tables.map_features(spark, tables_dir).where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("rows")
    )
    values = per_user.agg(F.percentile_approx("rows", qs, accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "rows_at_q")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("rows_at_q").cast("double").alias("rows_at_q"),
    )


def sample_rows_per_zone(
    spark: SparkSession, tables_dir: str, per_name: int = SAMPLE_PER_NAME, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A uniform sample without replacement of ``per_name`` intersecting pairs per country name.

    Each pair gets a uniform key from a seeded hash of its row, the name and its
    number among equal rows, so a seed gives the same sample however the input
    is partitioned; the sample is the ``per_name``
    smallest keys of its name.  To keep a very large country out of a single
    sorting task, pairs are first thinned by a per-name key threshold chosen
    to keep about three times the sample; a name that keeps too few (which is
    astronomically unlikely) is taken whole instead, so the result is exact.
    """
    pairs = named_intersects(spark, tables_dir).where(F.col("country_name").isNotNull())
    row = ["country_name", "source_key", "feature_type", "feature_id", "version"]
    copies = pairs.groupBy(*row).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.select(*row, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    key = F.pmod(F.xxhash64(F.lit(seed), *row, "_copy"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    keyed = numbered.select(*row, key.alias("_u")).persist()
    sizes = keyed.groupBy("country_name").agg(F.count(F.lit(1)).alias("_n"))
    limits = sizes.select(
        "country_name", "_n", F.least(F.lit(1.0), F.lit(3.0 * per_name) / F.col("_n")).alias("_p")
    )
    thinned = keyed.join(F.broadcast(limits), "country_name").where(F.col("_u") < F.col("_p"))
    short = [
        r["country_name"]
        for r in thinned.groupBy("country_name", "_n")
        .agg(F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") < F.least(F.col("_n"), F.lit(per_name)))
        .select("country_name")
        .collect()
    ]
    if short:
        thinned = thinned.where(~F.col("country_name").isin(short)).unionByName(
            keyed.where(F.col("country_name").isin(short)).join(F.broadcast(limits), "country_name")
        )
    w = Window.partitionBy("country_name").orderBy("_u")
    return (
        thinned.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= per_name)
        .select("country_name", "source_key", "feature_type", "feature_id", "version")
    )


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts of editors by the month of their first edit, and how many were active again in later months."""
    points = typed_points(tables.map_features(spark, tables_dir), keep=[]).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    months = points.select("user_id", month_end("ts").alias("month")).distinct()
    firsts = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    since = F.round(F.months_between("month", "cohort")).cast("int")  # both are last days of months
    active = months.join(firsts, "user_id").groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_users"))
    whole = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_since", "active_users", whole.alias("cohort_size"))


SESSION_GAP_MINUTES = 60


def editing_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Every editor's working sessions, with the different edit states made in each."""
    edit = ["feature_type", "feature_id", "version"]
    points = typed_points(tables.map_features(spark, tables_dir), keep=edit)
    edits = points.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "ts", *edit).distinct()
    sessions = session_starts(edits, "user_id", "ts", gap_minutes)
    return sessions.groupBy("user_id", "session_start").agg(F.max("ts").alias("session_end"), F.count_distinct(*edit).alias("edits"))


# Equivalent SQL (DuckDB) for the exact editor jobs, used by the tests.
CONTRIBUTOR_RETENTION_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
, edits AS (
  SELECT user_id, {pairs_sql.MONTH_END_OF_TS} AS month, min({pairs_sql.MONTH_END_OF_TS}) OVER (PARTITION BY user_id) AS cohort
  FROM pts WHERE user_id IS NOT NULL AND ts IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM edits GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(DISTINCT user_id) AS active_users, any_value(cohort_size) AS cohort_size
FROM edits JOIN sizes USING (cohort) GROUP BY 1, 2"""

EDITING_SESSIONS_SQL = f"""
WITH {pairs_sql.POINTS_CTE}
, times AS (SELECT DISTINCT user_id, ts FROM pts WHERE user_id IS NOT NULL AND ts IS NOT NULL
), gaps AS (
  SELECT user_id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 60 MINUTE, true) AS begins FROM times
), numbered AS (SELECT user_id, ts, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT (feature_type, feature_id, version)) AS edits
FROM numbered JOIN pts USING (user_id, ts) GROUP BY user_id, number"""

TOP_CONTRIBUTORS_BY_ZONE_SQL = pairs_sql.PAIRS_PREFIX + """
, counts AS (
  SELECT country_name, user_id, count(*) AS features FROM pairs
  WHERE country_name IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
)
SELECT country_name, CAST(rank AS INTEGER) AS rank, user_id, features FROM (
  SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY features DESC, user_id ASC) AS rank FROM counts
) WHERE rank <= 3"""

NEW_CONTRIBUTORS_BY_ZONE_MONTH_SQL = pairs_sql.PAIRS_PREFIX + f"""
, active AS (
  SELECT DISTINCT country_name, {pairs_sql.MONTH_END_OF_TS} AS datetime, user_id FROM pairs
  WHERE country_name IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
), firsts AS (
  SELECT *, min(datetime) OVER (PARTITION BY country_name, user_id) AS first FROM active
)
SELECT country_name, datetime, count(*) FILTER (WHERE datetime = first) AS new_users, count(*) AS active_users
FROM firsts GROUP BY 1, 2"""

USER_MONTHLY_ACTIVITY_SQL = pairs_sql.PAIRS_PREFIX + f"""
, per_month AS (
  SELECT user_id, {pairs_sql.MONTH_END_OF_TS} AS datetime, count(*) AS features,
         count(*) FILTER (WHERE category = 'building') AS building_count,
         count(*) FILTER (WHERE category = 'highway') AS highway_count
  FROM pts WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), touched AS (
  SELECT user_id, {pairs_sql.MONTH_END_OF_TS} AS datetime, count(DISTINCT country_name) AS n
  FROM pairs WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT m.user_id, m.datetime, m.features, m.building_count, m.highway_count, coalesce(t.n, 0) AS zones_touched
FROM per_month m LEFT JOIN touched t USING (user_id, datetime)"""
