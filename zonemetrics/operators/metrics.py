"""Aggregations of point-zone pairs into report metrics.

All aggregates here are single ``groupBy`` stages: Spark combines partial
results on the map side before the shuffle, and distinct counts are rewritten
into a two-level aggregation, so a hot zone or a prolific editor is reduced
before it reaches one task.  Distinct users are never summed across months,
zones or files; they are recomputed from the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import matches_pattern, month_end, starts_with

REPORT_CATEGORIES = ("building", "highway")


def _count_where(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def monthly_zone_metrics(pairs: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """Distinct editors and exact-category counts per country name and month.

    ``pairs`` carries ``country_name``, ``ts``, ``user_id`` and ``category``.
    Pairs with a null name or time drop out; null users are not counted as
    editors; a category counts only when its text equals the listed value.
    The user count and the category counts come from one aggregation.
    """
    keyed = pairs.where(F.col("country_name").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "datetime", month_end("ts")
    )
    measures = [F.count_distinct("user_id").alias("unique_users")]
    measures += [_count_where(F.col("category") == F.lit(c)).alias(f"{c}_count") for c in categories]
    return keyed.groupBy("country_name", "datetime").agg(*measures)


def monthly_unique_users(pairs: DataFrame) -> DataFrame:
    keyed = pairs.where(F.col("country_name").isNotNull() & F.col("ts").isNotNull())
    return keyed.groupBy("country_name", month_end("ts").alias("datetime")).agg(
        F.count_distinct("user_id").alias("unique_users")
    )


def monthly_category_counts(pairs: DataFrame) -> DataFrame:
    """Pairs per name, month and raw category text; null keys drop out."""
    keyed = pairs.where(
        F.col("country_name").isNotNull() & F.col("ts").isNotNull() & F.col("category").isNotNull()
    )
    return keyed.groupBy("country_name", month_end("ts").alias("datetime"), "category").agg(
        F.count(F.lit(1)).alias("count")
    )


def pivot_categories(counts: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """One ``<category>_count`` column per listed category; unlisted values get no column.

    The category list is explicit, so a category absent from the data still
    gets its column (all zeros) and Spark needs no extra job to find values.
    """
    pivoted = counts.groupBy("country_name", "datetime").pivot("category", list(categories)).agg(F.sum("count"))
    return pivoted.select(
        "country_name",
        "datetime",
        *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(f"{c}_count") for c in categories],
    )


def merge_metrics(users: DataFrame, pivoted: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """Full outer merge on name and month, missing measures set to 0."""
    merged = users.join(pivoted, ["country_name", "datetime"], "full_outer")
    fills = ["unique_users"] + [f"{c}_count" for c in categories]
    return merged.select(
        "country_name",
        "datetime",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in fills],
    )


def prefix_counts(pairs: DataFrame, keys: Sequence[str], prefixes: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """Per key, pairs whose category starts with each prefix (case-sensitive, untrimmed)."""
    return pairs.groupBy(*keys).agg(
        *[_count_where(starts_with("category", p)).alias(f"{p}_count") for p in prefixes]
    )


def pattern_counts(zones: DataFrame, pairs: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """``zone_id, pattern, features``: pairs of every record whose category matches each pattern, zeros included.

    Pairs are first counted by category text, so each pattern meets a text once
    per record instead of once per row.
    """
    texts = pairs.where(F.col("category").isNotNull()).groupBy("zone_id", "category").agg(F.count(F.lit(1)).alias("n"))
    counts = texts.groupBy("zone_id").agg(*[F.sum(F.when(matches_pattern("category", p), F.col("n"))).alias(f"n{i}") for i, p in enumerate(patterns)])
    listed = F.array(*[F.struct(F.lit(p).alias("pattern"), F.coalesce(f"n{i}", F.lit(0)).cast("long").alias("features")) for i, p in enumerate(patterns)])
    return zones.select("zone_id").join(counts, "zone_id", "left").select("zone_id", F.inline(listed))


def complete_zones(
    zones: DataFrame, counts: DataFrame, measures: Sequence[str], key: str = "zone_id"
) -> DataFrame:
    """Every zone record with its counts, 0 where it has none, in record order.

    The zone layer is the small side; counts were already aggregated to one
    row per record, so this join moves no point rows.
    """
    joined = zones.select("zone_id", F.col("country_na").alias("country_name")).join(counts, key, "left")
    return joined.select(
        "zone_id",
        "country_name",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures],
    )


def merge_counts(partials: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Add partial count tables (for example per export file) by key.

    Valid only for additive counts; distinct users must be recomputed instead.
    """
    return partials.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
