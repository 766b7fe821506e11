"""What stood on the map at each month's end, from the edits of every element."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import utc_date
from zonemetrics.operators import spatial_join as sj
from zonemetrics.operators.metrics import REPORT_CATEGORIES
from zonemetrics.plans import inputs, pairs_sql
from zonemetrics.plans.reports import latest_states
from zonemetrics.sources import tables
from zonemetrics.sources.points import typed_points

ELEMENT = ["feature_type", "feature_id"]
FIRST_MONTH, LAST_MONTH = (2016, 1), (2017, 12)


def _number(month: tuple[int, int]) -> int:
    return 12 * month[0] + month[1] - 1


def standing_spans(points: DataFrame) -> DataFrame:
    """Each element's versions with the months at whose ends they stand: ``month`` up to before ``until``.

    An element stands in its greatest version so far, so a version ends when any
    greater one begins, and never stands if that was in or before its own month.
    Months are numbered; ``until`` is null for versions that still stand.
    Versions without a time are passed over.
    """
    month = 12 * F.year(utc_date("ts")) + F.month(utc_date("ts")) - 1
    greater = Window.partitionBy(*ELEMENT).orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    dated = points.where(F.col("ts").isNotNull()).withColumn("month", month).withColumn("until", F.min("month").over(greater))
    return dated.where(F.col("until").isNull() | (F.col("month") < F.col("until")))


def mapped_stock_by_month(spark: SparkSession, tables_dir: str, first: tuple[int, int] = FIRST_MONTH, last: tuple[int, int] = LAST_MONTH) -> DataFrame:
    """Buildings and highways standing in each country at the end of every month, zeros included.

    Every version adds one to its countries in its first month and takes it away
    when it ends; running sums over these few changes give the stock, so no
    element is counted month by month.
    """
    columns = [*ELEMENT, "version", "lat", "lon", "building_or_hwy", "user", "timestamp", "source_key"]
    states = latest_states(tables.map_features(spark, tables_dir).select(*columns))
    spans = standing_spans(typed_points(states, keep=[*ELEMENT, "version"])).where(F.col("category").isin(*REPORT_CATEGORIES))
    layer = inputs.layer(spark, tables_dir)
    pairs = inputs.with_names(sj.join_intersects(spans, inputs.index(spark, tables_dir)), layer).where(F.col("country_name").isNotNull())
    once = pairs.select(*ELEMENT, "version", "category", "month", "until", "country_name").distinct()  # a name may have several records

    start = F.greatest("month", F.lit(_number(first)))
    changes = F.array(F.struct(start.alias("month"), F.lit(1).alias("change")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))
    moved = once.where(F.col("until").isNull() | (F.col("until") > _number(first))).select("country_name", "category", F.inline(changes))
    sums = [F.sum(F.when(F.col("category") == c, F.col("change")).otherwise(0)).alias(c) for c in REPORT_CATEGORIES]
    monthly = moved.where(F.col("month") <= _number(last)).groupBy("country_name", "month").agg(*sums)

    names = layer.where("country_na is not null").select(F.col("country_na").alias("country_name")).distinct()
    grid = names.select("country_name", F.explode(F.sequence(F.lit(_number(first)), F.lit(_number(last)))).alias("month"))
    so_far = Window.partitionBy("country_name").orderBy("month")
    stock = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(f"{c}_count") for c in REPORT_CATEGORIES]
    month_end = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)))
    return grid.join(monthly, ["country_name", "month"], "left").select("country_name", month_end.alias("datetime"), *stock)


# Equivalent SQL (DuckDB), used by the tests: every element looked up again for every month.
MAPPED_STOCK_BY_MONTH_SQL = pairs_sql.PAIRS_PREFIX.replace(
    "FROM map_features",
    "FROM (SELECT * FROM map_features QUALIFY row_number() OVER "
    "(PARTITION BY feature_type, feature_id, version ORDER BY source_key DESC) = 1)",
) + """
, months AS (
  SELECT unnest(generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2017-12-01', INTERVAL 1 MONTH)) AS month
), standing AS (
  SELECT month, feature_type, feature_id, max(version) AS version
  FROM months JOIN pts ON timezone('UTC', ts) < month + INTERVAL 1 MONTH GROUP BY 1, 2, 3
), named AS (
  SELECT DISTINCT month, country_name, feature_type, feature_id, category
  FROM standing JOIN pairs USING (feature_type, feature_id, version)
)
SELECT z.country_name, last_day(CAST(m.month AS DATE)) AS datetime,
       count(*) FILTER (WHERE category = 'building') AS building_count,
       count(*) FILTER (WHERE category = 'highway') AS highway_count
FROM (SELECT DISTINCT country_na AS country_name FROM zones WHERE country_na IS NOT NULL) z CROSS JOIN months m
LEFT JOIN named n ON n.month = m.month AND n.country_name = z.country_name GROUP BY 1, 2"""
