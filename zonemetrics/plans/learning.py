"""Learning jobs with Spark ML: activity centres, monthly forecasts, category from tags.

All three train and score on the cluster (MLlib estimators aggregate over
partitions); nothing is collected except the fitted model parameters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import month_end
from zonemetrics.plans import inputs
from zonemetrics.plans.reports import named_intersects
from zonemetrics.sources import tables
from zonemetrics.sources.points import ID_COLUMNS, in_range

CENTRES = 12
SEED = 7
TAG_FEATURES = 1 << 14


def activity_centres(points: DataFrame, k: int = CENTRES, seed: int = SEED) -> DataFrame:
    """k-means centres of point locations with the rows assigned to each.

    Columns: ``center_id, lon, lat, rows``.
    """
    usable = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & in_range())
    vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(usable.select("lon", "lat"))
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features", predictionCol="center_id").fit(vec)
    sizes = model.transform(vec).groupBy("center_id").agg(F.count(F.lit(1)).alias("rows"))
    spark = points.sparkSession
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "center_id int, lon double, lat double",
    )
    return centres.join(sizes, "center_id", "left").select(
        "center_id", "lon", "lat", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def activity_centers_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_centres(inputs.points(spark, tables_dir))


def _month_index(d) -> F.Column:
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def forecast_next_month(monthly: DataFrame, measures: list[str]) -> DataFrame:
    """Least-squares linear trend per country name, evaluated one month after its last month.

    ``monthly``: ``country_name, datetime`` (month-end date) and measure
    columns.  Months without rows inside a name's history count as zero.
    Forecasts are clipped at zero; with a single month the forecast is that
    month's value.
    """
    idx = monthly.select("country_name", _month_index("datetime").alias("t"), *measures)
    span = idx.groupBy("country_name").agg(F.min("t").alias("t0"), F.max("t").alias("t1"))
    calendar = span.select("country_name", F.explode(F.sequence("t0", "t1")).alias("t"))
    filled = calendar.join(idx, ["country_name", "t"], "left").fillna(0, subset=measures)
    aggs = [F.max("t").alias("t_last"), F.count(F.lit(1)).cast("int").alias("history_months")]
    for m in measures:
        aggs += [
            F.regr_slope(F.col(m).cast("double"), F.col("t").cast("double")).alias(f"{m}_slope"),
            F.regr_intercept(F.col(m).cast("double"), F.col("t").cast("double")).alias(f"{m}_icpt"),
            F.avg(F.col(m).cast("double")).alias(f"{m}_mean"),
        ]
    fit = filled.groupBy("country_name").agg(*aggs)
    t_next = F.col("t_last") + 1
    outs = []
    for m in measures:
        trend = F.col(f"{m}_icpt") + F.col(f"{m}_slope") * t_next.cast("double")
        outs.append(F.greatest(F.lit(0.0), F.coalesce(trend, F.col(f"{m}_mean"))).alias(f"{m}_forecast"))
    month = F.last_day(F.make_date((t_next / 12).cast("int"), (t_next % 12 + 1).cast("int"), F.lit(1)))
    return fit.select("country_name", month.alias("forecast_month"), *outs, "history_months")


def monthly_activity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's building and highway rows per country name from the full monthly history."""
    pairs = named_intersects(spark, tables_dir).where(F.col("country_name").isNotNull() & F.col("ts").isNotNull())
    monthly = pairs.groupBy("country_name", month_end("ts").alias("datetime")).agg(
        F.count(F.when(F.col("category") == "building", 1)).alias("building"),
        F.count(F.when(F.col("category") == "highway", 1)).alias("highway"),
    )
    return forecast_next_month(monthly, ["building", "highway"])


def tag_tokens(tags: str = "tags") -> F.Column:
    """Tag pairs and tag keys of ``key=value;...`` text, as one token array."""
    pairs = F.split(F.coalesce(F.col(tags), F.lit("")), ";")
    keys = F.transform(pairs, lambda t: F.concat(F.lit("key:"), F.substring_index(t, "=", 1)))
    return F.filter(F.array_union(pairs, keys), lambda t: (t != "") & (t != "key:"))


def category_model(labelled: DataFrame):
    """Fit a logistic model of building (1) versus highway (0) on tag tokens."""
    data = labelled.select(tag_tokens().alias("tokens"), (F.col("category") == "building").cast("double").alias("label"))
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=TAG_FEATURES),
            LogisticRegression(maxIter=50, regParam=0.001),
        ]
    )
    return pipe.fit(data)


def predict_category(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("tokens", tag_tokens()))
    p_building = vector_to_array("probability")[1]
    return scored.select(
        *[c for c in rows.columns],
        F.when(F.col("tags").isNotNull(), F.when(p_building >= 0.5, "building").otherwise("highway")).alias(
            "predicted_category"
        ),
        F.when(F.col("tags").isNotNull(), F.greatest(p_building, 1 - p_building)).alias("confidence"),
    )


def category_from_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a category, with the category learnt from rows labelled exactly building or highway."""
    rows = tables.map_features(spark, tables_dir).select(*ID_COLUMNS, F.col("building_or_hwy").alias("category"), "tags")
    labelled = rows.where(F.col("category").isin("building", "highway") & F.col("tags").isNotNull())
    model = category_model(labelled)
    missing = rows.where(F.col("category").isNull()).drop("category")
    return predict_category(model, missing)
