"""Loading delivered CSV files, kept as texts in a table, into one table of points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonemetrics.session import scratch_folder
from zonemetrics.sources.csv_files import csv_records
from zonemetrics.sources.tables import table_path

COLUMNS = ["lat", "lon", "building_or_hwy", "user", "timestamp"]
DELIVERY_SCHEMA = "key string, last_modified timestamp, content string"


def load_deliveries(spark: SparkSession, deliveries: str, out: str, checkpoint: str) -> None:
    """Append the records of files that came since the last run to the Parquet table ``out``.

    The checkpoint and the table's own log see to it that a restart neither
    repeats nor skips files.  A file without one of the needed columns adds one
    row that names them in ``missing``.
    """
    files = spark.readStream.schema(DELIVERY_SCHEMA).option("maxFileAge", "36500d").parquet(deliveries)
    records = csv_records(files, COLUMNS, required=COLUMNS, keep_rejected=True)
    stream = records.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()


def delivered_points(spark: SparkSession, out: str) -> DataFrame:
    """Records of the accepted files, as text."""
    return spark.read.parquet(out).where("missing is null").withColumnRenamed("key", "source_key").drop("missing")


def rejected_files(spark: SparkSession, out: str) -> DataFrame:
    """Files that were not loaded: ``key`` and the ``missing`` columns."""
    return spark.read.parquet(out).where("missing is not null").select("key", "missing")


def load_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of the ``delivered_files`` table, whatever each file's column order or extra columns."""
    folder = scratch_folder(spark, "deliveries")
    # a stream takes a table that is one file only by a pattern
    load_deliveries(spark, table_path(tables_dir, "delivered_files") + "*", f"{folder}/points", f"{folder}/checkpoint")
    return delivered_points(spark, f"{folder}/points")
