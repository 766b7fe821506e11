"""Reading the Parquet tables a deployment keeps under one folder.

``tables_dir`` holds one ``NAME.parquet`` per table: ``map_features`` (export
rows), ``export_objects`` (the bucket listing), ``zones`` (main boundary layer)
and ``report_zones`` (reporting layer).  Any Hadoop-compatible URI works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def map_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "map_features")


def export_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_objects")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")


def report_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_zones")
