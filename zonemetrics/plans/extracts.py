"""Each country's edits as a data set of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import parse_coordinate
from zonemetrics.operators import spatial_join as sj
from zonemetrics.plans import inputs
from zonemetrics.plans.pairs_sql import PAIRS_PREFIX
from zonemetrics.session import scratch_folder
from zonemetrics.sinks.tables import current_table, replace_tables
from zonemetrics.sources import tables

EXTRACTS = "extracts"


def _folder(name: Column) -> Column:
    """Folder of a country name: a digest, as names may be empty, differ only in case, or hold a slash."""
    return F.concat(F.lit("name-"), F.md5(name))


def rows_by_country(rows: DataFrame, zones: DataFrame, index: sj.ZoneIndex) -> DataFrame:
    """Every row with each country name that it touches: ``country_name``, then the row's own columns.

    A row that touches several records of one name comes once.  For that, a
    record gives way to earlier ones of its name among the row's matches, which
    needs no comparison between rows, so repeated rows all stay.
    """
    earlier = zones.select(F.col("country_na").alias("_name"), F.col("zone_id").alias("_other"))
    names = zones.where("country_na is not null").select("zone_id", F.col("country_na").alias("country_name"))
    names = names.join(earlier, (F.col("_name") == F.col("country_name")) & (F.col("_other") < F.col("zone_id")), "left")
    names = names.groupBy("zone_id", "country_name").agg(F.collect_list("_other").alias("earlier"))  # records of one name

    points = rows.select(F.struct(*rows.columns).alias("row"), parse_coordinate("lon").alias("lon"), parse_coordinate("lat").alias("lat"))
    matched = sj.locate(points, index).select("row", F.col("matches.zone_id").alias("zone_ids"))
    pairs = matched.select("row", "zone_ids", F.explode_outer("zone_ids").alias("zone_id")).where("zone_id is not null")
    once = pairs.join(F.broadcast(names), "zone_id").where(~F.arrays_overlap("zone_ids", "earlier"))
    return once.select("country_name", "row.*")


def write_extracts(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Replace all extracts below ``root``.  Large countries are written by several tasks, small ones by one."""
    foldered = rows.withColumn("extract", _folder(F.col("country_name"))).hint("rebalance", "extract")
    replace_tables(spark, root, {EXTRACTS: foldered}, partition_by=("extract",))


def read_extract(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """One country's extract, read from its own folder alone, or all of them."""
    extracts = current_table(spark, root, EXTRACTS)
    return (extracts if name is None else extracts.where(F.col("extract") == _folder(F.lit(name)))).drop("extract")


def write_country_extracts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every country's edits as an extract of its own, and read them back."""
    root = root or scratch_folder(spark, "extracts")
    rows = rows_by_country(tables.map_features(spark, tables_dir), inputs.layer(spark, tables_dir), inputs.index(spark, tables_dir))
    write_extracts(spark, rows, root)
    return read_extract(spark, root)


# Equivalent SQL (DuckDB), used by the tests.
WRITE_COUNTRY_EXTRACTS_SQL = PAIRS_PREFIX.replace("SELECT row_number() OVER () AS rid", "SELECT map_features AS edit, row_number() OVER () AS rid") + """
SELECT country_name, unnest(edit) FROM (SELECT DISTINCT rid, country_name, edit FROM pairs WHERE country_name IS NOT NULL)"""
