"""Jobs that write reports and read them back, to check what a consumer of the files sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.operators import snapshots as S
from zonemetrics.plans import reports
from zonemetrics.session import scratch_folder
from zonemetrics.sinks import reports as sink
from zonemetrics.sources import tables

TOTALS_SCHEMA = "country_name string, building_count bigint, highway_count bigint"
MONTHLY_SCHEMA = (
    "country_name string, datetime date, unique_users bigint, building_count bigint, highway_count bigint"
)


def write_zone_totals_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the zone totals twice to one file (the second replaces the first) and read it back."""
    out = out_dir or scratch_folder(spark, "zone-totals")
    path = f"{out}/zone_totals.csv"
    totals = reports.zone_totals(spark, tables_dir).persist()
    sink.write_zone_totals(totals, path)
    sink.write_zone_totals(totals, path)
    return sink.read_report_lines(spark, path, TOTALS_SCHEMA)


def write_monthly_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flagship report as one CSV named after its snapshot and read it back."""
    out = out_dir or scratch_folder(spark, "monthly-report")
    snapshot = S.latest_snapshot_name(tables.export_objects(spark, tables_dir))
    path = sink.write_monthly_report(reports.monthly_zone_metrics(spark, tables_dir), out, snapshot)
    name = path.rsplit("/", 1)[-1]
    lines = sink.read_report_lines(spark, path, MONTHLY_SCHEMA)
    return lines.select(F.lit(name).alias("file_name"), *lines.columns)


def write_report_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every dashboard file into one folder, replacing older ones, and read them back.

    The monthly report of each snapshot, zone totals of the newest file and of
    the second-newest folder, and features per record of the reporting layer.
    """
    out = out_dir or scratch_folder(spark, "report-set")
    sink.write_snapshot_reports(reports.monthly_zone_metrics_all_snapshots(spark, tables_dir), out)
    sink.write_zone_totals(reports.zone_totals(spark, tables_dir), f"{out}/zone-totals.csv")
    sink.write_zone_totals(reports.key_totals(spark, tables_dir), f"{out}/key-totals.csv")
    sink.write_feature_counts(reports.zone_feature_counts(spark, tables_dir), f"{out}/feature-counts.csv")
    return sink.read_report_set(spark, out)


def zone_totals_for_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zone totals of named export files, written as one CSV file; a name that the bucket lacks is skipped."""
    totals = reports.key_totals(spark, tables_dir).persist()
    sink.write_zone_totals(totals, f"{out_dir or scratch_folder(spark, 'key-totals')}/key-totals.csv")
    return totals


# Equivalent SQL (DuckDB) for the written files, used by the tests.
WRITE_ZONE_TOTALS_CSV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY zone_id) AS INTEGER) AS line, country_name, building_count, highway_count
FROM ({reports.ZONE_TOTALS_SQL})"""

WRITE_MONTHLY_REPORT_SQL = f"""
SELECT {reports._NEWEST_SNAPSHOT} || '-zone-metrics.csv' AS file_name,
       CAST(row_number() OVER (ORDER BY country_name, datetime) AS INTEGER) AS line,
       country_name, datetime, unique_users, building_count, highway_count
FROM ({reports.MONTHLY_ZONE_METRICS_SQL})"""

ZONE_TOTALS_FOR_KEYS_SQL = reports.KEY_TOTALS_SQL


def _lines_sql(name: str, order: str, columns: list[str], rows: str) -> str:
    fields = ", ".join(f"coalesce(CAST({column} AS VARCHAR), '')" for column in columns)
    return f"SELECT {name} AS file_name, CAST(row_number() OVER (PARTITION BY {name} ORDER BY {order}) AS INTEGER) AS line, [{fields}] AS fields FROM ({rows})"


_TOTALS = ["country_name", "building_count", "highway_count"]
WRITE_REPORT_SET_SQL = " UNION ALL ".join([
    _lines_sql("snapshot || '-zone-metrics.csv'", "country_name, datetime", ["country_name", "datetime", "unique_users", *_TOTALS[1:]], reports.MONTHLY_ZONE_METRICS_ALL_SNAPSHOTS_SQL),
    _lines_sql("'zone-totals.csv'", "zone_id", _TOTALS, reports.ZONE_TOTALS_SQL),
    _lines_sql("'key-totals.csv'", "zone_id", _TOTALS, reports.KEY_TOTALS_SQL),
    _lines_sql("'feature-counts.csv'", "zone_id", ["country_name", "feature_count"], reports.ZONE_FEATURE_COUNTS_SQL),
])
