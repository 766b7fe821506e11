"""The nightly load: clean points, quarantined rows and the current state of every map element."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import snapshot_of
from zonemetrics.plans.exports import CURRENT_FEATURE_VERSIONS_SQL, STATE_COLUMNS, VALIDATE_AND_QUARANTINE_POINTS_SQL, element_states, validate_points
from zonemetrics.session import scratch_folder
from zonemetrics.sinks.tables import current_table, replace_tables
from zonemetrics.sources import tables

ELEMENT = ("feature_type", "feature_id")


def upserted(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The current states after these edits; an older or repeated export never replaces a newer one."""
    rows = rows.select(*STATE_COLUMNS)
    return element_states(rows if current is None else current.select(*STATE_COLUMNS).unionByName(rows))


def load_edits(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Load all exported rows into the tables ``clean``, ``quarantine`` and ``current`` below ``root``.

    Usable rows go to ``clean`` as typed points, the others to ``quarantine``
    with the reason.  ``current`` keeps elements that it knows from earlier
    loads.  Running the same load again changes no table's content.
    """
    checked = validate_points(rows)
    replace_tables(spark, root, {
        "clean": checked.where("reason is null").drop("reason"),
        "quarantine": checked.where("reason is not null"),
        "current": upserted(current_table(spark, root, "current"), rows),
    })


def table_contents(spark: SparkSession, root: str) -> DataFrame:
    """Rows and different elements of every loaded table, by snapshot."""
    parts = [current_table(spark, root, name).select(F.lit(name).alias("table_name"), snapshot_of("source_key").alias("snapshot"), *ELEMENT) for name in ("clean", "quarantine", "current")]
    per_element = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("table_name", "snapshot", *ELEMENT).agg(F.count(F.lit(1)).alias("n"))
    return per_element.groupBy("table_name", "snapshot").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("elements"))


def load_edit_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all exports, load them again on top, and report what the tables hold."""
    root = root or scratch_folder(spark, "edit-tables")
    for _ in range(2):
        load_edits(spark, tables.map_features(spark, tables_dir), root)
    return table_contents(spark, root)


# Equivalent SQL (DuckDB), used by the tests.
LOAD_EDIT_TABLES_SQL = f"""
WITH checked AS ({VALIDATE_AND_QUARANTINE_POINTS_SQL}), current_states AS ({CURRENT_FEATURE_VERSIONS_SQL}), parts AS (
  SELECT CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantine' END AS table_name,
         split_part(source_key, '/', 1) AS snapshot, feature_type, feature_id FROM checked
  UNION ALL SELECT 'current', last_seen_snapshot, feature_type, feature_id FROM current_states
)
SELECT table_name, snapshot, count(*) AS rows, count(DISTINCT (feature_type, feature_id)) AS elements
FROM parts GROUP BY 1, 2"""
