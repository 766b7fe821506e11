"""Reports written by the command line hold what their jobs return."""

import csv
import os

from zonemetrics.__main__ import main
from zonemetrics.plans import reports


def _lines(path):
    with open(path, newline="") as file:
        return list(csv.reader(file))


def test_feature_counts_in_layer_order(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["feature-counts", tables, str(tmp_path / "counts.csv")])
    rows = reports.zone_feature_counts(spark, tables).orderBy("zone_id").collect()
    expected = [[r.country_name or "", str(r.feature_count)] for r in rows]
    assert _lines(tmp_path / "counts.csv") == [["country_name", "feature_count"], *expected]


def test_one_report_per_snapshot(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["snapshot-reports", tables, str(tmp_path)])
    found = {path.name: len(_lines(path)) - 1 for path in tmp_path.glob("*.csv")}
    sizes = reports.monthly_zone_metrics_all_snapshots(spark, tables).groupBy("snapshot").count().collect()
    assert found == {f"{r['snapshot']}-zone-metrics.csv": r["count"] for r in sizes}
