"""Command-line entry points for scheduled or boot-time runs.

    python -m zonemetrics monthly-report TABLES_DIR OUT_DIR [--publish URI]
    python -m zonemetrics zone-totals TABLES_DIR OUT_FILE [--publish URI]
    python -m zonemetrics feature-counts TABLES_DIR OUT_FILE
    python -m zonemetrics snapshot-reports TABLES_DIR OUT_DIR
    python -m zonemetrics monthly-report-files BUCKET_ROOT ZONES_PARQUET OUT_DIR [--publish URI]
    python -m zonemetrics refresh BUCKET_ROOT ZONES_PARQUET OUT_DIR CHECKPOINT_DIR

``refresh`` is meant for a scheduler or a boot-time hook: it takes every CSV
result that arrived since its last run, recomputes the monthly report of each
snapshot folder that received files, and stops.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from zonemetrics.operators import snapshots as S
from zonemetrics.operators import spatial_join as sj
from zonemetrics.operators.zones import choose_cell_size
from zonemetrics.plans import reports
from zonemetrics.session import RECOMMENDED_CONF
from zonemetrics.sinks import reports as sink
from zonemetrics.sources import tables
from zonemetrics.streaming import arrivals


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="zonemetrics")
    sub = parser.add_subparsers(dest="job", required=True)
    m = sub.add_parser("monthly-report", help="monthly country report of the newest snapshot")
    m.add_argument("tables_dir")
    m.add_argument("out_dir")
    m.add_argument("--publish", help="metrics location; an existing report there is replaced")
    z = sub.add_parser("zone-totals", help="zone totals of the newest CSV file")
    z.add_argument("tables_dir")
    z.add_argument("out_file")
    z.add_argument("--publish", help="metrics location; an existing report there is kept")
    c = sub.add_parser("feature-counts", help="features per record of the reporting layer")
    c.add_argument("tables_dir")
    c.add_argument("out_file")
    s = sub.add_parser("snapshot-reports", help="monthly country report of every snapshot, one file each")
    s.add_argument("tables_dir")
    s.add_argument("out_dir")
    f = sub.add_parser("monthly-report-files", help="monthly report read straight from the export bucket")
    f.add_argument("bucket_root")
    f.add_argument("zones")
    f.add_argument("out_dir")
    f.add_argument("--publish", help="metrics location; an existing report there is replaced")
    r = sub.add_parser("refresh", help="refresh per-snapshot reports for files that arrived since the last run")
    r.add_argument("bucket_root")
    r.add_argument("zones")
    r.add_argument("out_dir")
    r.add_argument("checkpoint")
    r.add_argument("--files-per-trigger", type=int, default=16)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"zonemetrics-{args.job}")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if args.job == "refresh":
        zones = spark.read.parquet(args.zones)
        index = sj.build_index(zones, choose_cell_size(zones))
        handler = arrivals.refresh_reports_handler(spark, args.bucket_root, args.out_dir, index, zones)
        arrivals.run(spark, args.bucket_root, args.checkpoint, handler, args.files_per_trigger)
        print(f"{args.out_dir.rstrip('/')}/reports")
    elif args.job == "feature-counts":
        sink.write_feature_counts(reports.zone_feature_counts(spark, args.tables_dir), args.out_file)
        print(args.out_file)
    elif args.job == "snapshot-reports":
        found = reports.monthly_zone_metrics_all_snapshots(spark, args.tables_dir)
        print(*sink.write_snapshot_reports(found, args.out_dir), sep="\n")
    elif args.job in ("monthly-report", "monthly-report-files"):
        if args.job == "monthly-report":
            snapshot = S.latest_snapshot_name(tables.export_objects(spark, args.tables_dir))
            report = reports.monthly_zone_metrics(spark, args.tables_dir)
        else:
            zones = spark.read.parquet(args.zones)
            snapshot, report = reports.monthly_zone_metrics_from_bucket(spark, args.bucket_root, zones)
        report = report.persist()
        path = sink.write_monthly_report(report, args.out_dir, snapshot)
        if args.publish:
            cols = ["country_name", "datetime", "unique_users", "building_count", "highway_count"]
            uri = f"{args.publish.rstrip('/')}/{sink.report_name(snapshot)}"
            sink.publish_report(report.select(*cols), uri, ["country_name", "datetime"], mode="overwrite")
        print(path)
    else:
        totals = reports.zone_totals(spark, args.tables_dir).persist()
        sink.write_zone_totals(totals, args.out_file)
        if args.publish:
            sink.write_zone_totals(totals, args.publish, mode="ignore")
        print(args.out_file)


if __name__ == "__main__":
    main()
