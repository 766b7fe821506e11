"""A hand-made boundary layer and export rows whose expected results are worked out by hand.

Everything here is made up for the tests.  Boxes are (xmin, ymin, xmax, ymax).
"""

from __future__ import annotations

import datetime as dt


def box(xmin, ymin, xmax, ymax, clockwise=True):
    ring = [(xmin, ymin), (xmin, ymax), (xmax, ymax), (xmax, ymin), (xmin, ymin)]
    if not clockwise:
        ring = ring[::-1]
    return [{"x": float(x), "y": float(y)} for x, y in ring]


def zone_rows(reverse=False):
    """(zone_id, country_na, properties, geometry) of six records."""

    def rec(i, name, parts, region="R1"):
        props = {"COUNTRY_NA": name or "", "REGION": region, "STATUS": "sovereign"}
        return (i, name, props, parts)

    c = not reverse
    return [
        rec(0, "Alpha", [[box(0, 0, 10, 10, c), box(4, 4, 6, 6, not c)]]),
        rec(1, "Beta", [[box(10, 0, 20, 10, c)]], "R2"),
        rec(2, "Isles", [[box(30, 0, 32, 2, c)], [box(34, 0, 36, 2, c)]]),
        rec(3, "Overlap", [[box(18, 8, 22, 12, c)]], "R2"),
        rec(4, "Alpha", [[box(-10, -10, -5, -5, c)]]),
        rec(5, "Empty", [[box(50, 50, 51, 51, c)]]),
    ]


ZONE_SCHEMA = (
    "zone_id int, country_na string, properties map<string,string>, "
    "geometry array<array<array<struct<x:double,y:double>>>>"
)

ROW_SCHEMA = (
    "feature_id bigint, feature_type string, version int, lat string, lon string, building_or_hwy string, "
    "user string, timestamp string, changeset bigint, tags string, source_key string"
)

# point_id, lon, lat, category, user, time
POINTS = [
    (1, "1", "1", "building", "u1", "2016-01-05T00:00:00Z"),
    (2, "2", "2", "building", "u1", "2016-01-31T23:59:59Z"),
    (3, "3", "1", "highway", "u2", "2016-02-01T00:00:00Z"),
    (4, "10", "5", "building", "u3", "2016-01-10T00:00:00Z"),
    (5, "5", "5", "building", "u1", "2016-01-10T00:00:00Z"),
    (6, "4", "5", "highway", "u2", "2016-02-29T12:00:00Z"),
    (7, "31", "1", "highway", None, "2016-01-15T00:00:00Z"),
    (8, "35", "1", "building_part", "u4", "2016-04-15T00:00:00Z"),
    (9, "19", "9", "building", "u5", "2016-01-20T00:00:00Z"),
    (10, "-7", "-7", "highway", "u1", "2016-01-21T00:00:00Z"),
    (11, "33", "1", "building", "u6", "2016-01-22T00:00:00Z"),
    (12, "15", "5", "other", "u7", "2016-01-23T00:00:00Z"),
    (13, "15", "6", "building", "u8", None),
    (14, None, "1", "building", "u9", "2016-01-24T00:00:00Z"),
]

SNAPSHOT_KEY = "2018-03-12/a.csv"


def export_rows(key=SNAPSHOT_KEY):
    return [
        (pid, "node", 1, lat, lon, cat, user, ts, 100 + pid, "building=yes", key)
        for pid, lon, lat, cat, user, ts in POINTS
    ]


def listing_rows(key=SNAPSHOT_KEY):
    t = dt.datetime(2018, 3, 12, 10, 0, 0)
    return [(key, t, 1000), (key + ".metadata", t + dt.timedelta(seconds=2), 10)]


LISTING_SCHEMA = "key string, last_modified timestamp, size_bytes bigint"

EXPECTED_MONTHLY = {
    ("Alpha", "2016-01-31"): (2, 3, 1),
    ("Alpha", "2016-02-29"): (1, 0, 2),
    ("Beta", "2016-01-31"): (3, 2, 0),
    ("Isles", "2016-01-31"): (0, 0, 1),
    ("Isles", "2016-04-30"): (1, 0, 0),
    ("Overlap", "2016-01-31"): (1, 1, 0),
}

# zone_id -> (building_count, highway_count) strictly inside, by prefix
EXPECTED_TOTALS = {0: (2, 1), 1: (2, 0), 2: (1, 1), 3: (1, 0), 4: (0, 1), 5: (0, 0)}

# zone_id -> features by first match, looked up by name in the same layer
EXPECTED_FIRST_MATCH = {0: 4, 1: 3, 2: 2, 3: 0, 4: 4, 5: 0}


def write_tables(spark, folder, reverse=False):
    spark.createDataFrame(zone_rows(reverse), ZONE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/zones.parquet")
    spark.createDataFrame(zone_rows(reverse), ZONE_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/report_zones.parquet"
    )
    spark.createDataFrame(export_rows(), ROW_SCHEMA).write.mode("overwrite").parquet(f"{folder}/map_features.parquet")
    spark.createDataFrame(listing_rows(), LISTING_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/export_objects.parquet"
    )
    return folder
