"""Parsing of raw export text; the odd values below are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from zonemetrics.functions.parsing import month_end, parse_coordinate, parse_event_time, snapshot_of


def test_coordinates(spark):
    texts = ["12.5", " -2.6995815", "-21.4455570", "NaN", "n/a", "12,5", "", None, "+3", ".5", "1e5", "-0.0", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_coordinate("t").alias("v")).collect()]
    assert got == [12.5, -2.6995815, -21.445557, None, None, None, None, None, 3.0, 0.5, None, 0.0, None]
    assert str(got[11]) == "0.0"


def test_event_times(spark):
    texts = [
        "2016-01-22T14:41:26Z",
        "2016-01-26 18:39:05",
        "2016-01-31T23:30:00-08:00",
        "2016-02-01T02:00:00+05:30",
        "2016-01-02T09:26:54.250Z",
        "2017-13-45T00:00:00Z",
        "31/12/2017 10:00",
        "unknown",
        None,
        "1970-01-01T00:00:00Z",
        "2016-02-30T00:00:00Z",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(parse_event_time("t").alias("ts")).select(
        F.date_format(F.to_utc_timestamp("ts", spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM-dd HH:mm:ss.SSS").alias("s"),
        month_end("ts").alias("m"),
    ).collect()
    assert [r.s for r in out] == [
        "2016-01-22 14:41:26.000",
        "2016-01-26 18:39:05.000",
        "2016-02-01 07:30:00.000",
        "2016-01-31 20:30:00.000",
        "2016-01-02 09:26:54.250",
        None, None, None, None,
        "1970-01-01 00:00:00.000",
        None,
    ]
    assert [r.m for r in out][:4] == [dt.date(2016, 1, 31), dt.date(2016, 1, 31), dt.date(2016, 2, 29), dt.date(2016, 1, 31)]


def test_month_end_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2016-02-01T03:00:00Z",)], "t string")
        assert df.select(month_end(parse_event_time("t"))).first()[0] == dt.date(2016, 2, 29)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_snapshot_of(spark):
    df = spark.createDataFrame([("2018-03-12/a.csv",), ("2018-03-12/sub/b.csv",), ("top.csv",)], "k string")
    assert [r[0] for r in df.select(snapshot_of("k")).collect()] == ["2018-03-12", "2018-03-12", "top.csv"]


def test_strict_mode_raises_on_malformed_text(spark):
    import pytest

    from zonemetrics.sources.points import typed_points

    # made-up export rows for the test
    schema = "lat string, lon string, building_or_hwy string, user string, timestamp string"
    clean = spark.createDataFrame([("1.5", "2.5", "building", "u", "2016-01-01T00:00:00Z"), (None, None, None, None, None)], schema)
    assert typed_points(clean, keep=[], errors="raise").count() == 2
    dirty = spark.createDataFrame([("n/a", "2.5", "building", "u", "2016-01-01T00:00:00Z")], schema)
    assert typed_points(dirty, keep=[]).first().lat is None
    with pytest.raises(Exception, match="malformed lat"):
        typed_points(dirty, keep=[], errors="raise").collect()
