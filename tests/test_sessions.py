"""Sessions worked out by hand: exact gaps, midnights and days without a new start."""

import datetime as dt

from zonemetrics.operators.sessions import session_starts


def test_gaps_and_midnights(spark):
    utc = dt.timezone.utc
    times = [dt.datetime(2017, 3, 1, 22, 30), dt.datetime(2017, 3, 1, 23, 30), dt.datetime(2017, 3, 2, 0, 30), dt.datetime(2017, 3, 2, 1, 30, 1)]
    all_night = [dt.datetime(2017, 3, 5, 23) + dt.timedelta(minutes=50 * i) for i in range(60)]  # goes on for more than a whole day
    rows = [("a", t.replace(tzinfo=utc), i) for i, t in enumerate([*times, times[0], *all_night])] + [("b", times[2].replace(tzinfo=utc), 99)]
    events = spark.createDataFrame(rows, "who string, at timestamp, n int").repartition(3)
    found = session_starts(events, "who", "at", 60)
    assert found.columns == ["who", "at", "n", "session_start"]
    got = {r.n: r.session_start.astimezone(utc).replace(tzinfo=None) for r in found.collect()}
    expected = [times[0]] * 3 + [times[3], times[0]] + [all_night[0]] * 60
    assert got == dict(enumerate(expected)) | {99: times[2]}
