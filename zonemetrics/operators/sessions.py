"""Splitting event times into sessions wherever a longer pause occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import utc_date


def session_starts(events: DataFrame, who: str, when: str, gap_minutes: int = 60) -> DataFrame:
    """``events`` with ``session_start``, the first time of the session that each belongs to.

    A session goes on while no more than ``gap_minutes`` pass between one time
    and the next; exactly that long still continues it.  Neither ``who`` nor
    ``when`` may be null.

    One account may hold a large share of all events, so its times are sorted day
    by day.  What a day needs from earlier ones, the last time and the last
    session start, comes from a table with one row per account and day.
    """
    pause = F.lit(gap_minutes * 60_000_000)
    days = events.withColumn("_day", utc_date(when))
    edges = days.groupBy(who, "_day").agg(F.max(when).alias("_last"))
    earlier = Window.partitionBy(who).orderBy("_day")
    edges = edges.select(who, "_day", F.lag("_last").over(earlier).alias("_before"))
    within = Window.partitionBy(who, "_day").orderBy(when)
    so_far = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.lag(when).over(within), "_before")
    begins = before.isNull() | (F.unix_micros(when) - F.unix_micros(before) > pause)
    marked = days.join(edges, [who, "_day"]).withColumn("_begins", F.when(begins, F.col(when))).withColumn("_start", F.max("_begins").over(so_far))
    starts = marked.groupBy(who, "_day").agg(F.max("_begins").alias("_begun"))
    carried = F.last("_begun", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    open_sessions = starts.select(who, "_day", carried.alias("_carried"))
    return marked.join(open_sessions, [who, "_day"]).select(*events.columns, F.coalesce("_start", "_carried").alias("session_start"))
