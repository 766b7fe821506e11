"""Operators on the export bucket listing ``(key, last_modified, size_bytes)``.

Exports land in folders named after the snapshot date (``YYYY-MM-DD/...``).  A
listing is metadata: one row per object, never per edit, so choosing a
snapshot touches a few thousand rows at most.  Only single keys or folder
names are brought to the driver, to build file paths and pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import epoch_seconds, is_csv_key, snapshot_of


class MissingSnapshotError(ValueError):
    """Raised when a listing holds no object or no CSV result where one is required."""


def list_objects(listing: DataFrame) -> DataFrame:
    """Every object with its time, epoch seconds, snapshot folder and CSV flag."""
    return listing.select(
        "key",
        F.col("last_modified").alias("modified"),
        epoch_seconds("last_modified").alias("epoch_seconds"),
        snapshot_of("key").alias("snapshot"),
        is_csv_key("key").alias("is_csv"),
    )


def recency_order() -> list[Column]:
    """Newest first to the whole second, ties in ascending (binary) key order."""
    return [epoch_seconds("last_modified").desc(), F.col("key").asc()]


def sort_by_recency(listing: DataFrame) -> DataFrame:
    """The listing with its 1-based rank in recency order.

    The window has no partition key, which is fine for a listing (metadata
    only); it must not be used on edit rows.
    """
    w = Window.orderBy(*recency_order())
    return listing.select("key", "last_modified", F.row_number().over(w).cast("long").alias("rank"))


def latest_object(listing: DataFrame) -> DataFrame:
    """The single newest object (any type) as a one-row DataFrame."""
    return listing.orderBy(*recency_order()).limit(1)


def latest_file(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """The newest CSV result; raises :class:`MissingSnapshotError` if there is none."""
    top = listing.where(is_csv_key("key", suffix)).orderBy(*recency_order()).limit(1).select("key", "last_modified")
    if top.first() is None:
        raise MissingSnapshotError(f"no object ending with {suffix!r} in the listing")
    return top


def latest_snapshot_name(listing: DataFrame) -> str:
    """Folder of the most recently modified object of any type (never parsed as a date)."""
    row = latest_object(listing).select(snapshot_of("key").alias("snapshot")).first()
    if row is None:
        raise MissingSnapshotError("the listing is empty")
    return row["snapshot"]


def latest_snapshot(listing: DataFrame) -> DataFrame:
    return latest_object(listing).select(snapshot_of("key").alias("snapshot"))


def in_snapshot(key: Column | str, snapshot: str, suffix: str = ".csv") -> Column:
    """Keys of CSV results inside a snapshot folder, at any depth.

    Written as prefix and suffix tests so that Parquet scans can skip row
    groups by their ``source_key`` statistics.
    """
    k = F.col(key) if isinstance(key, str) else key
    return k.startswith(F.lit(snapshot + "/")) & k.endswith(F.lit(suffix))


def snapshot_csv_keys(listing: DataFrame, snapshot: str | None = None, suffix: str = ".csv") -> DataFrame:
    """CSV result keys of a snapshot (default: the newest); raises when there are none."""
    snap = latest_snapshot_name(listing) if snapshot is None else snapshot
    keys = listing.where(in_snapshot("key", snap, suffix)).select("key", "last_modified", "size_bytes")
    if keys.first() is None:
        raise MissingSnapshotError(f"snapshot {snap!r} holds no {suffix} file")
    return keys


def csv_folders(listing: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Snapshot folders holding at least one CSV result."""
    return listing.where(is_csv_key("key", suffix)).select(snapshot_of("key").alias("snapshot")).distinct()


def previous_snapshot_name(listing: DataFrame, snapshot: str, suffix: str = ".csv") -> str | None:
    """The greatest folder name below ``snapshot`` that holds a CSV result."""
    row = (
        csv_folders(listing, suffix)
        .where(F.col("snapshot") < F.lit(snapshot))
        .agg(F.max("snapshot").alias("s"))
        .first()
    )
    return None if row is None else row["s"]


def missing_keys(listing: DataFrame, keys: DataFrame) -> DataFrame:
    """Requested keys (column ``key``) that the listing lacks."""
    return keys.join(listing.select("key"), "key", "left_anti")


def check_keys(listing: DataFrame, keys: list[str], missing: str = "raise") -> tuple[list[str], list[str]]:
    """Split requested keys into present and missing ones.

    ``missing='raise'`` (default) fails on any missing key; ``'skip'`` only
    reports them.  The key list is small (named files), so it is checked with
    one semi-join against the listing.
    """
    spark = listing.sparkSession
    requested = spark.createDataFrame([(k,) for k in keys], "key string")
    absent = sorted(r["key"] for r in missing_keys(listing, requested).collect())
    if absent and missing != "skip":
        raise FileNotFoundError(f"keys missing from the bucket: {absent}")
    present = [k for k in keys if k not in set(absent)]
    return present, absent
