"""Typed points from exported edit rows.

Export rows arrive as text (``lat``, ``lon``, ``building_or_hwy``, ``user``,
``timestamp`` plus identifying columns).  :func:`typed_points` turns them into
``lon``/``lat`` doubles, a UTC ``ts`` and the raw ``category`` and ``user_id``
text, keeping the identifying columns so every output row can be traced back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.functions.parsing import parse_coordinate, parse_event_time

ID_COLUMNS = ["source_key", "feature_type", "feature_id", "version"]


def typed_points(rows: DataFrame, keep: list[str] | None = None, errors: str = "null") -> DataFrame:
    """Parse export rows into points.

    Output: the ``keep`` columns (default: identifying columns present in the
    input), then ``lon``, ``lat`` (finite doubles or null), ``category`` (the
    category text unchanged), ``user_id`` (the editor text unchanged; 'NA' and
    '007' stay text) and ``ts`` (UTC instant or null).

    ``errors='null'`` (default) turns malformed coordinate or time text into
    null; ``errors='raise'`` fails the job on the first such value instead.
    A missing value is null in both modes.
    """
    if errors not in ("null", "raise"):
        raise ValueError("errors must be 'null' or 'raise'")
    if keep is None:
        keep = [c for c in ID_COLUMNS if c in rows.columns]

    lon, lat = parse_coordinate("lon"), parse_coordinate("lat")
    ts = parse_event_time("timestamp")
    if errors == "raise":
        lon = F.when(F.col("lon").isNotNull() & lon.isNull(), F.raise_error(F.concat(F.lit("malformed lon: "), F.col("lon")))).otherwise(lon)
        lat = F.when(F.col("lat").isNotNull() & lat.isNull(), F.raise_error(F.concat(F.lit("malformed lat: "), F.col("lat")))).otherwise(lat)
        ts = F.when(
            F.col("timestamp").isNotNull() & ts.isNull(), F.raise_error(F.concat(F.lit("malformed timestamp: "), F.col("timestamp")))
        ).otherwise(ts)
    return rows.select(
        *keep,
        lon.alias("lon"),
        lat.alias("lat"),
        F.col("building_or_hwy").alias("category"),
        F.col("user").alias("user_id"),
        ts.alias("ts"),
    )


def positional_points(rows: DataFrame) -> DataFrame:
    """Coordinates taken by CSV position: latitude at zero-based position 3, longitude at 4.

    Values are kept as read (swapped or out-of-range numbers stay), malformed
    text becomes null.
    """
    lat_col, lon_col = rows.columns[3], rows.columns[4]
    return rows.select(
        "source_key",
        parse_coordinate(lat_col).alias("lat"),
        parse_coordinate(lon_col).alias("lon"),
    )


def in_range(lon: str = "lon", lat: str = "lat") -> F.Column:
    """True for points on the globe: latitude within [-90, 90], longitude within [-180, 180]."""
    return F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0)
