"""Grid-indexed spatial joins of points to boundary records.

Catalyst has no spatial index, so a bare point-in-polygon condition would be a
nested loop.  Here every point gets one grid cell and equi-joins the per-cell
index from :func:`zonemetrics.operators.zones.zone_index`; the exact test then
runs only against the few zones and edges stored for that cell.

The index describes the boundary layer, so its size does not grow with the
points.  It is broadcast when its measured size is under a limit, which keeps
the point side free of any shuffle; above the limit the join shuffles both sides
on the cell.  A cell with more points than one task should take is divided over
several tasks; only such cells are copied.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.functions.geometry import BOUNDARY, INSIDE, crs_of, location, same_crs
from zonemetrics.operators.zones import DEFAULT_CELL_SIZE, zone_index
from zonemetrics.session import written

DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
MATCHES_TYPE = "array<struct<zone_id:int,location:int,region:string>>"
_ENTRY_BYTES = 64
_EDGE_BYTES = 40
#: Estimated bytes of the index that one partition holds.
_PARTITION_BYTES = 16 * 1024 * 1024
# Coordinates beyond this magnitude cannot be mapped to a grid cell number.
_MAX_ABS_COORDINATE = 1.0e15


@dataclass(frozen=True)
class ZoneIndex:
    """A built index with the figures used to choose the join strategy."""

    cells: DataFrame
    cell_size: float
    entries: int
    edges: int
    crs: str | None = None

    @property
    def estimated_bytes(self) -> int:
        return self.entries * _ENTRY_BYTES + self.edges * _EDGE_BYTES


def build_index(zones: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> ZoneIndex:
    """Build and persist the index of a layer and measure it with one small job."""
    return _measured(zone_index(zones, cell_size).persist(), cell_size, crs_of(zones, "geometry"))


def save_index(index: ZoneIndex, path: str) -> None:
    """Store a built index (one Parquet table) so later jobs skip the build."""
    index.cells.withColumn("cell_size", F.lit(index.cell_size)).withColumn("crs", F.lit(index.crs).cast("string")).write.mode("errorifexists").parquet(path)


def load_index(spark, path: str) -> ZoneIndex:
    """An index stored by :func:`save_index`, measured again before use."""
    stored = spark.read.parquet(path)
    crs = F.col("crs") if "crs" in stored.columns else F.lit(None)
    size = stored.select("cell_size", crs).first()
    cell_size = DEFAULT_CELL_SIZE if size is None else float(size[0])
    return _measured(stored.drop("cell_size", "crs").persist(), cell_size, size and size[1])


def _measured(cells: DataFrame, cell_size: float, crs: str | None) -> ZoneIndex:
    stats = cells.select(
        F.coalesce(F.sum(F.size("zones")), F.lit(0)).alias("entries"),
        F.coalesce(
            F.sum(F.aggregate(F.transform("zones", lambda z: F.size(z["edges"])), F.lit(0), lambda a, b: a + b)),
            F.lit(0),
        ).alias("edges"),
    ).first()
    return _packed(ZoneIndex(cells, float(cell_size), int(stats["entries"]), int(stats["edges"]), crs))


def _packed(index: ZoneIndex) -> ZoneIndex:
    """The index in as many partitions as its size asks for: every join reads them all, with a task for each."""
    wanted = index.estimated_bytes // _PARTITION_BYTES + 1
    if index.cells.rdd.getNumPartitions() <= wanted:
        return index
    packed = index.cells.coalesce(wanted).persist()
    packed.count()
    index.cells.unpersist()
    return replace(index, cells=packed)


def spread(points: DataFrame) -> DataFrame:
    """Give a CPU-heavy step at least as many tasks as the session has cores.

    Meant for inputs that are plain file scans (asking for their partition
    count only plans the scan).  Large inputs already arrive in many
    partitions and are left alone; a small input held in one or two files
    would otherwise keep most cores idle during the exact tests.
    """
    want = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < want:
        return points.repartition(want)
    return points


def _cell(v: Column, s: float) -> Column:
    return F.when(F.abs(v) < F.lit(_MAX_ABS_COORDINATE), F.floor(v / F.lit(s)))


def locate(
    points: DataFrame,
    index: ZoneIndex,
    lon: str = "lon",
    lat: str = "lat",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_per_task: int = 2_000_000,
    spread_input: bool = False,
) -> DataFrame:
    """Add ``matches``: ``array<struct<zone_id, location, region>>`` of the zones a point touches.

    Every input row is kept (points without coordinates, or outside every zone,
    get an empty array), so callers choose inner or outer semantics.  With
    ``spread_input`` a plain-scan input is first spread over the session's
    cores (see :func:`spread`).  Matches
    are in ascending ``zone_id`` order; location is 1 on a boundary, 2 inside.
    Points and boundaries declared in different coordinate systems are refused
    before any job starts.
    """
    same_crs({lon: crs_of(points, lon), lat: crs_of(points, lat), "boundaries": index.crs})
    s = index.cell_size
    x, y = F.col(lon), F.col(lat)
    if spread_input and not points.isStreaming:
        points = spread(points)
    keyed = points.withColumn("_cx", _cell(x, s)).withColumn("_cy", _cell(y, s))
    cells = index.cells.select(F.col("cell_x").alias("_cx"), F.col("cell_y").alias("_cy"), F.col("zones").alias("_zones"))
    if index.estimated_bytes <= broadcast_bytes:
        joined = keyed.join(F.broadcast(cells), ["_cx", "_cy"], "left")
    else:
        joined = _shuffled(keyed, cells, rows_per_task)
    located = F.transform(
        "_zones",
        lambda z: F.struct(
            z["zone_id"].alias("zone_id"),
            F.when(z["inside"], F.lit(INSIDE))
            .otherwise(location(z["edges"], x, y, z["base"] + F.size(F.filter(z["breaks"], lambda b: b <= y))))
            .alias("location"),
            z["region"].alias("region"),
        ),
    )
    matches = F.coalesce(F.filter(located, lambda m: m["location"] > 0), F.array().cast(MATCHES_TYPE))
    return joined.withColumn("matches", matches).drop("_cx", "_cy", "_zones")


def _shuffled(keyed: DataFrame, cells: DataFrame, rows_per_task: int) -> DataFrame:
    """Points joined to their cells' entries by shuffle, crowded cells in several parts.

    Points per cell are counted first, which moves one row per cell and task.  A
    stream can't be counted ahead; its batches are joined undivided.
    """
    if keyed.isStreaming:
        return keyed.join(cells, ["_cx", "_cy"], "left")
    counts = keyed.groupBy("_cx", "_cy").count().where(F.col("count") > rows_per_task)
    crowded = written(counts.select("_cx", "_cy", F.ceil(F.col("count") / rows_per_task).alias("_parts")), "crowded-cells")
    # at most one row for every ``rows_per_task`` points
    part = F.when(F.col("_parts").isNotNull(), F.pmod(F.xxhash64(*keyed.columns), "_parts")).otherwise(0).alias("_part")
    dealt = keyed.join(crowded, ["_cx", "_cy"], "left").select(*keyed.columns, part)
    copies = cells.join(crowded, ["_cx", "_cy"], "left").select(*cells.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part"))
    return dealt.join(copies, ["_cx", "_cy", "_part"], "left").drop("_part")


def _pairs(located: DataFrame) -> DataFrame:
    # explode_outer keeps the optimizer from adding a "matches is not empty"
    # filter, which would evaluate the point-in-polygon tests a second time.
    exploded = located.select("*", F.explode_outer("matches").alias("_m")).where(F.col("_m").isNotNull())
    return exploded.select(
        *[c for c in located.columns if c != "matches"],
        F.col("_m.zone_id").alias("zone_id"),
        F.col("_m.location").alias("location"),
    )


def join_intersects(points: DataFrame, index: ZoneIndex, **kw) -> DataFrame:
    """Inner join of points to every record they touch (interior or boundary).

    Adds ``zone_id`` and ``on_boundary``; a point in k records gives k rows.
    """
    pairs = _pairs(locate(points, index, **kw))
    return pairs.withColumn("on_boundary", F.col("location") == F.lit(BOUNDARY)).drop("location")


def join_contains(points: DataFrame, index: ZoneIndex, **kw) -> DataFrame:
    """Inner join of points to every record whose interior holds them (border points excluded)."""
    pairs = _pairs(locate(points, index, **kw))
    return pairs.where(F.col("location") == F.lit(INSIDE)).drop("location")


def join_first_match(points: DataFrame, index: ZoneIndex, **kw) -> DataFrame:
    """Each point with the smallest ``zone_id`` whose interior holds it; unmatched points drop out.

    The candidates of a cell are sorted by ``zone_id``, so the first hit is found
    per row without grouping or shuffling the points.
    """
    located = locate(points, index, **kw)
    inside = F.filter("matches", lambda m: m["location"] == F.lit(INSIDE))
    return (
        located.withColumn("zone_id", F.try_element_at(inside, F.lit(1))["zone_id"])
        .where(F.col("zone_id").isNotNull())
        .drop("matches")
    )


def zone_attributes(zones: DataFrame) -> DataFrame:
    """The layer without geometry, small enough to broadcast: one row per record."""
    return F.broadcast(
        zones.select(
            "zone_id",
            F.col("country_na"),
            F.nullif(F.try_element_at("properties", F.lit("REGION")), F.lit("")).alias("region"),
        )
    )
