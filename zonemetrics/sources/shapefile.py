"""Boundary layers from ESRI shapefiles (polygon ``.shp`` with its ``.dbf`` attributes).

Spark has no shapefile reader, so layers are found with a ``binaryFile`` scan,
the ``.shp`` and ``.dbf`` of each layer are paired by file stem, and each
layer is decoded on an executor with ``mapInArrow``.  A layer is a map of a
few hundred records, so one task per layer is the natural unit; any number of
layers can be read in one scan.  The decoder follows the ESRI Shapefile
Technical Description (1998): polygon records hold parts as rings, outer rings
clockwise and holes counter-clockwise; attributes are dBase fields, read as
text (UTF-8).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYER_SCHEMA = (
    "layer string, zone_id int, country_na string, properties map<string,string>, "
    "geometry array<array<array<struct<x:double,y:double>>>>"
)
_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_ARROW_SCHEMA = pa.schema(
    [
        ("layer", pa.string()),
        ("zone_id", pa.int32()),
        ("country_na", pa.string()),
        ("properties", pa.map_(pa.string(), pa.string())),
        ("geometry", pa.list_(pa.list_(pa.list_(_POINT)))),
    ]
)
POLYGON_TYPES = (5, 15, 25)


def _signed_area(ring: list[tuple[float, float]]) -> float:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:])) / 2.0


def decode_shapes(shp: bytes) -> list[list[list[tuple[float, float]]] | None]:
    """Polygon records of a ``.shp`` file as parts of rings; null shapes as None.

    Clockwise rings start a new part; counter-clockwise rings are holes of
    the part before them.
    """
    (file_words,) = struct.unpack(">i", shp[24:28])
    end = min(len(shp), file_words * 2)
    pos, shapes = 100, []
    while pos + 8 <= end:
        _, words = struct.unpack(">ii", shp[pos : pos + 8])
        body = shp[pos + 8 : pos + 8 + words * 2]
        pos += 8 + words * 2
        (kind,) = struct.unpack("<i", body[:4])
        if kind == 0:
            shapes.append(None)
            continue
        if kind not in POLYGON_TYPES:
            raise ValueError(f"shape type {kind} is not a polygon")
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", body[44 : 44 + 4 * n_parts]))
        off = 44 + 4 * n_parts
        coords = struct.unpack(f"<{2 * n_points}d", body[off : off + 16 * n_points])
        pts = list(zip(coords[0::2], coords[1::2]))
        parts: list[list[list[tuple[float, float]]]] = []
        for a, b in zip(starts, starts[1:] + [n_points]):
            ring = pts[a:b]
            if _signed_area(ring) <= 0 or not parts:
                parts.append([ring])
            else:
                parts[-1].append(ring)
        shapes.append(parts)
    return shapes


def decode_attributes(dbf: bytes, encoding: str = "utf-8") -> list[dict[str, str]]:
    """dBase records as text, trailing spaces removed; deleted records are skipped."""
    n_records, header_len, record_len = struct.unpack("<IHH", dbf[4:12])
    fields, pos = [], 32
    while dbf[pos] != 0x0D:
        name = dbf[pos : pos + 11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, dbf[pos + 16]))
        pos += 32
    rows = []
    for i in range(n_records):
        rec = dbf[header_len + i * record_len : header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            continue
        off, row = 1, {}
        for name, length in fields:
            row[name] = rec[off : off + length].decode(encoding).rstrip(" ")
            off += length
        rows.append(row)
    return rows


def _decode_layers(batches: Iterator[pa.RecordBatch], name_field: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for layer, shp, dbf in zip(
            batch.column("layer").to_pylist(), batch.column("shp").to_pylist(), batch.column("dbf").to_pylist()
        ):
            shapes, attrs = decode_shapes(shp), decode_attributes(dbf)
            if len(shapes) != len(attrs):
                raise ValueError(f"layer {layer}: {len(shapes)} shapes but {len(attrs)} attribute records")
            out = {k: [] for k in _ARROW_SCHEMA.names}
            for i, (shape, props) in enumerate(zip(shapes, attrs)):
                out["layer"].append(layer)
                out["zone_id"].append(i)
                out["country_na"].append(props.get(name_field) or None)
                out["properties"].append(list(props.items()))
                out["geometry"].append(
                    None if shape is None else [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in shape]
                )
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def read_zone_layers(spark: SparkSession, folder: str, name_field: str = "COUNTRY_NA") -> DataFrame:
    """Every shapefile layer below ``folder``: ``layer`` (file stem), then one row per record in record order."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{shp,dbf}")
        .load(folder)
        .select(
            F.regexp_replace("path", r"\.(shp|dbf)$", "").alias("stem"),
            F.regexp_extract("path", r"\.(shp|dbf)$", 1).alias("ext"),
            "content",
        )
    )
    paired = files.groupBy("stem").agg(
        F.max(F.when(F.col("ext") == "shp", F.col("content"))).alias("shp"),
        F.max(F.when(F.col("ext") == "dbf", F.col("content"))).alias("dbf"),
    ).where(F.col("shp").isNotNull() & F.col("dbf").isNotNull())
    named = paired.select(F.regexp_extract("stem", r"([^/]*)$", 1).alias("layer"), "shp", "dbf")
    # One layer per partition: each is decoded as a unit.
    per_layer = named.repartition(F.col("layer"))
    return per_layer.mapInArrow(lambda it: _decode_layers(it, name_field), LAYER_SCHEMA)
