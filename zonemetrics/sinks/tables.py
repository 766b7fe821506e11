"""Sets of tables that are replaced together, or not at all.

Every load writes its tables into a folder of its own and then renames a small
pointer file onto the set's ``CURRENT``.  Readers follow that file, so they see
either all old tables or all new ones, and a load that fails changes nothing.
Older versions stay until whoever runs the store removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from zonemetrics.sinks.reports import exists, hadoop_path, rename_onto

POINTER = "CURRENT"


def replace_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], partition_by: tuple[str, ...] = ()) -> None:
    """Make these the current tables below ``root``.  They may read the tables they replace."""
    version = f"version-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/{version}/{name}")
    _, _, pointer, fs = hadoop_path(spark, f"{root.rstrip('/')}/{version}/{POINTER}")
    out = fs.create(pointer)
    out.write(bytearray(version.encode()))
    out.close()
    rename_onto(spark, pointer, f"{root.rstrip('/')}/{POINTER}")


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current table of that name, or None before the first load."""
    pointer = f"{root.rstrip('/')}/{POINTER}"
    if not exists(spark, pointer):
        return None
    version = spark.read.text(pointer).first()[0]
    return spark.read.parquet(f"{root.rstrip('/')}/{version}/{name}")
