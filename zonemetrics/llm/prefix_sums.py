"""Global running totals of a table of any size, from one sorted pass and one total per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemetrics.session import written


def with_starts(df: DataFrame, order: list[str], size: str, within: str | None = None) -> DataFrame:
    """``df`` with ``row_start`` and ``size_start``: rows, and their summed ``size``, before each row in ``order``.

    Rows are range-partitioned in that order, so no task sorts or sums more
    than its share; what lies before a partition comes from the totals of the
    partitions before it.  With ``within``, every value of that column (null
    too) has running totals of its own.  Carry only the columns needed: the
    sorted rows are written once.
    """
    groups = [within] if within else []
    ranged = written(df.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()), "ranged")
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_total"))
    before = totals.select(
        F.col("_part").alias("_of_part"),
        *[F.col(g).alias("_of_group") for g in groups],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_total_before"),
    )
    local = Window.partitionBy("_part", *groups).orderBy(*order)
    summed = ranged.select(
        "*",
        (F.row_number().over(local) - 1).alias("_local_row"),
        F.coalesce(F.sum(size).over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_local_size"),
    )
    same = F.col("_part") == F.col("_of_part")
    if within:
        same &= F.col(within).eqNullSafe(F.col("_of_group"))
    return summed.join(before, same).select(
        *df.columns,
        (F.col("_local_row") + F.col("_rows_before")).alias("row_start"),
        (F.col("_local_size") + F.col("_total_before")).alias("size_start"),
    )
