"""Contiguous shards of nearly equal byte size.

Documents in id order form one long run of bytes; a prefix sum over it, built
from per-partition totals, tells where each document lies, and equal targets
cut the run.  Only ids, sizes and checksums are sorted.  As shards are id
ranges, texts get their shard by comparing with the cuts and never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.prefix_sums import with_starts
from zonemetrics.session import written

ORDER = ["doc_id", "text_crc32", "size"]


def _measures(id_col: str, text_col: str) -> list[Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    return [F.col(id_col).alias("doc_id"), F.crc32(text.cast("binary")).alias("text_crc32"), size.alias("size")]


def _placed(docs: DataFrame, shards: int, id_col: str, text_col: str) -> DataFrame:
    placed = written(with_starts(docs.select(*_measures(id_col, text_col)), ORDER, "size"), "placed")
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("size_start") + F.col("size") / 2
    return placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle / total * shards)).cast("int"))


def shard_slots(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place of every document: ``doc_id, text_crc32, size, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus one (a null text has no bytes), so
    empty texts count too.  A document belongs to the shard in which its middle
    byte falls: shards differ from the equal target by less than one document.
    ``slot`` numbers a shard's documents from 0.  Null ids come first; rows
    with equal ids are ordered by checksum and size.  An empty table gives an
    empty result.
    """
    placed = _placed(docs, shards, id_col, text_col)
    starts = placed.groupBy("shard").agg(F.min("row_start").alias("shard_start"))  # one row per shard
    slot = (F.col("row_start") - F.col("shard_start")).cast("long").alias("slot")
    return placed.join(F.broadcast(starts), "shard").select("doc_id", "text_crc32", "size", "shard", slot)


def with_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``shard`` (an earlier column of that name is replaced).

    The same shards as ``shard_slots``, except that rows alike in id, checksum
    and size are never divided.
    """
    key = F.struct(*ORDER)
    cuts = _placed(docs, shards, id_col, text_col).groupBy("shard").agg(F.min(key).alias("cut"))  # one row per shard
    cuts = cuts.agg(F.array_sort(F.collect_list(F.struct("cut", "shard"))).alias("cuts"))
    own = F.struct(*_measures(id_col, text_col))
    begun = F.filter("cuts", lambda c: c["cut"] <= F.col("own"))
    columns = [c for c in docs.columns if c.lower() != "shard"]
    keyed = docs.select(F.struct(*docs.columns).alias("row"), own.alias("own")).join(F.broadcast(cuts))  # cuts is one row
    placed = keyed.select("row", F.element_at(begun, -1)["shard"].alias("shard"))
    return placed.select(*[F.col("row")[c].alias(c) for c in columns], "shard")
