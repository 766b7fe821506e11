"""Passages that documents share, deleted from every document but the earliest.

A passage is a stretch of lines that stands in two documents, wherever it does
and however often.  Documents aren't compared in pairs.  Instead, the shortest
runs of lines that have enough words are hashed, forwards and backwards from
each line: every common stretch is covered by such runs inside it.  A run
belongs to the earliest document that has it, and its lines are deleted from all
others.  Work grows with the number of lines, whatever documents share.

The earliest document with a line never loses it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.session import written

#: Words that a common passage must have to be deleted; shorter lines, such as "And.", meet by chance and stay unless their neighbours are common too.
BLOCK_WORDS = 5


def shortest_runs(words: Sequence[int], least: int) -> list[tuple[int, int]]:
    """First line and line after the last of the shortest runs with ``least`` words, from each line forwards and backwards."""
    sums, least = [0, *accumulate(words)], max(least, 1)
    forwards = {(i, bisect_left(sums, done + least)) for i, done in enumerate(sums)}
    backwards = {(bisect_right(sums, done - least) - 1, i) for i, done in enumerate(sums)}
    return sorted((start, end) for start, end in forwards | backwards if start >= 0 and end < len(sums))


def _runs(docs: DataFrame, least: int) -> DataFrame:
    """Every document's runs of lines: their hash and the lines' places; blank lines are left out."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, row_key, text in zip(*[c.to_pylist() for c in batch.columns]):
                rows = [(i, words) for i, line in enumerate((text or "").split("\n")) if (words := line.split())]
                places, lines = [i for i, _ in rows], [" ".join(words) for _, words in rows]
                for start, end in shortest_runs([len(words) for _, words in rows], least):
                    found.append((doc_id, row_key, xxhash.xxh64_intdigest("\n".join(lines[start:end])) - (1 << 63), places[start:end]))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [()] * 4, kinds)], ["doc_id", "row_key", "run", "lines"])

    return docs.mapInArrow(split, "doc_id long, row_key long, run long, lines array<int>")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Lines to delete: ``doc_id, row_key, line`` (from 0) and the earlier document's id, ``copy_of``.

    Documents come in the order of their ids, null first, and of a hash of
    their texts (``row_key``); rows alike in both are one document.  White
    space within and around lines doesn't count.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("row_key"), F.col(text_col).alias("text"))
    runs = written(_runs(rows, block_words).select(F.struct("doc_id", "row_key").alias("doc"), "run", "lines"), "runs")
    owners = runs.groupBy("run").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where("owner != last").select("run", "owner")
    copies = runs.join(owners, "run").where("doc != owner")
    lines = copies.select("doc.doc_id", "doc.row_key", F.explode("lines").alias("line"), F.col("owner.doc_id").alias("copy_of"))
    return lines.groupBy("doc_id", "row_key", "line").agg(F.min("copy_of").alias("copy_of"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with the repeated lines deleted from their texts, and ``deleted_lines`` (an earlier column of that name is replaced).

    All rows stay; a text may become empty, and a null one stays null.
    """
    lines = repeated_lines(docs, id_col, text_col, block_words)
    deleted = lines.groupBy(F.xxhash64("doc_id", "row_key").alias("_key")).agg(F.collect_set("line").alias("_lines"))  # at most a document's own lines
    columns = [c for c in docs.columns if c.lower() != "deleted_lines"]
    keyed = docs.withColumn("_key", F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(text_col)))
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_lines", i))
    text = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")).alias(text_col)
    count = F.coalesce(F.array_size("_lines"), F.lit(0)).alias("deleted_lines")
    return keyed.join(deleted, "_key", "left").select(*[text if c == text_col else F.col(c) for c in columns], count)
