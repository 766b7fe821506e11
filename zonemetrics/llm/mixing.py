"""Mixing sources to target weights, as a plan of fixed-length word blocks.

Every source is one run of words (its documents in id order), packed into
blocks of equal length.  The mix is a row of output shards.  How many blocks a
shard takes from each source is drawn from a multinomial over what the sources
still have to give, so that every source gives its target in the end.  A slot's
number within its source goes through a pseudorandom permutation of the block
numbers, a new one for every pass over the source, and slots are joined with
blocks by that index.  Equal input and seed give the same mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zonemetrics.llm.prefix_sums import with_starts
from zonemetrics.session import written

#: Words in a block, and blocks in an output shard.
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD.pattern)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most_repeats: float) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, but at most ``most_repeats`` times a source.

    What a source can't give is shared among the others by their weights.
    """
    targets, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * unit > most_repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = most_repeats * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_sources -= full or set(open_sources)
    return targets


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Image of each ``index`` under a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``seed``.

    A four-round Feistel network over the next even number of bits; images
    outside the range are sent through it again.
    """
    index, size, seed = (np.asarray(x).astype(np.uint64) for x in (index, size, seed))
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2).astype(float))) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)

    def once(value: np.ndarray, at: np.ndarray) -> np.ndarray:
        high, low = value >> half[at], value & mask[at]
        for turn in range(4):
            mixed = (low + seed[at] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            high, low = low, high ^ ((mixed >> np.uint64(33)) & mask[at])
        return (high << half[at]) | low

    image = once(index, np.arange(len(index)))
    while len(outside := np.flatnonzero(image >= size)):
        image[outside] = once(image[outside], outside)
    return image.astype(np.int64)


def _shard_counts(slots: Sequence[int], seed: int) -> Iterator[tuple[int, int, int, int]]:
    """``shard, source, blocks, first`` (the source's slots used by earlier shards)."""
    rng = np.random.default_rng(seed)
    left, used, shard = np.array(slots, dtype=np.int64), np.zeros(len(slots), dtype=np.int64), 0
    while left.sum():
        room = int(min(SHARD_BLOCKS, left.sum()))
        counts = np.minimum(rng.multinomial(room, left / left.sum()), left)
        while (missing := room - counts.sum()) > 0:  # drawn from sources that had fewer left
            rest = left - counts
            counts += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
        yield from ((shard, int(i), int(counts[i]), int(used[i])) for i in np.flatnonzero(counts))
        left, used, shard = left - counts, used + counts, shard + 1


def _slots(spark: SparkSession, sources: pd.DataFrame, seed: int) -> DataFrame:
    """Every slot of the mix: ``shard, slot, source_no, pass, block, most_words``."""
    whole = sources["words"] // BLOCK_WORDS
    passes, rest = sources["take"] // sources["words"].clip(lower=1), sources["take"] % sources["words"].clip(lower=1)
    per_pass = -(-sources["words"] // BLOCK_WORDS)
    counts = list(_shard_counts((passes * per_pass + -(-rest // BLOCK_WORDS)).tolist(), seed))
    drawn = spark.createDataFrame(counts, "shard int, source_no int, blocks long, first long")
    known = pd.DataFrame({"source_no": sources.index.astype("int32"), "whole": whole, "per_pass": per_pass, "passes": passes, "rest": rest})

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch.merge(known, on="source_no")
            turn, place = at["number"] // at["per_pass"], at["number"] % at["per_pass"]
            block = place.where(place >= at["whole"], permuted(np.minimum(place, np.maximum(at["whole"] - 1, 0)), np.maximum(at["whole"], 1), (turn * 1_000_003 + at["source_no"] * 7919 + seed)))
            most = np.where(turn < at["passes"], BLOCK_WORDS, np.minimum(BLOCK_WORDS, at["rest"] - place * BLOCK_WORDS))
            yield pd.DataFrame({"shard": at["shard"], "source_no": at["source_no"], "pass": turn.astype("int32"), "block": block.astype("int64"), "most_words": most.astype("int64")})

    numbered = drawn.select("shard", "source_no", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias("number"))
    return numbered.mapInPandas(number, "shard int, source_no int, pass int, block long, most_words long")


def mix_plan(docs: DataFrame, weights: Sequence[float], share: float, most_repeats: int = 2, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Which words of which documents the mix takes.

    Returns two tables.  ``documents``: one row per row of ``docs`` with
    ``doc_id, row_key`` (a hash of id, source and text), ``size`` (words), ``source``,
    ``source_no``, ``size_start`` (words of its source before it),
    ``source_size`` and ``target``.  ``pieces``: ``source_no, size_start,
    shard, pass, first_word, taken`` for every stretch of a document in a block
    of the mix.  Sources get the weights in code point order, null last,
    starting again after the last weight.  Documents without words give nothing.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("doc_id"), _row_key(id_col, text_col, source_col), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    placed = written(with_starts(sized, ["doc_id", "row_key", "size"], "size", within="source"), "placed")
    # one row per source
    sources = placed.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.col("source").asc_nulls_last()).toPandas()
    cycle = [weights[i % len(weights)] for i in range(len(sources))]
    sources["target"] = source_targets(sources["words"].tolist(), cycle, share, most_repeats)
    sources["take"] = sources["target"].round().astype("int64")
    listed = [(i, r.source if isinstance(r.source, str) else None, int(r.words), float(r.target)) for i, r in enumerate(sources.itertuples())]
    known = spark.createDataFrame(listed, "source_no int, of_source string, source_size long, target double")
    documents = placed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source", "row_start")
    end = F.col("size_start") + F.col("size") - 1
    reach = F.sequence(F.floor(F.col("size_start") / BLOCK_WORDS), F.floor(end / BLOCK_WORDS))
    blocks = documents.where("size > 0").select("source_no", "size_start", "size", F.explode(reach).alias("block"))
    slots = _slots(spark, sources, seed)
    block_start = F.col("block") * BLOCK_WORDS
    first = F.greatest("size_start", block_start)
    last = F.least(F.col("size_start") + F.col("size"), block_start + F.col("most_words"))
    pieces = slots.join(blocks, ["source_no", "block"]).where(last > first)
    return documents, pieces.select("source_no", "size_start", "shard", "pass", (first - F.col("size_start")).alias("first_word"), (last - first).alias("taken"))


def mixed_sizes(docs: DataFrame, weights: Sequence[float], share: float, **options) -> DataFrame:
    """Words that the mix takes of every document (``taken``, repeats counted), with its source's size and target."""
    documents, pieces = mix_plan(docs, weights, share, **options)
    taken = pieces.groupBy("source_no", "size_start").agg(F.sum("taken").alias("taken"))
    own = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return documents.join(taken, ["source_no", "size_start"], "left").select("doc_id", "size", "source_size", "target", own.alias("taken"), "source")


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix as documents: a row for every pass that takes words of a document, with the columns of ``docs``.

    A document taken whole keeps its text as it is.  Of one taken in part, the
    stretches taken stay in order, joined by a line break.
    """
    documents, pieces = mix_plan(docs, weights, share, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    stretches = F.array_sort(F.collect_list(F.struct("first_word", "taken")))  # at most one for each of a document's blocks
    passes = pieces.groupBy("source_no", "size_start", "pass").agg(stretches.alias("stretches"), F.sum("taken").alias("sum"))
    taken = documents.where("size > 0").select("source_no", "size_start", "size", "row_key", _copy("row_key", "size_start"))
    taken = taken.join(passes, ["source_no", "size_start"]).select("row_key", "copy", F.when(F.col("sum") < F.col("size"), F.col("stretches")).alias("stretches"))
    texts = docs.select(F.struct(*docs.columns).alias("row"), _row_key(id_col, text_col, source_col))
    mixed = texts.select("row", "row_key", _copy("row_key", F.lit(0))).join(taken, ["row_key", "copy"])
    text = F.when(F.col("stretches").isNull(), F.col("row")[text_col]).otherwise(_stretches_of(F.col("row")[text_col], F.col("stretches")))
    return mixed.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def _row_key(id_col: str, text_col: str, source_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(source_col), F.lit("")), text_col).alias("row_key")


def _copy(key: str, order: str | Column) -> Column:
    """Number of a row among those alike in id, source and text."""
    return F.row_number().over(Window.partitionBy(key).orderBy(order)).alias("copy")


@F.pandas_udf(StringType())
def _stretches_of(texts: pd.Series, stretches: pd.Series) -> pd.Series:
    def cut(text: str, wanted: Sequence[dict]) -> str | None:
        if wanted is None:
            return None
        spans = [m.span() for m in WORD.finditer(text)]
        return "\n".join(text[spans[s["first_word"]][0] : spans[s["first_word"] + s["taken"] - 1][1]] for s in wanted)

    return pd.Series([cut(t, w) for t, w in zip(texts, stretches)], dtype=object)
