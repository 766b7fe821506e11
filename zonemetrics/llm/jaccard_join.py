"""Groups of documents whose word shingles overlap, by an exact metric-space join.

The Jaccard distance is a metric, but two unrelated texts are at distance 1
from each other and from any pivot, so pivots can only divide texts that have
something in common.  The join therefore works in blocks:

1. Documents with equal shingle sets become one *text* (a node of the link graph).
2. A text is entered under its rarest shingles, as many as guarantee that two
   linked texts meet under at least one of them.  A shingle is as rare as the rarest of
   its words: their number grows slowly with the corpus, that of shingles with
   every text.  All texts under a shingle are a block.
3. Each block names its most central texts as pivots: those that share most of the
   shingles they are entered under.  All blocks of a group of copies so name the
   same few, and every other text is measured against them, which links copies to
   their original as a star instead of as all pairs.
4. Texts that the links found so far don't connect stay in the block for the
   next turn, without the pivots, which have met everyone.  By the triangle
   inequality two texts whose distances to a pivot differ by more than the
   radius can't link, so they aren't measured; nor are texts whose sketches differ
   in more places than linked texts differ in shingles.  Blocks whose texts all
   belong to one component are done.

No pair that could join two components is left out, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.words import shingle_set, shingles_of, window_hashes, word_hashes
from zonemetrics.operators.graph import star_roots
from zonemetrics.session import in_small_batches, written

#: Slots (as a power of two) of the table of word frequencies by which rarity is judged.
RARITY_BITS = 22
#: Longs in a text's sketch, which holds one bit for each value of the shingles' low bits: whether an odd number has it.
SKETCH_LONGS = 8
#: Slots of that table sent as one row; a task counts a slot up to 255 times.
SLICE = 1 << 16
#: How many times more pivots a block gets in every turn after the first.
MORE_PIVOTS = 32
#: Rows of a table that is sent to every task instead of being shuffled.
BROADCAST_ROWS = 500_000


ENTRY = ["shingle", "text_key", "n_shingles", "rarer", "shared", "sketch"]


def _text_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Every shingle in only one of two texts changes at most one bit, so texts differ by at least the bits that do."""
    bits = 64 * SKETCH_LONGS
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _summaries(docs: DataFrame, length: int) -> DataFrame:
    """One row per document (``row_key, text_key, n_shingles, sketch``) and, with null keys, slices of word frequencies."""
    slots = 1 << RARITY_BITS

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, dtype=np.uint32)
        for batch in batches:
            keys, sizes, sketches = [], [], [np.empty(0, dtype=np.int64)]
            for text in batch.column("text").to_pylist():
                words = word_hashes(text)
                shingles = shingles_of(words, length)
                np.add.at(counts, words >> np.uint64(64 - RARITY_BITS), 1)
                keys.append(_text_key(shingles))
                sizes.append(len(shingles))
                sketches.append(_sketch(shingles))
            lists = pa.FixedSizeListArray.from_arrays(np.concatenate(sketches), SKETCH_LONGS).cast(pa.list_(pa.int64()))
            nothing = pa.nulls(len(keys), pa.int32()), pa.nulls(len(keys), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row_key"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), lists, *nothing], NAMES)
        parts = [(i, counts[i * SLICE : (i + 1) * SLICE]) for i in range(slots // SLICE)]
        parts = [(i, np.minimum(part, 255).astype(np.uint8).tobytes()) for i, part in parts if part.any()]
        empty = [pa.nulls(len(parts), kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*empty, pa.array([i for i, _ in parts], pa.int32()), pa.array([part for _, part in parts], pa.binary())], NAMES)

    NAMES = ["id", "row_key", "text_key", "n_shingles", "sketch", "slice", "counts"]
    return docs.mapInArrow(summarise, "id long, row_key long, text_key binary, n_shingles long, sketch array<long>, slice int, counts binary")


def _frequencies(summaries: DataFrame) -> np.ndarray:
    """The summed table of word frequencies, in eighths of a doubling; its size is fixed by ``RARITY_BITS``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                totals[i] = totals.get(i, 0) + np.frombuffer(counts, dtype=np.uint8).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["slice", "counts"])

    slices = summaries.where("slice is not null").select("slice", "counts")
    table = np.zeros(1 << RARITY_BITS, dtype=np.uint8)
    for row in slices.repartition("slice").mapInArrow(add, "slice int, counts binary").toLocalIterator():
        table[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = np.minimum(255, 8 * np.log2(1 + np.frombuffer(row["counts"], dtype=np.int64)))
    return table


def _rarest(words: np.ndarray, shingles: np.ndarray, length: int, kept: int, ranks: np.ndarray) -> np.ndarray:
    """The ``kept`` rarest shingles, rarest first; their hashes order equally rare ones."""
    if len(shingles) == 1:
        return shingles
    of_words = ranks[words >> np.uint64(64 - RARITY_BITS)]
    windows = np.lib.stride_tricks.sliding_window_view(of_words, length).min(axis=1)
    _, first = np.unique(window_hashes(words, length), return_index=True)
    return shingles[np.lexsort((shingles, windows[first]))[:kept]]


def _entries(docs: DataFrame, length: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Every text under its rarest shingles: ``shingle, rarer`` (how many of the text's shingles are rarer), ``text_key, n_shingles``."""
    ranks = docs.sparkSession.sparkContext.broadcast(frequencies)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # copies met again in this task needn't be entered again
        for batch in batches:
            found, rarer, keys, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int32)], [], []
            for text in batch.column("text").to_pylist():
                words = word_hashes(text)
                shingles = shingles_of(words, length)
                count = len(shingles)
                if not count or (key := _text_key(shingles)) in seen:
                    continue
                seen.add(key)
                kept = count - -(-percent * count // 100) + 1
                found.append(_rarest(words, shingles, length, kept, ranks.value))
                rarer.append(np.arange(kept, dtype=np.int32))
                keys += [key] * kept
                sizes += [count] * kept
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(rarer)), pa.array(keys, pa.binary()), pa.array(sizes, pa.int32())], ["shingle", "rarer", "text_key", "n_shingles"])

    return docs.select("text").mapInArrow(enter, "shingle long, rarer int, text_key binary, n_shingles int")


def _shared(entries: DataFrame) -> DataFrame:
    """The entries under shingles that several texts are entered under, once each.

    Most shingles have one text.  Sorted by shingle, its rows stand together, so
    each needs only its neighbours.
    """

    def same(rows: pa.Table, names: list[str]) -> np.ndarray:
        """Whether each row but the first equals the one before it in these columns."""
        equal = np.ones(max(0, rows.num_rows - 1), dtype=bool)
        for name in names:
            values = rows.column(name).combine_chunks()
            equal &= pc.equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        return equal

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wanted = None, False  # the last row so far, and whether the one before it has its shingle
        for batch in batches:
            rows = pa.Table.from_batches([batch] if last is None else [*last.to_batches(), batch])
            if not rows.num_rows:
                continue
            rows = rows.filter(pa.array(np.append(True, ~same(rows, ["shingle", "text_key"]))))
            together = np.concatenate([[wanted], same(rows, ["shingle"]), [False]])
            yield from rows[:-1].filter(pa.array((together[:-1] | together[1:])[:-1])).to_batches()
            last, wanted = rows[-1:], bool(together[-2])
        if wanted:
            yield from last.to_batches()

    return entries.repartition("shingle").sortWithinPartitions("shingle", "text_key").mapInArrow(keep, entries.schema)


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is known to be small; else Spark chooses the join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _shingles_of(docs: DataFrame, summaries: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Shingle hashes of the wanted texts (``text_key, shingles``), read from one document each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, length) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([_text_key(s) for s in sets], pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["text_key", "shingles"])

    one_row = summaries.join(wanted, "text_key", "left_semi").groupBy("text_key").agg(F.min(F.struct("id", "row_key")).alias("row")).select("row.*")
    rows = _small(written(one_row, "wanted"))
    same_row = docs["id"].eqNullSafe(rows["id"]) & (docs["row_key"] == rows["row_key"])
    texts = docs.join(rows, same_row, "left_semi").select("text")
    return texts.mapInArrow(read, "text_key binary, shingles array<long>").dropDuplicates(["text_key"])


def _may_link(percent: int) -> Column:
    """Whether a block's text and its pivot can still be a link that joins two components.

    Beside the triangle inequality this uses the texts' sizes and how many of
    their shingles are rarer than the block's: where the two first meet, none
    of those is in both texts.
    """
    sizes = F.col("n_shingles"), F.col("pivot.n_shingles")
    most_common = F.least(sizes[0] - F.col("rarer"), sizes[1] - F.col("pivot.rarer"))
    radius = 1 - percent / 100 + 1e-9
    changed = reduce(Column.__add__, [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("pivot.sketch")[i])) for i in range(SKETCH_LONGS)])
    apart = F.abs(F.col("away") - F.col("pivot.away"))
    return (
        (F.col("component") != F.col("pivot.component"))
        & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        & ((100 + percent) * most_common >= percent * (sizes[0] + sizes[1]))
        & (apart.isNull() | (apart <= radius))
        & ((100 + percent) * changed <= (100 - percent) * (sizes[0] + sizes[1]))
    )


def _pivots(blocks: DataFrame, shares: int) -> DataFrame:
    """Pivots of the blocks: each is dealt into shares by a hash, and each share's most central text is one.

    The first turn has one share, and passes over blocks of one component.
    """
    central = F.struct((-F.col("shared") / F.col("n_shingles")).alias("place"), "text_key", "n_shingles", "rarer", "component", "away", "sketch")
    found = blocks.groupBy("shingle", _share(shares)).agg(F.min(central).alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high"))
    return found.where("low != high" if shares == 1 else "true").select("shingle", "share", "pivot")


def _share(shares: int) -> Column:
    return F.pmod(F.xxhash64("text_key"), F.lit(shares)).alias("share")


def _pairs(blocks: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Every block's texts paired with its pivots where they may link, once each."""
    texts = F.greatest("text_key", "pivot.text_key").alias("a"), F.least("text_key", "pivot.text_key").alias("b")
    met = blocks.join(pivots.drop("share"), "shingle").where(_may_link(percent))
    return met.groupBy(*texts).agg(F.first(F.col("n_shingles") + F.col("pivot.n_shingles")).alias("both"))


def _measured(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Pairs with the Jaccard similarity's two whole numbers: shingles in ``common`` and in ``either``."""
    a = shingles.select(F.col("text_key").alias("a"), F.col("shingles").alias("of_a"))
    b = shingles.select(F.col("text_key").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", common.alias("common"), (F.col("both") - common).alias("either"))


def _left_over(blocks: DataFrame, pivots: DataFrame, shares: int, measured: DataFrame | None, links: DataFrame | None) -> DataFrame:
    """Blocks of the next turn: without this turn's pivots and without blocks that are one component by now."""
    rest = blocks.select(*ENTRY, "away", _share(shares)).join(pivots, ["shingle", "share"]).where(F.col("text_key") != F.col("pivot.text_key"))
    if shares == 1 and measured is not None:
        texts = F.greatest("text_key", "pivot.text_key").alias("a"), F.least("text_key", "pivot.text_key").alias("b")
        distance = measured.select("a", "b", (1 - F.col("common") / F.col("either")).alias("distance"))
        rest = rest.select("*", *texts).join(distance, ["a", "b"], "left").withColumn("away", F.col("distance"))
    component = F.col("text_key")
    if links is not None:
        rest = rest.join(links.select(F.col("src").alias("text_key"), F.col("dst").alias("root")), "text_key", "left")
        component = F.coalesce("root", "text_key")
    rest = written(rest.select(*ENTRY, "away", component.alias("component")), "blocks")
    split = rest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return rest.join(split.select("shingle"), "shingle", "left_semi")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under the links "Jaccard similarity of the shingle sets is at least ``percent`` / 100".

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (distinct
    shingles) and ``component_id``, the smallest id that links lead to, its own
    included.  A text without words, or null, has no shingles and no links.
    Rows with equal texts are linked; repeated ids are rows of their own; a
    null id stays null and counts as larger than any other.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    found = _components(_rows(docs, id_col, text_col), shingle_words, percent)
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("first.id", "id").alias("component_id"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest id, null last.

    Rows without words have no copies and stay.  All columns stay as they are.
    """
    found = _components(_rows(docs, id_col, text_col), shingle_words, percent)
    firsts = found.where("n_shingles > 0").select(F.xxhash64("first.id", "first.row_key").alias("key")).distinct()
    wordless = F.coalesce(F.translate(text_col, " \t\n\x0b\x0c\r", ""), F.lit("")) == ""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(text_col)).alias("key"), wordless.alias("wordless"))
    kept = keyed.where("not wordless").join(firsts, "key", "left_semi").dropDuplicates(["key"])
    return kept.unionByName(keyed.where("wordless")).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("row_key"), F.col(text_col).alias("text"))


@in_small_batches
def _components(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Every row's ``id, n_shingles`` and ``first``, the first row of its component."""
    summaries = written(_summaries(rows, shingle_words), "summaries")
    documents = summaries.where("text_key is not null")
    entries = _entries(rows, shingle_words, percent, _frequencies(summaries))
    shared = written(_shared(entries), "entries")
    texts = shared.groupBy("text_key").agg(F.count("*").alias("shared"))
    sketches = documents.join(texts, "text_key").groupBy("text_key").agg(F.first("shared").alias("shared"), F.first("sketch").alias("sketch"))  # copies have one sketch
    blocks = written(shared.join(sketches, "text_key"), "blocks").select(*ENTRY, F.col("text_key").alias("component"), F.lit(None).cast("double").alias("away"))
    links, shares = None, 1
    while not (pivots := written(_pivots(blocks, shares), "pivots")).isEmpty():
        pairs, measured = written(_pairs(blocks, pivots, percent), "pairs"), None
        if not pairs.isEmpty():
            wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
            shingles = written(_shingles_of(rows, documents, wanted, shingle_words), "shingles")
            measured = written(_measured(pairs, shingles), "measured")
            found = measured.where(100 * F.col("common") >= percent * F.col("either")).select(F.col("a").alias("src"), F.col("b").alias("dst"))
            links = star_roots(found if links is None else links.unionByName(found))
        blocks = _left_over(blocks, pivots, shares, measured, links)
        shares *= MORE_PIVOTS
    return _labelled(documents, links)


def _labelled(documents: DataFrame, links: DataFrame | None) -> DataFrame:
    own = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")
    texts = documents.where("n_shingles > 0").groupBy("text_key").agg(F.min(own).alias("first"))
    if links is not None:
        known = links.select(F.col("src").alias("text_key"), F.col("dst").alias("root"))
        roots = known.unionByName(links.select(F.col("dst").alias("text_key"), F.col("dst").alias("root")).distinct())
        linked = written(texts.join(roots, "text_key"), "linked")
        lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
        texts = texts.join(linked.join(lowest, "root").select("text_key", "lowest"), "text_key", "left")
        texts = texts.select("text_key", F.coalesce("lowest", "first").alias("first"))
    return documents.join(texts, "text_key", "left").select("id", "n_shingles", "first")
