"""Benchmark items in documents, up to an error budget of changed words.

By the pigeonhole principle, an item cut into one piece more than it may have
errors leaves at least one piece whole.  Pieces are looked up in every text as
word runs; around a hit, Myers' bit-parallel algorithm finds the least number
of inserted, deleted and replaced words between the item and any stretch of the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.words import HashTable, window_hashes, word_hashes

#: Words in a hundred that may differ from the item.
ERROR_PERCENT = 20
#: Shorter items with a changed word can't be told from ordinary phrases, so they match word for word only.
LEAST_WORDS = 8
#: Items that are looked for in one pass over the documents.
ITEMS_AT_ONCE = 50_000


def best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to a stretch of ``text``, and the place after that stretch's end."""
    everywhere, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[int, int] = defaultdict(int)
    for i, symbol in enumerate(pattern):
        places[symbol] |= 1 << i
    plus, minus, score = everywhere, 0, len(pattern)
    best = score, 0
    for end, symbol in enumerate(text, 1):
        equal = places.get(symbol, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, lower = minus | (~(across | plus) & everywhere), plus & across
        score += bool(up & last) - bool(lower & last)
        up, lower = up << 1 & everywhere, lower << 1 & everywhere
        plus, minus = lower | (~(down | up) & everywhere), up & down
        best = min(best, (score, end))
    return best


class ItemIndex:
    """Pieces of benchmark items, by the hash of their words."""

    def __init__(self, items: Sequence[tuple[int, str | None]], error_percent: int = ERROR_PERCENT):
        self.items: list[tuple[int, list[int], int]] = []
        pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            hashes = word_hashes(text, plain=True)
            if not len(hashes):
                continue
            errors = len(hashes) * error_percent // 100 if len(hashes) >= LEAST_WORDS else 0
            cuts = np.linspace(0, len(hashes), errors + 2).astype(int).tolist()
            for start, end in zip(cuts, cuts[1:]):
                pieces[end - start][int(window_hashes(hashes[start:end], end - start)[0])].append((len(self.items), start))
            self.items.append((item_id, hashes.tolist(), errors))
        self.pieces = {length: HashTable(dict(found)) for length, found in pieces.items()}

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """``item_id``, distance, number of words in the item, and the text's words up to the match's end; the best for each item."""
        hashes = word_hashes(text, plain=True)
        starts: dict[int, set[int]] = defaultdict(set)
        for length, table in self.pieces.items():
            for place, (item, start) in table.hits(window_hashes(hashes, length)):
                starts[item].add(place - start)
        for item, expected in starts.items():
            item_id, pattern, errors = self.items[item]
            best, reached = (errors + 1, 0), -1
            for start in sorted(expected):
                low, high = max(0, start - errors, reached - len(pattern) - errors), start + len(pattern) + errors
                if best[0] and high > reached:
                    distance, end = best_match(pattern, hashes[low:high].tolist())
                    best, reached = min(best, (distance, low + end)), high
            if best[0] <= errors:
                yield item_id, best[0], len(pattern), best[1]


def _indexes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    """Indexes of all items, each small enough to be sent to every task."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    passes = -(-items.count() // ITEMS_AT_ONCE)
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == turn)
        yield ItemIndex([tuple(row) for row in part.collect()])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, distance, item_words, end_word``.

    One row per row of ``docs`` and item, for the item's best place; ``end_word``
    counts the document's words up to its end.  Case and the punctuation around
    words don't count.  Null and empty texts, on either side, match nothing.
    """
    names = ["doc_id", "item_id", "distance", "item_words", "end_word"]
    schema = "doc_id long, item_id long, distance int, item_words int, end_word int"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    result = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc_id, *match) for doc_id, text in zip(*[c.to_pylist() for c in batch.columns]) for match in shared.value.matches(text)]
                columns = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))], names)

        result = result.unionByName(rows.mapInArrow(find, schema))
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; all columns stay."""
    place = docs.columns.index(text_col)
    for index in _indexes(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([next(shared.value.matches(text), None) is None for text in batch.column(place).to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
