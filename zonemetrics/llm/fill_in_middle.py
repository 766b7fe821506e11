"""Fill-in-the-middle order for training texts.

A text is cut at two places into prefix, middle and suffix, which are written
in another order with marks between them, so that a model learns to fill gaps.
Cuts fall between *units*: a word with the blanks before it, or blanks at the
text's end.

To find a cut, the UTF-8 text is divided into blocks of fixed length.  A Fenwick
tree holds how many units end in each block and how many code points start
there.  One descent of the tree leads to the block of a cut and counts all code
points before it; only that block is looked at closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 1 << 11
#: Blocks that are counted at a time.
BLOCKS_AT_ONCE = 1 << 9
BLANKS = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class UnitIndex:
    """Places of a text's units, by a Fenwick tree over its blocks."""

    def __init__(self, data: bytes, block_bytes: int = BLOCK_BYTES):
        self.letters = np.frombuffer(data, np.uint8)
        self.block_bytes = block_bytes
        blocks = -(-len(data) // block_bytes)
        sums = np.zeros((blocks + 1, 2), dtype=np.int64)
        for first in range(0, blocks, BLOCKS_AT_ONCE):
            last = min(first + BLOCKS_AT_ONCE, blocks)
            edges = np.arange(last - first) * block_bytes
            start, end = first * block_bytes, last * block_bytes
            for kind, marks in enumerate((self._unit_ends(start, end), self._code_points(start, end))):
                sums[first + 1 : last + 1, kind] = np.add.reduceat(marks, edges, dtype=np.int64)
        sums = sums.cumsum(axis=0)
        self.units, self.chars = sums[-1].tolist()
        nodes = np.arange(blocks + 1)
        self.tree = (sums - sums[nodes - (nodes & -nodes)]).tolist()

    def _unit_ends(self, start: int, end: int) -> np.ndarray:
        """Marks the last byte of every unit: a word's last, and the text's."""
        blank = BLANKS[self.letters[start : end + 1]]
        if end >= len(self.letters):
            return np.concatenate([~blank[:-1] & blank[1:], [True]])
        return ~blank[:-1] & blank[1:]

    def _code_points(self, start: int, end: int) -> np.ndarray:
        """Marks every byte that starts a code point."""
        return (self.letters[start:end] & 0xC0) != 0x80

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points before the end of the given number of units."""
        if not units:
            return 0, 0
        block, chars, left = 0, 0, units
        for level in reversed(range((len(self.tree) - 1).bit_length())):
            node = block + (1 << level)
            if node < len(self.tree) and self.tree[node][0] < left:
                block = node
                left -= self.tree[node][0]
                chars += self.tree[node][1]
        start = block * self.block_bytes
        end = start + int(np.flatnonzero(self._unit_ends(start, start + self.block_bytes))[left - 1]) + 1
        return end, chars + int(np.count_nonzero(self._code_points(start, end)))


def _rearranged(data: bytes, cuts: tuple[int, int], wanted: bool, suffix_first: bool) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, code points of prefix and middle, and the text in its new order."""
    index = UnitIndex(data)
    if not data or not wanted or any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.units, "plain", None, None, data
    first, second = sorted(cut % (index.units + 1) for cut in cuts)
    (a, before), (b, upto) = index.cut(first), index.cut(second)
    prefix, middle, suffix = (PREFIX.encode(), data[:a]), (MIDDLE.encode(), data[a:b]), (SUFFIX.encode(), data[b:])
    parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
    return index.units, "spm" if suffix_first else "psm", before, upto - before, b"".join(piece for part in parts for piece in part)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text in fill-in-the-middle order: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the text's units.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain`` for the ``100 - percent`` texts in
    a hundred that stay as they are, as do empty texts and those that already
    hold a mark.  The choice and both cuts depend only on the seed and the id, so
    reruns and repeated rows agree.  A null text is empty; null ids share one
    choice; other columns of ``docs`` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def number(place: int) -> Column:
        return F.conv(F.substring("digest", 8 * place + 1, 8), 16, 10).cast("long")

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.select("doc_id", "text", number(0).alias("one"), number(1).alias("other"), (number(2) % 100 < percent).alias("wanted"), (number(3) % 100 < suffix_first_percent).alias("suffix_first"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            choices = zip(*[column.to_pylist() for column in batch.columns[2:]])
            found = [_rearranged(text, (one, other), wanted, first) for text, (one, other, wanted, first) in zip(texts, choices)]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found) if found else [()] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns[:-1], columns[-1].cast(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` wrote as ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
