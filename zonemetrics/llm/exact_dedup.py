"""Exact duplicates by compressed radix tries.

Texts are equal when they are equal without their white space.  Every task
inserts the byte strings it reads into a Patricia trie whose terminal nodes
keep the *owner*, the row that stays of equal texts, and how many rows there
are.  So a text copied a million times leaves a task as one row.  These rows are
dealt by length and content hash, and a second trie in each partition compares
them byte by byte.  A trie that grows too large hands on its subtrees one by one
and starts again; a last sum over the checksums joins what a hand-over parted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that a task's trie takes, about, before it hands on its subtrees, and those of one node without its text.
TRIE_BYTES = 128 << 20
NODE_BYTES = 500
#: Bytes of text in one outgoing batch.
BATCH_BYTES = 8 << 20
BLANKS = b" \t\n\x0b\x0c\r"
OWNER_SCHEMA = "bytes binary, n_chars long, doc_id long, has_id boolean, copies long"

Owner = tuple[int, bool, int]  # minus the characters, whether the id is missing, the id: the smallest owner stays


class _Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes, owner: Owner | None = None, copies: int = 0):
        self.label, self.children, self.owner, self.copies = label, {}, owner, copies


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = 0, size  # a[:low] == b[:low], a[:high] != b[:high]
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class Trie:
    """A compressed radix trie from byte strings to their smallest owner and number of rows."""

    def __init__(self):
        self.root, self.size = _Node(b""), 0

    def insert(self, text: bytes, owner: Owner, copies: int = 1) -> None:
        node, rest = self.root, text
        while rest:
            child = node.children.get(rest[0])
            if child is None:
                node.children[rest[0]] = _Node(rest, owner, copies)
                self.size += len(rest) + NODE_BYTES
                return
            shared = _common(child.label, rest)
            if shared < len(child.label):
                upper = _Node(child.label[:shared])
                self.size += NODE_BYTES
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[rest[0]] = child = upper
            node, rest = child, rest[shared:]
        node.owner = owner if node.owner is None else min(node.owner, owner)
        node.copies += copies

    def drain(self) -> Iterator[tuple[bytes, Owner, int]]:
        """All strings, subtree by subtree; each is dropped from memory once it has been read."""
        stack = [(b"", self.root)]
        self.root, self.size = _Node(b""), 0
        while stack:
            prefix, node = stack.pop()
            text = prefix + node.label
            if node.owner is not None:
                yield text, node.owner, node.copies
            stack.extend((text, child) for child in node.children.values())


def _batches(found: Iterator[tuple[bytes, Owner, int]]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["bytes", "n_chars", "doc_id", "has_id", "copies"])

    for text, (chars, no_id, doc_id), copies in found:
        rows.append((text, -chars, doc_id, not no_id, copies))
        size += len(text)
        if size >= BATCH_BYTES or len(rows) >= 10_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = Trie()
    for batch in batches:
        for text, chars, doc_id, has_id, copies in zip(*[c.to_pylist() for c in batch.columns]):
            trie.insert(text, (-chars, not has_id, doc_id), copies)
            if trie.size > TRIE_BYTES:
                yield from _batches(trie.drain())
    yield from _batches(trie.drain())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows' texts without white space, each its own owner."""

    def stripped() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").to_pylist()
            columns = [
                pa.array([text.encode().translate(None, BLANKS) for text in texts], pa.binary()),
                pa.array([len(text) for text in texts], pa.int64()),
                pa.array([i or 0 for i in ids], pa.int64()),
                pa.array([i is not None for i in ids], pa.bool_()),
                pa.array([1] * len(ids), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["bytes", "n_chars", "doc_id", "has_id", "copies"])

    return _owners(stripped())


def _checksum(text_col: str) -> Column:
    return F.sha2(F.translate(F.coalesce(text_col, F.lit("")), BLANKS.decode(), "").cast("binary"), 256)


def duplicate_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Distinct texts: ``text_sha256`` of the text without white space, ``keep_id``, ``group_size``.

    Of equal texts the row with the most characters stays, then the one with
    the smallest id; a null id comes last.  A null text equals an empty one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    local = rows.mapInArrow(_read, OWNER_SCHEMA)
    merged = local.repartition(F.length("bytes"), F.xxhash64("bytes")).mapInArrow(_owners, OWNER_SCHEMA)
    first = F.min(F.struct((-F.col("n_chars")).alias("chars"), (~F.col("has_id")).alias("no_id"), "doc_id"))
    owners = merged.groupBy(F.sha2("bytes", 256).alias("text_sha256")).agg(first.alias("first"), F.sum("copies").alias("group_size"))
    return owners.select("text_sha256", F.when(~F.col("first.no_id"), F.col("first.doc_id")).alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows that share the id which stays are all marked as kept.  An empty table
    gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), _checksum(text_col).alias("text_sha256"))
    marked = rows.join(duplicate_owners(docs, id_col, text_col), "text_sha256")
    return marked.select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
