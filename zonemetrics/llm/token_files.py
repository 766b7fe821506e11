"""Token ids in directly addressable form.

Most ids are small once split into bytes: level 0 holds the low byte of every
id and a bitmap that marks the ids that go on, level 1 the next byte of those,
and so on.  A rank directory counts the marks before every 512 bits, so the
place of an id's next byte is one lookup and a short count, and any token is
read without decoding its neighbours.

A *segment* is one self-contained byte string that holds whole documents.
Segments are rows of a Parquet table, so they can lie in any store that Spark
writes, and a lost task is simply run again.
"""

from __future__ import annotations

import string
import struct
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonemetrics.llm.prefix_sums import with_starts

#: Token ids after which a segment is closed, at a document's end.
SEGMENT_TOKENS = 1 << 21
#: Bits of the bitmap between two entries of the rank directory.
RANK_BITS = 512
#: Words, and pieces of text, whose ids one Python worker keeps at a time.
REMEMBERED_WORDS = 900_000
REMEMBERED_PIECES = 300_000
#: Texts split into pieces at a time.
TEXTS_AT_ONCE = 200
MAGIC = b"DAC1"


def encode_ids(ids: np.ndarray) -> bytes:
    """Levels of bytes with continuation bitmaps and rank directories."""
    rest, levels = np.asarray(ids, dtype=np.uint32), []
    while len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(more) // RANK_BITS) * RANK_BITS, dtype=bool)
        padded[: len(more)] = more
        ranks = np.concatenate([[0], np.cumsum(padded.reshape(-1, RANK_BITS).sum(axis=1))[:-1]]).astype("<u4")
        levels.append(struct.pack("<I", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> 8
    return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class TokenSegment:
    """Read access to one encoded run of ids."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        (count,), at, self.levels = struct.unpack_from("<I", data, 4), 8, []
        for _ in range(count):
            (size,) = struct.unpack_from("<I", data, at)
            chunks = np.frombuffer(data, np.uint8, size, at + 4)
            bits = np.frombuffer(data, np.uint8, -(-size // 8), at + 4 + size)
            ranks = np.frombuffer(data, "<u4", -(-size // RANK_BITS), at + 4 + size + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 4 + size + len(bits) + ranks.nbytes

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for shift, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << 8 * shift
            if not bits[place >> 3] >> (place & 7) & 1:
                break
            start = place // RANK_BITS * RANK_BITS
            before = int.from_bytes(bits[start >> 3 : (place >> 3) + 1].tobytes(), "little") & ((1 << (place - start)) - 1)
            place = int(ranks[place // RANK_BITS]) + before.bit_count()
        return value

    def ids(self) -> np.ndarray:
        """All ids at once."""
        values = np.empty(0, dtype=np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            level = chunks.astype(np.uint32)
            level[more] |= values << np.uint32(8)
            values = level
        return values


class _Encoder:
    """Ids of whole texts."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32) for e in encoded]


class _WordEncoder(_Encoder):
    """The same for a tokenizer that lower-cases, drops blanks and parts letters from punctuation.

    Its ids of a text are those of the text's pieces, so pieces that return
    needn't be encoded again, and a capital or a comma makes no new word.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self.pieces: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        for known, most in ((self.pieces, REMEMBERED_PIECES), (self.parts, REMEMBERED_WORDS)):
            if len(known) > most:
                known.clear()
        known = self.pieces
        self._learn({piece for pieces in split for piece in pieces if piece not in known})
        return [np.frombuffer(b"".join([known[p] for p in pieces]), dtype=np.uint32) for pieces in split]

    def _learn(self, pieces: set[str]) -> None:
        divided = {piece: self._parts(piece) for piece in pieces}
        unseen = [*{part for parts in divided.values() for part in parts if part not in self.parts}]
        if unseen:
            encoded = self.tokenizer.encode(unseen, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, dtype=np.uint32).tobytes()
            ends = 4 * np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(unseen) + 1))
            self.parts.update((part, ids[a:b]) for part, a, b in zip(unseen, ends.tolist(), ends[1:].tolist()))
        self.pieces.update((piece, b"".join([self.parts[part] for part in parts])) for piece, parts in divided.items())

    @staticmethod
    def _parts(piece: str) -> tuple[str, ...]:
        word = piece.rstrip(string.punctuation)
        # lower-casing these two depends on what follows; composing letters can leave a mark that joins the punctuation
        if word.isalpha() and "\u03a3" not in word and "\u0130" not in word and is_normalized("NFC", word):
            return (word.lower(), piece[len(word) :]) if len(word) < len(piece) else (word.lower(),)
        return (piece,)


_encoders: dict[tuple[int, bool], _Encoder] = {}


def _encoder(definition: str, by_words: bool) -> _Encoder:
    """This worker's encoder; it keeps its pieces from task to task."""
    key = hash(definition), by_words
    if key not in _encoders:
        _encoders[key] = (_WordEncoder if by_words else _Encoder)(definition)
    return _encoders[key]


SEGMENT_SCHEMA = "part int, number int, doc_ids array<long>, lengths array<long>, n_tokens long, data binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_words: bool = False, segment_tokens: int = SEGMENT_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts in id order and write their segments as a Parquet table at ``path``.

    ``end_id`` follows every document; a null text is only that.  Null ids come
    first, and rows with equal ids are ordered by text.  ``by_words`` is for tokenizers that
    lower-case, drop blanks and part letters from punctuation: it gives the
    same ids in a third of the time.  An empty table gives an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype=np.uint32)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = _encoder(definition.value, by_words), TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        runs: list[np.ndarray] = []
        total = 0

        def closed() -> pa.RecordBatch:
            lengths = [len(run) for run in runs]
            values = [part], [number], [ids], [lengths], [total], [encode_ids(np.concatenate(runs))]
            kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["part", "number", "doc_ids", "lengths", "n_tokens", "data"])

        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                for doc_id, run in zip(some.column("doc_id").to_pylist(), encode(some.column("text").to_pylist())):
                    ids.append(doc_id)
                    runs.append(np.concatenate([run, end]))
                    total += len(run) + 1
                    if total >= segment_tokens:
                        yield closed()
                        ids, runs, total, number = [], [], 0, number + 1
        if runs:
            yield closed()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start`` (ids before it), ``ids`` (little-endian unsigned 32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = TokenSegment(row["data"]).ids().astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                runs = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["size_start"]), pa.array(runs, pa.binary())], ["doc_id", "start", "ids"])

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    starts = with_starts(segments.select("part", "number", "n_tokens"), ["part", "number"], "n_tokens").drop("row_start", "n_tokens")
    return segments.join(starts, ["part", "number"]).select("doc_ids", "lengths", "data", "size_start").mapInArrow(documents, "doc_id long, start long, ids binary")
