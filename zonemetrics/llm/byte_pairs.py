"""Byte-level byte-pair encoding in linear time, and decoding.

Merging the best-ranked pair again and again takes time that grows faster than
a piece's length.  The same ids follow from a search: a run of tokens is what
merging gives if that holds for every two neighbours in it.  An Aho-Corasick
automaton finds the longest token at each place; it, or the longest of its beginnings
that goes with the token before, is taken, and where none leads on, the last one
is taken back.  Whether two tokens go together is found once by merging and remembered.

The automaton works on strings, so each byte stands as the Latin-1 character of
the same number.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces, twice, and pairs of tokens that one Python worker remembers at a time.
REMEMBERED_PIECES = 250_000
REMEMBERED_PAIRS = 600_000
#: Longer pieces are rare and not remembered.
LONGEST_REMEMBERED = 64
TEXTS_AT_ONCE = 200


def read_ranks(path: str) -> dict[str, int]:
    """Tokens of a rank file, as Latin-1 strings, with their ids."""
    with open(path, "rb") as file:
        pairs = (line.split() for line in file if line.strip())
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}


class BytePairs:
    """Encoder and decoder for one set of ranks and one split pattern."""

    def __init__(self, ranks: dict[str, int], pattern: str):
        missing = [byte for byte in map(chr, range(256)) if byte not in ranks]
        if missing:
            raise ValueError(f"{len(missing)} single bytes have no rank")
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        usable = {token: rank for token, rank in ranks.items() if len(token) == 1 or self._merged(token) == [token]}  # merging never gives the others
        self.lengths = {rank: len(token) for token, rank in usable.items()}
        self.shorter = {rank: next((usable[token[:end]] for end in range(len(token) - 1, 0, -1) if token[:end] in usable), None) for token, rank in usable.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in usable.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _merged(self, data: str) -> list[str]:
        """Tokens left when the best-ranked pair, the first of equal ones, is merged until none has a rank."""
        parts, none = list(data), len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _go_together(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again."""
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            tokens = [self.tokens[left], self.tokens[right]]
            known = self.pairs[pair] = self._merged("".join(tokens)) == tokens
        return known

    def encode_piece(self, data: str) -> list[int]:
        """Ids of one piece, whose bytes are given as Latin-1 characters."""
        if data in self.ranks:
            return [self.ranks[data]]
        lengths, longest = self.lengths, [0] * len(data)
        for last, token in self.automaton.iter(data):
            longest[last + 1 - lengths[token]] = token  # of those beginning at one place, longer ones come later
        found: list[int] = []
        at, closed = 0, bytearray(len(data) + 1)
        while at < len(data):
            token = longest[at]
            while token is not None and (closed[at + lengths[token]] or (found and not self._go_together(found[-1], token))):
                token = self.shorter[token]
            if token is None:  # nothing leads on from here
                closed[at] = True
                at -= lengths[found.pop()]
            else:
                found.append(token)
                at += lengths[token]
        return found

    def _piece(self, piece: str) -> bytes:
        """A piece's ids as bytes.  Of the remembered ones, those not met again for long are forgotten."""
        ids = self.older.get(piece) or array("i", self.encode_piece(piece.encode().decode("latin-1"))).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self.pieces) >= REMEMBERED_PIECES:
                self.older, self.pieces = self.pieces, {}
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for a null or empty one."""
        known = self.pieces
        return np.frombuffer(b"".join([known.get(piece) or self._piece(piece) for piece in self.split(text or "")]), dtype=np.int32)


_encoders: dict[int, BytePairs] = {}


def _encoder(key: int, ranks: dict[str, int], pattern: str) -> BytePairs:
    """This worker's encoder; it keeps what it remembers from task to task."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairs(ranks, pattern)
    return _encoders[key]


def _lists(runs: list[np.ndarray], kind: Any) -> pa.Array:
    ends = np.cumsum([0, *map(len, runs)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*runs, np.empty(0, np.int32)]), kind))


def encode_texts(docs: DataFrame, rank_file: str, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's token ids: ``doc_id, ids`` (array of int).

    The texts are split by ``pattern``, and each match is encoded by itself, without
    special tokens.  A null or empty text has no ids; other columns are left out.
    """
    ranks = read_ranks(rank_file)
    shared, key = docs.sparkSession.sparkContext.broadcast(ranks), hash((frozenset(ranks.items()), pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                runs = [encoder.encode(text) for text in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(0), _lists(runs, pa.int32())], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` with the bytes that the ids stand for, ``decoded``; no bytes for null or empty ids.

    An id without a token is an error.
    """
    tokens = {rank: token.encode("latin-1") for token, rank in read_ranks(rank_file).items()}
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                texts = [b"".join(map(token, ids or ())) for ids in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
