"""64-bit hashes of a text's words and word shingles.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z are lower-cased.  All words of
a text are hashed at once: a running sum over its UTF-8 bytes, each weighted by
a power of one odd number, gives the polynomial hash of any stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))
SHORT_TEXT = np.uint64(0xD6E8FEB86659FD93)
#: Bytes that are hashed at a time, up to the next blank.
STRETCH = 1 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")
BLANKS = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: ASCII punctuation, which may stand around a word.
MARKS = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


LETTERS = _scramble(_scramble(np.arange(1, 257, dtype=np.uint64)))
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_to(count: int) -> np.ndarray:
    """Powers of the multiplier and of its inverse."""
    global _powers
    if _powers.shape[1] < count:
        steps = np.repeat([[MIX], [UNMIX]], 1 << (count - 1).bit_length(), axis=1)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def _hashes(data: bytes, plain: bool) -> np.ndarray:
    letters = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANKS[letters], [True]])))
    starts, ends = edges[::2].copy(), edges[1::2].copy()
    if plain:
        while (moved := (starts < ends) & MARKS[letters[np.minimum(starts, len(letters) - 1)]]).any():
            starts[moved] += 1
        while (moved := (starts < ends) & MARKS[letters[ends - 1]]).any():
            ends[moved] -= 1
    powers = _powers_to(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(LETTERS[letters] * powers[0, : len(letters)], out=sums[1:])
    return _scramble((sums[ends] - sums[starts]) * powers[1, starts])


def word_hashes(text: str | None, plain: bool = False) -> np.ndarray:
    """Hash of every word in order; with ``plain``, without the punctuation around it.  A null text has no words."""
    data = text.encode().lower() if text else b""
    parts, start = [np.empty(0, dtype=np.uint64)], 0
    while start < len(data):
        blank = BLANK.search(data, start + STRETCH)
        end = blank.start() if blank else len(data)
        parts.append(_hashes(data[start:end], plain))
        start = end
    return np.concatenate(parts)


def _factors(count: int) -> np.ndarray:
    """Odd multipliers, one for each place in a shingle."""
    return np.cumprod(np.full(count, MIX, dtype=np.uint64))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, in text order; empty for shorter texts."""
    count = len(hashes) - length + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(_factors(length)):
        total += hashes[place : place + count] * factor
    return _scramble(total)


def shingles_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text's words.

    A text with fewer than ``length`` words is one shingle of all its words;
    a text without words has none.
    """
    if 0 < len(hashes) < length:
        whole = (hashes * _factors(len(hashes))).sum(dtype=np.uint64) + SHORT_TEXT * np.uint64(len(hashes))
        return _scramble(np.array([whole], dtype=np.uint64))
    return np.unique(window_hashes(hashes, length))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles."""
    return shingles_of(word_hashes(text), length)


class HashTable:
    """Entries by 64-bit hash, with a bitmap that passes over most hashes that have none."""

    BITS = 22

    def __init__(self, entries: dict[int, list]):
        self.entries = entries
        self.filter = np.zeros(1 << self.BITS, dtype=bool)
        self.filter[np.fromiter(entries, np.uint64, len(entries)) >> np.uint64(64 - self.BITS)] = True

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, Any]]:
        """Place in ``hashes`` and entry, for every entry found."""
        for place in np.flatnonzero(self.filter[hashes >> np.uint64(64 - self.BITS)]).tolist():
            for entry in self.entries.get(int(hashes[place]), ()):
                yield place, entry
