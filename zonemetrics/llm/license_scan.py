"""Licence notices in texts, with the part of the notice that is there and where it stands.

Notices and texts are winnowed: of every few neighbouring word runs the one with
the smallest hash is a fingerprint, so any long enough common stretch shares
one.  An inverted index of the notices' fingerprints picks candidates, and a
sequence alignment in a narrow band around the shared fingerprint finds the
words that match.  Short notices may share no such stretch and are looked up by
single words instead.

Notices of different licences can differ in one word, so the words that name a
licence or its version must all match, and no other licence's name may stand
between them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.license_notices import NAME_WORDS, NOTICES
from zonemetrics.llm.words import HashTable, window_hashes, word_hashes

#: Words in a fingerprint, and neighbouring runs of which one is taken: common stretches of four words are found.
RUN_WORDS, NEIGHBOURING_RUNS = 3, 2
#: Least share of a notice's words that must match.
LEAST_COVERAGE = 0.8
#: Notices of up to so many words can match without a common stretch of four words.
SHORT_NOTICE = 15
#: Words with a digit, such as versions; addresses aren't among them.
VERSION = re.compile(r"[\w-]*\d[\w.-]*")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(order=True)
class Match:
    """Matched words of a notice, and the text's words from ``start`` to before ``end``."""

    matched: int
    coverage: float
    license_id: str
    start: int
    end: int


def winnowed(runs: np.ndarray) -> np.ndarray:
    """Places of the smallest hash among every ``NEIGHBOURING_RUNS`` neighbours."""
    if len(runs) <= NEIGHBOURING_RUNS:
        return np.flatnonzero(runs == runs.min()) if len(runs) else np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, NEIGHBOURING_RUNS)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def banded_alignment(notice: Sequence[int], text: Sequence[int], offset: int, band: int) -> tuple[int, int, int]:
    """Best local alignment with places at most ``band`` from the diagonal ``offset``: matched words, start, end.

    A match adds 2; a replaced, missing or inserted word takes 1.
    """
    best = 0, 0, 0, 0
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(notice):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + offset - band), min(len(text), i + offset + band + 1)):
            score, matched, start = above.get(j - 1, (0, 0, j))
            cell = (score + 2, matched + 1, start) if text[j] == word else (score - 1, matched, start)
            for gap in (above.get(j), row.get(j - 1)):
                if gap and gap[0] - 1 > cell[0]:
                    cell = gap[0] - 1, gap[1], gap[2]
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best[0]:
                    best = *cell, j + 1
        above = row
    return best[1:]


class NoticeIndex:
    """Notices by the fingerprints in them, and short ones by words that a match can't lack."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        names = set(word_hashes(NAME_WORDS, plain=True).tolist())
        self.notices: list[tuple[str, list[int], set[int]]] = []
        found: dict[int, list[tuple[int, int]]] = defaultdict(list)
        single: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for n, (license_id, text) in enumerate(notices):
            hashes, words = word_hashes(text, plain=True), [word.strip(punctuation) for word in WORD.findall(text)]
            notice = hashes.tolist()
            telling = names | {word for word, written in zip(notice, words) if VERSION.fullmatch(written)}
            self.notices.append((license_id, notice, telling))
            if len(notice) > SHORT_NOTICE:
                runs = window_hashes(hashes, RUN_WORDS)
                for place in winnowed(runs).tolist():
                    found[int(runs[place])].append((n, place))
                continue
            longest = sorted(range(len(notice)), key=lambda place: -len(words[place]))
            needed = [place for place in longest if notice[place] in telling][:1]
            for place in needed or longest[: len(notice) - ceil(LEAST_COVERAGE * len(notice)) + 1]:
                single[notice[place]].append((n, place))
        self.fingerprints, self.words = HashTable(dict(found)), HashTable(dict(single))

    def matches(self, text: str | None) -> list[Match]:
        """Matches in a text that don't overlap, the longest first where they would."""
        hashes = word_hashes(text, plain=True)
        runs = window_hashes(hashes, RUN_WORDS)
        places = winnowed(runs)
        offsets: dict[int, set[int]] = defaultdict(set)
        for k, (n, start) in self.fingerprints.hits(runs[places]):
            offsets[n].add(int(places[k]) - start)
        for place, (n, start) in self.words.hits(hashes):
            offsets[n].add(place - start)
        found = set()
        for n, expected in offsets.items():
            license_id, notice, telling = self.notices[n]
            names = [word for word in notice if word in telling]
            band, reached = max(3, len(notice) // 10), None
            for offset in sorted(expected):
                if reached is not None and offset <= reached:
                    continue
                low = max(0, offset - band)
                near = hashes[low : offset + len(notice) + band].tolist()
                if sum(map(set(near).__contains__, notice)) < LEAST_COVERAGE * len(notice):
                    continue
                matched, start, end = banded_alignment(notice, near, offset - low, band)
                if matched >= LEAST_COVERAGE * len(notice) and [word for word in near[start:end] if word in telling] == names:
                    found.add((matched, matched / len(notice), license_id, low + start, low + end))
                    reached = offset + band
        kept: list[Match] = []
        for match in sorted((Match(*m) for m in found), reverse=True):
            if all(match.end <= other.start or match.start >= other.end for other in kept):
                kept.append(match)
        return kept


def license_spans(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in the documents: ``doc_id, license_id, coverage, start_char, end_char``.

    ``coverage`` is the share of the notice's words that match in order.  Case
    and punctuation around words don't count.  One row per notice found; null
    and empty texts have none, and repeated rows repeat theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                if matches := shared.value.matches(text):
                    spans = [m.span() for m in WORD.finditer(text)]
                    found += [(doc_id, m.license_id, m.coverage, spans[m.start][0], spans[m.end - 1][1]) for m in matches]
            kinds = pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [()] * 5, kinds)], ["doc_id", "license_id", "coverage", "start_char", "end_char"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(scan, "doc_id long, license_id string, coverage double, start_char int, end_char int")
