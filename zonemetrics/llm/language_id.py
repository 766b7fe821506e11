"""Language of a text from its words, and from ever shorter character n-grams where words are unknown.

The model holds, for every language, log frequencies of words and of n-grams
inside words.  A known word speaks for itself.  An unseen one backs off to the
longest n-grams it shares with the words learned, down to single letters.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of each language, about, that the model is learned from.  They bound its size.
SAMPLE_DOCUMENTS = 500
LONGEST_NGRAM = 5
#: Words whose scores one task keeps at a time.
REMEMBERED_WORDS = 500_000
TEXTS_AT_ONCE = 200
UNKNOWN = "und"
EDGES = string.punctuation + "¿¡«»„“”‘’…–—"


def plain_word(word: str) -> str:
    """A lower-cased word without punctuation around it."""
    return word.strip(EDGES)


def _ngrams(word: str, length: int) -> Iterator[str]:
    padded = f" {word} " if length > 1 else word
    return (padded[i : i + length] for i in range(len(padded) - length + 1))


@dataclass
class LanguageModel:
    """``logs`` has a log frequency for each of the ``languages``; ``words`` and ``ngrams`` tell the rows.

    ``commonest`` is the language of texts in which no letter is known.
    """

    languages: list[str]
    words: dict[str, int]
    ngrams: dict[str, int]
    logs: np.ndarray
    commonest: str

    @classmethod
    def learned(cls, counts: Iterable[tuple[str, str, int]], documents: dict[str, int] | None = None) -> LanguageModel:
        """From ``language, word, count`` rows, and the number of documents in each language."""
        counts = list(counts)
        languages = sorted({language for language, _, _ in counts})
        place = {language: i for i, language in enumerate(languages)}
        groups: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(LONGEST_NGRAM + 1)]
        for language, word, count in counts:
            groups[0][word][place[language]] += count
            for length in range(1, LONGEST_NGRAM + 1):
                for gram in _ngrams(word, length):
                    groups[length][gram][place[language]] += count
        logs = [_log_frequencies(np.array([*group.values()])) for group in groups if group]
        rows = iter(range(sum(map(len, groups))))
        words, *ngrams = [{key: next(rows) for key in group} for group in groups]
        ngram_rows = {gram: row for group in ngrams for gram, row in group.items()}
        commonest = max(languages, key=lambda language: (documents or {}).get(language, 0), default=UNKNOWN)
        return cls(languages, words, ngram_rows, np.concatenate(logs) if logs else np.empty((0, 0), np.float32), commonest)

    def evidence(self, word: str) -> list[int]:
        """Rows that speak for a word: its own, or those of the longest n-grams in it that are known."""
        if (known := self.words.get(word)) is not None:
            return [known]
        for length in range(min(LONGEST_NGRAM, len(word) + 2), 0, -1):
            if found := [row for row in map(self.ngrams.get, _ngrams(word, length)) if row is not None]:
                return found
        return []


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts))).astype(np.float32)


class _WordScores:
    """Scores of the words met so far; row 0 is for what says nothing, and the last column counts words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table, self.used = np.zeros((1 << 14, len(self.model.languages) + 1), np.float32), 1

    def learn(self, words: set[str]) -> None:
        found = [(word, self.model.evidence(plain)) for word in words if any(map(str.isalpha, plain := plain_word(word)))]
        self.rows.update(dict.fromkeys(words, 0))
        found = [(word, rows) for word, rows in found if rows]
        if not found:
            return
        lengths = np.array([len(rows) for _, rows in found])
        logs = self.model.logs[np.concatenate([rows for _, rows in found])]
        means = np.add.reduceat(logs, np.concatenate([[0], np.cumsum(lengths)[:-1]]), axis=0) / lengths[:, None]
        end = self.used + len(found)
        while end > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[self.used : end, :-1], self.table[self.used : end, -1] = means, 1
        self.rows.update((word, self.used + i) for i, (word, _) in enumerate(found))
        self.used = end

    def of(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Summed scores, and the number of words that have some, of every text."""
        if len(self.rows) > REMEMBERED_WORDS:
            self.forget()
        split = [text.lower().split() if text else [] for text in texts]
        self.learn({word for words in split for word in words if word not in self.rows})
        for words in split:
            yield self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=float)


def learn_languages(examples: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """A model from labelled texts; rows without a text or language teach nothing.

    About ``SAMPLE_DOCUMENTS`` documents of each language are used, chosen by
    a hash of their ids; all of a language that has fewer.
    """
    labelled = examples.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counted = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"))
    documents = {row.lang: row.documents for row in counted.collect()}  # one row per language
    sizes = examples.sparkSession.createDataFrame([*documents.items()], counted.schema)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * F.col("documents") < (SAMPLE_DOCUMENTS << 20)
    sample = labelled.join(F.broadcast(sizes), "lang").where(draw)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], int] = defaultdict(int)
        for batch in batches:
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                for word in map(plain_word, text.lower().split()):
                    if any(map(str.isalpha, word)):
                        totals[language, word] += 1
        languages, words = zip(*totals) if totals else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(words, pa.string()), pa.array(totals.values(), pa.int64())], ["lang", "word", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return LanguageModel.learned((tuple(row) for row in counts.toLocalIterator()), documents)


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and ``score`` (0 to 1).

    ``score`` is the language's share among the model's languages after the
    evidence of at most ten words, so short texts score lower.  A text with no
    known letter, as in a script that no learned language uses, gets the
    commonest language with an equal share for all.  Null texts and texts
    without a letter are ``und`` with score 0, as are all texts if the model has
    learned nothing.
    """
    learned = docs.sparkSession.sparkContext.broadcast(model)
    columns = [*docs.select(*keep).dtypes, ("lang_pred", "string"), ("score", "double")]
    names, schema = [name for name, _ in columns], ", ".join(f"`{name}` {kind}" for name, kind in columns)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, scores = learned.value.languages, _WordScores(learned.value)

        def language(text: str | None, summed: np.ndarray) -> tuple[str, float]:
            words = summed[-1]
            if not words:
                return (learned.value.commonest, 1 / len(languages)) if languages and any(map(str.isalpha, text or "")) else (UNKNOWN, 0.0)
            evidence = summed[:-1] / words * min(words, 10)
            shares = np.exp(evidence - evidence.max())
            return languages[int(shares.argmax())], float(shares.max() / shares.sum())

        for batch in batches:
            texts = batch.column("_text").to_pylist()
            parts = (texts[start : start + TEXTS_AT_ONCE] for start in range(0, len(texts), TEXTS_AT_ONCE))
            found = [language(text, summed) for part in parts for text, summed in zip(part, scores.of(part))]
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names)

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(predict, schema)
