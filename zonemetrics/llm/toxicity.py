"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Texts are compared in the terms that the labels show to go with toxic texts:
words and word beginnings, so that an unseen ending doesn't hide a known stem.
Each word counts as its most telling term, and all words together as one more,
so a text's vector shows how large a part of it such terms are.
Examples lie in an inverted index whose postings come in blocks with their
largest weight.  A text's best possible cosine with each block follows from
these; after the most promising block only blocks that can still hold a nearer
example are searched, so the neighbours found are exact.  They vote with their
cosine, equally near ones together, and are returned as evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.language_id import plain_word
from zonemetrics.session import in_small_batches

#: Labelled documents of each class, about, that examples are drawn from, and terms kept. They bound the index.
SAMPLE_DOCUMENTS = 5_000
MOST_TERMS = 4_096
STEM_LENGTHS = (4, 5, 6, 7, 8)
NEIGHBOURS = 5
BLOCK_EXAMPLES = 512
#: Number of the term that every word counts as. One weak sign in a long text then leaves it near the texts without any.
EVERY_TEXT = 0
#: Cosine's worth of the labels' overall rate in every vote.
PRIOR_WEIGHT = 0.5
#: Terms that chance alone may select, about.
CHANCE_TERMS = 3
#: Words in the runs by which near copies among the labelled texts are known, and tasks that these texts are dealt over.
SKETCH_WORDS = 3
SAMPLE_TASKS = 64
#: How many times as common a term must be in toxic texts. Words of a language that toxic texts happen to favour stay below.
LEAST_LIFT = 4
#: Words whose terms one task keeps at a time; without a selection of terms each word has several.
REMEMBERED_WORDS = 150_000
REMEMBERED_UNSELECTED = 40_000
#: Texts that are taken apart at a time.
TEXTS_AT_ONCE = 200
REMEMBERED_SCORES = 15_000


def word_terms(word: str) -> list[str]:
    """A word without punctuation around it, and its beginnings."""
    plain = plain_word(word)
    return [plain, *[f"{plain[:length]}-" for length in STEM_LENGTHS if len(plain) >= length]] if plain else []


class _Terms(dict):
    """Terms in each word asked for; with ``known``, where terms are numbered from the most telling one, the number of its first."""

    def __init__(self, known: dict[str, int] | None):
        self.known = known
        self.heads = {term[: STEM_LENGTHS[0]] for term in known or ()}
        self.most = REMEMBERED_UNSELECTED if known is None else REMEMBERED_WORDS

    def __missing__(self, word: str) -> Sequence[int | str]:
        if len(self) > self.most:
            self.clear()
        if self.known is None:
            found = tuple(word_terms(word))
        elif plain_word(word)[: STEM_LENGTHS[0]] in self.heads:
            found = tuple(sorted([self.known[t] for t in word_terms(word) if t in self.known])[:1])
        else:
            found = ()
        self[word] = found
        return found

    def of(self, text: str | None) -> Counter:
        """Counts of the terms in a text; with ``known``, also of its words, if it has any term."""
        words = text.lower().split() if text else []
        counts = Counter(term for terms in filter(None, map(self.__getitem__, words)) for term in terms)
        if counts and self.known is not None:
            counts[EVERY_TEXT] = len(words)
        return counts


@dataclass
class ToxicityModel:
    """Labelled examples in a block-max index over the selected terms; those of equal term counts are one entry."""

    terms: dict[str, int]
    idf: np.ndarray
    rate: float
    ids: list[int | tuple[int, ...]] = field(default_factory=list)
    toxic: np.ndarray = field(default_factory=lambda: np.empty(0))
    weight: np.ndarray = field(default_factory=lambda: np.empty(0))

    def index(self, vectors: Sequence[Counter[int]]) -> ToxicityModel:
        """Enter the examples' term counts, texts with the same main term side by side."""
        alike: dict[tuple, list[int]] = {}
        for i, vector in enumerate(vectors):
            alike.setdefault(tuple(sorted(vector.items())), []).append(i)
        groups = [*alike.values()]
        units = [self.unit(vectors[group[0]]) for group in groups]
        toxic = np.array([np.average(self.toxic[group], weights=self.weight[group]) for group in groups])
        self.ids, self.toxic, self.weight = [tuple(self.ids[i] for i in group[:3]) for group in groups], toxic, np.array([self.weight[group].sum() for group in groups])
        main = [int(terms[1 + weights[1:].argmax()]) if len(terms) > 1 else EVERY_TEXT for terms, weights in units]
        order = sorted(range(len(units)), key=lambda i: (main[i], len(units[i][0])))
        self.ids, self.toxic, self.weight = [self.ids[i] for i in order], self.toxic[order], self.weight[order]
        self.examples = np.array([len(groups[i]) for i in order])
        places = np.concatenate([np.full(len(units[i][0]), at) for at, i in enumerate(order)] or [np.empty(0, int)]).astype(np.int64)
        terms = np.concatenate([units[i][0] for i in order] or [np.empty(0, int)]).astype(np.int64)
        values = np.concatenate([units[i][1] for i in order] or [np.empty(0)])
        by_term = np.lexsort((places, terms))
        self.places, self.values = places[by_term], values[by_term]
        blocks = -(-len(order) // BLOCK_EXAMPLES)
        cells = terms[by_term] * blocks + self.places // BLOCK_EXAMPLES
        self.starts = np.searchsorted(cells, np.arange(len(self.idf) * blocks + 1))
        self.largest = np.zeros(len(self.idf) * blocks)
        np.maximum.at(self.largest, cells, self.values)
        self.largest = self.largest.reshape(len(self.idf), blocks)
        return self

    def unit(self, counts: Counter[int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms, ``EVERY_TEXT`` first, and their TF-IDF weights, scaled to length 1."""
        counts = {EVERY_TEXT: 1} | counts
        terms = np.array([*counts])
        weights = np.array([*counts.values()]) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, counts: Counter[int], most: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places of the nearest entries and their cosines, largest first; more than ``most`` if others are as near as the last."""
        terms, weights = self.unit(counts)
        if not self.ids:
            return np.empty(0, dtype=np.int64), np.empty(0)
        bounds = weights @ self.largest[terms]
        first = int(bounds.argmax())
        found, cosines = self._best(terms, weights, first, first + 1, most)
        others = np.flatnonzero(bounds >= (cosines[-1] - 1e-12 if len(found) >= most else 0))
        if len(others) > 1 or others[0] != first:  # one stretch of blocks holds all that can be nearer
            low, high = min(first, others[0]), max(first, others[-1]) + 1
            found, cosines = self._best(terms, weights, int(low), int(high), most)
        return found, cosines

    def _best(self, terms: np.ndarray, weights: np.ndarray, low: int, high: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples in the blocks from ``low`` to before ``high``."""
        blocks = self.largest.shape[1]
        spans = [slice(*span) for span in zip(self.starts[terms * blocks + low].tolist(), self.starts[terms * blocks + high].tolist())]
        places = np.concatenate([self.places[span] for span in spans]) - low * BLOCK_EXAMPLES
        sums = np.bincount(places, np.concatenate([weight * self.values[span] for weight, span in zip(weights.tolist(), spans)]))
        least = np.partition(sums, -most)[-most] if len(sums) > most else 0
        own = np.flatnonzero(sums >= least - 1e-12)
        best = own[np.lexsort((own, -sums[own]))]
        return best + low * BLOCK_EXAMPLES, sums[best]

    def score(self, counts: Counter[int]) -> tuple[float, list[int]]:
        """Probability of label 1, and the ids of the three nearest examples."""
        found, cosines = self.nearest(counts)
        if len(found):
            enough = min(int(np.searchsorted(self.examples[found].cumsum(), NEIGHBOURS)), len(found) - 1)
            near = cosines >= cosines[enough] - 1e-12
            found, cosines = found[near], cosines[near]
        votes = cosines * self.weight[found]
        score = (votes @ self.toxic[found] + PRIOR_WEIGHT * self.rate) / (votes.sum() + PRIOR_WEIGHT)
        return float(score), [example for i in found[:3] for example in self.ids[i]][:3]


def _surprise(toxic: Column, clean: Column, toxic_texts: int, clean_texts: int) -> Column:
    """Log-likelihood ratio of a term's counts in both classes against one common rate."""

    def part(seen: Column, texts: int, rate: Column) -> Column:
        missing = F.lit(texts) - seen
        return F.when(seen > 0, seen * F.log(seen / (texts * rate))).otherwise(0) + F.when(missing > 0, missing * F.log(missing / (texts * (1 - rate)))).otherwise(0)

    rate = (toxic + clean) / (toxic_texts + clean_texts)
    return 2 * (part(toxic, toxic_texts, rate) + part(clean, clean_texts, rate))


def text_sketch(text: str | None) -> int:
    """Smallest hash of the text's runs of words. Near copies mostly share it; unlike texts don't."""
    words = (text or "").lower().split()
    runs = [" ".join(words[i : i + SKETCH_WORDS]) for i in range(max(1, len(words) - SKETCH_WORDS + 1))]
    return min(map(xxhash.xxh64_intdigest, runs)) - (1 << 63)


def _with_sketches(texts: DataFrame) -> DataFrame:
    """Labelled texts with ``sketch``, dealt evenly over tasks."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_sketch(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "sketch"])

    dealt = texts.repartition(SAMPLE_TASKS, "id").dropDuplicates(["id"]).select("id", "toxic", "text")
    return dealt.mapInArrow(sketches, "id long, toxic int, text string, sketch long")


def _term_counts(texts: DataFrame) -> DataFrame:
    """In how many texts of each class every term occurs: ``term, toxic, clean``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms(None)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                some = batch.slice(start, 200)
                totals: tuple[Counter[int], Counter[int]] = Counter(), Counter()
                for toxic, text in zip(some.column("toxic").to_pylist(), some.column("text").to_pylist()):
                    totals[toxic].update(terms.of(text).keys())
                found = list(totals[0].keys() | totals[1].keys())
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *[pa.array([totals[c][t] for t in found], pa.int64()) for c in (1, 0)]], ["term", "toxic", "clean"])

    counted = texts.select("toxic", "text").mapInArrow(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _document_frequencies(docs: DataFrame, terms: dict[str, int], text_col: str) -> tuple[int, np.ndarray]:
    """Number of documents, and of those with each term, over the whole corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals, documents = _Terms(shared.value), Counter(), 0
        for batch in batches:
            documents += batch.num_rows
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for text in batch.column(0).slice(start, TEXTS_AT_ONCE).to_pylist():
                    totals.update(known.of(text).keys())
        totals[-1] = documents
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array(totals.values(), pa.int64())], ["term", "n"])

    found = docs.select(text_col).mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequencies, documents = np.zeros(len(terms) + 1), 0
    for term, n in found.toLocalIterator():
        if term < 0:
            documents = n
        else:
            frequencies[term] = n
    return documents, frequencies


@in_small_batches
def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from the documents whose ids have a label (1 toxic, 0 not).

    About ``SAMPLE_DOCUMENTS`` labels of each class are used, chosen by a hash of
    their ids.  Terms are chosen by unlike texts, near copies counting once, and weighted by their frequency in all of ``docs``.  Ids
    labelled twice count as toxic if one label says so.  Null labels, and labels
    without a document, teach nothing.
    """
    own = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in own.groupBy("toxic").count().collect()}
    size = F.when(F.col("toxic") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0))
    drawn = own.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * size < (SAMPLE_DOCUMENTS << 20))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    texts = _with_sketches(texts).persist()
    seen = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if not seen.get(0) or not seen.get(1):
        texts.unpersist()
        return ToxicityModel({}, np.ones(1), rate)
    # a text copied a thousand times would make all its words look telling
    unlike = texts.dropDuplicates(["sketch", "toxic"]).repartition(SAMPLE_TASKS, "id").persist()
    different = {row["toxic"]: row["count"] for row in unlike.groupBy("toxic").count().collect()}
    counts = _term_counts(unlike).where("toxic > 1").persist()  # one text proves nothing
    threshold = 2 * math.log(max(2, counts.count() / CHANCE_TERMS))
    more_toxic = F.col("toxic") * different[0] > LEAST_LIFT * F.col("clean") * different[1]
    selected = counts.where(more_toxic).select("term", _surprise(F.col("toxic"), F.col("clean"), different[1], different[0]).alias("surprise"))
    best = selected.where(F.col("surprise") > threshold).orderBy(F.desc("surprise"), "term").limit(MOST_TERMS).collect()
    counts.unpersist()
    unlike.unpersist()
    terms = {row["term"]: i for i, row in enumerate(best, 1)}
    documents, frequencies = _document_frequencies(docs, terms, text_col)
    idf = np.log((documents + 1) / (frequencies + 1)) + 1
    idf[EVERY_TEXT] = 1
    model = ToxicityModel(terms, idf, rate)
    return _with_examples(model, texts, {c: sizes[c] / seen[c] for c in (0, 1)})


def _with_examples(model: ToxicityModel, texts: DataFrame, worth: dict[int, float]) -> ToxicityModel:
    """Enter the drawn examples; each stands for ``worth`` labels of its class."""
    shared = model.terms

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Terms(shared)
        for batch in batches:
            rows = [(i, toxic, known.of(text)) for i, toxic, text in zip(*[c.to_pylist() for c in batch.columns])]
            rows = [(i, toxic, [*found.keys()], [*found.values()]) for i, toxic, found in rows]
            columns = zip(*rows) if rows else [()] * 4
            kinds = pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "toxic", "terms", "counts"])

    rows = texts.select("id", "toxic", "text").mapInArrow(vectors, "id long, toxic int, terms array<int>, counts array<int>").orderBy("id").collect()
    texts.unpersist()
    least = min(worth.values())
    model.ids = [row["id"] for row in rows]
    model.toxic = np.array([row["toxic"] for row in rows], dtype=float)
    model.weight = np.array([worth[row["toxic"]] / least for row in rows])
    return model.index([Counter(dict(zip(row["terms"], row["counts"]))) for row in rows])


class _Scorer:
    """Scores texts within one task, and remembers those of equal term counts, which are common."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, _Terms(model.terms)
        self.scores: dict[tuple, tuple[float, list[int]]] = {}

    def __call__(self, texts: pa.Array) -> Iterator[tuple[float, list[int]]]:
        """Score and nearest examples of every text."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist():
                counts = self.known.of(text)
                key = tuple(sorted(counts.items()))
                if key not in self.scores:
                    if len(self.scores) > REMEMBERED_SCORES:
                        self.scores.clear()
                    self.scores[key] = self.model.score(counts)
                yield self.scores[key]


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples).

    A text without any known term, such as a null or empty one, is as toxic as
    the labelled ones without any, or 0 if there are no labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [*docs.select(*keep).dtypes, ("score", "double"), ("evidence", "array<long>")]
    names, schema = [name for name, _ in columns], ", ".join(f"`{name}` {kind}" for name, kind in columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [*scorer(batch.column(batch.num_columns - 1))]
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))], names)

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(score, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay, whatever their names."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                yield some.filter(pa.array([score < threshold for score, _ in scorer(some.column(place))], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
