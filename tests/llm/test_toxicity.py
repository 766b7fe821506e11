"""Held-out accuracy on the sample tables, and the index against every cosine."""

import random
from collections import Counter

import numpy as np
from odd_rows import no_documents, odd_documents

from zonemetrics.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity


def test_nearest_examples_are_exact():
    rng = random.Random(4)
    vectors = [Counter({i % 39 + 1: 1 + i // 39}) + Counter(rng.choices(range(1, 40), k=1 + rng.randrange(12))) for i in range(700)]
    assert len({tuple(sorted(v.items())) for v in vectors}) == 700
    model = ToxicityModel({str(i): i for i in range(1, 40)}, np.linspace(1, 5, 40), 0.1, list(range(700)), np.zeros(700), np.ones(700))
    dense = np.zeros((700, 40))
    for row, vector in enumerate(vectors):
        terms, weights = model.unit(vector)
        dense[row, terms] = weights
    model.index(vectors)
    for vector in vectors[:60]:
        terms, weights = model.unit(vector)
        every = np.sort(dense[:, terms] @ weights)[::-1]
        _, cosines = model.nearest(vector, 15)
        assert np.allclose(cosines, every[: len(cosines)]) and len(cosines) >= 15
        assert every[len(cosines)] < cosines[-1]


def test_equally_near_examples_vote_together():
    """Forty texts without any term, one in four of them toxic, are all as near to another such text."""
    toxic = np.array([1.0, 0, 0, 0] * 10)
    model = ToxicityModel({"a": 1}, np.ones(2), 0.25, list(range(40)), toxic, np.ones(40)).index([Counter()] * 40)
    assert np.isclose(model.score(Counter())[0], 0.25)


def test_words_of_a_copied_text_are_not_telling(spark):
    """Made-up texts: one toxic text has 80 near copies, and all toxic texts share one rude word."""
    rng = random.Random(8)
    plain = lambda n: " ".join(f"{rng.choice('bcdfg')}{rng.randrange(10**5)}" for _ in range(n))
    copied = plain(60)
    texts = [(f"{copied} blockhead {plain(1)}", 1) for _ in range(80)] + [(f"{plain(60)} blockhead", 1) for _ in range(40)] + [(plain(60), 0) for _ in range(200)]
    rows = spark.createDataFrame([(i, text, toxic) for i, (text, toxic) in enumerate(texts)], "doc_id long, text string, toxic int")
    terms = learn_toxicity(rows, rows.select("doc_id", "toxic")).terms
    assert "blockhead" in terms and not set(copied.split()) & set(terms)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = learn_toxicity(docs, labels.where("doc_id % 4 != 0"))
    rows = score_toxicity(docs.join(labels.where("doc_id % 4 = 0 and toxic is not null"), "doc_id"), model, ["toxic"]).collect()
    right = Counter((r.toxic, r.score >= 0.7) for r in rows)
    assert right[1, True] >= 0.9 * (right[1, True] + right[1, False])
    assert right[0, False] >= 0.99 * (right[0, True] + right[0, False])
    for low, high in ((0, 0.5), (0.5, 1.01)):
        score, toxic = np.mean([(r.score, r.toxic) for r in rows if low <= r.score < high], axis=0)
        assert abs(score - toxic) < 0.1


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, None), (1, 1), (1, 0), (None, 1), (2, 0), (9999, 1)], "doc_id long, toxic int")
    scored = score_toxicity(docs, learn_toxicity(docs, labels), ["doc_id", "size"])
    assert scored.count() == docs.count() and scored.where("score between 0 and 1").count() == docs.count()
    unlabelled = score_toxicity(docs, learn_toxicity(docs, labels.limit(0)), ["doc_id"])
    assert {r.score for r in unlabelled.collect()} == {0.0}
    assert score_toxicity(no_documents(spark), learn_toxicity(no_documents(spark), labels), ["doc_id"]).collect() == []
