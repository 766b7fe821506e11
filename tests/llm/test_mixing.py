"""The mix meets its targets exactly, repeats nobody too often, and is the same every time."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_rows import no_documents, odd_documents

from zonemetrics.llm import mixing
from zonemetrics.llm.mixing import mixed_documents, mixed_sizes, permuted, source_targets


def test_targets():
    assert source_targets([100, 100, 100], [1, 1, 1], 1.5, 2) == [150, 150, 150]
    assert source_targets([10, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([20, 98.333333, 196.666667])
    assert source_targets([], [], 1.5, 2) == []
    assert source_targets([0, 10], [1, 1], 1.5, 2) == [0, 15]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation(size):
    image = permuted(np.arange(size), np.full(size, size), np.full(size, 7))
    assert sorted(image.tolist()) == list(range(size))


def test_words_taken(spark):
    docs = odd_documents(spark)
    rows = mixed_sizes(docs, (3, 1, 2), 1.5).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixed_sizes(docs.coalesce(1), (3, 1, 2), 1.5).collect()))
    assert sorted(r.size for r in rows) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect())
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert taken == {source: round(t) for source, t in target.items()}
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_mixed_texts_hold_the_words_taken(spark):
    docs = odd_documents(spark)
    sizes = mixed_sizes(docs, (3, 1, 2), 1.5).collect()
    mixed = mixed_documents(docs, (3, 1, 2), 1.5)
    assert mixed.columns == docs.columns
    found, expected = Counter(), Counter()
    for r in mixed.collect():
        found[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    for r in sizes:
        expected[r.doc_id] += r.taken
    assert found == +expected


def test_empty_table(spark):
    assert mixed_sizes(no_documents(spark), (3, 1, 2), 1.5).collect() == []
    assert mixed_documents(no_documents(spark), (3, 1, 2), 1.5).collect() == []
    assert mixing.BLOCK_WORDS > 0
