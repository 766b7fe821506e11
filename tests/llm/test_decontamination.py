"""Matches against a plain edit distance over every stretch of the text."""

import random

from odd_rows import no_documents, odd_documents

from zonemetrics.llm.decontamination import benchmark_overlaps, best_match, without_benchmark


def _least_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, symbol in enumerate(pattern, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (symbol != other)))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(6)
    for _ in range(300):
        pattern = rng.choices(range(4), k=rng.randrange(1, 70))
        text = rng.choices(range(4), k=rng.randrange(90))
        assert best_match(pattern, text)[0] == _least_distance(pattern, text)


def _changed(rng, item, changes):
    found = list(item)
    for _ in range(changes):
        place = rng.randrange(len(found))
        found[place : place + rng.randrange(2)] = rng.choice([[], ["changed"], ["two", "more"]])
    return found


def test_documents_with_items(spark):
    """Made-up items, put whole or changed into made-up texts."""
    rng = random.Random(8)
    items = [(i, [f"w{rng.randrange(300)}" for _ in range(rng.randrange(8, 50))]) for i in range(12)]
    items.append((92, ["w1"]))
    docs = []
    for doc_id in range(150):
        text = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(60))]
        if doc_id % 3:
            place = rng.randrange(len(text) + 1)
            text[place:place] = _changed(rng, rng.choice(items[:12])[1], rng.randrange(10))
        docs.append((doc_id, text))
    expected = {(d, i): n for d, text in docs for i, item in items if (n := _least_distance(item, text)) <= len(item) * 20 // 100}
    documents = spark.createDataFrame([(d, ", ".join(t).upper(), "x") for d, t in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(90, None), (91, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in benchmark_overlaps(documents, benchmark).collect()}
    assert found == expected and len(found) > 40
    kept = without_benchmark(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in expected}


def test_short_items_match_word_for_word(spark):
    docs = spark.createDataFrame([(1, "So, who wrote the first novel? Nobody knows."), (2, "Who wrote the second novel?"), (3, "who wrote")], "doc_id long, text string")
    item = spark.createDataFrame([(7, "Who wrote the first novel?")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlaps(docs, item).collect()] == [(1, 7, 0, 5, 6)]
    assert {r.doc_id for r in without_benchmark(docs, item).collect()} == {2, 3}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    item = spark.createDataFrame([(1, " ".join(["long"] * 40))], "item_id long, text string")
    assert benchmark_overlaps(docs, item).count() == 1
    assert without_benchmark(docs, item).count() == docs.count() - 1
    assert without_benchmark(docs, item.limit(0)).count() == docs.count()
    assert benchmark_overlaps(no_documents(spark), item).collect() == []
