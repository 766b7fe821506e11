"""The join's components against every pair compared in the test."""

import random
import re

import pyarrow as pa
from odd_rows import no_documents, odd_documents

from zonemetrics.llm.jaccard_join import jaccard_components, without_near_copies
from zonemetrics.session import BATCH_ROWS


def _set(text, length):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < length:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + length]) for i in range(len(found) - length + 1)}


def _expected(rows, length, percent):
    sets = [_set(text, length) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[root(i)] = root(j)
    lowest = {}
    for i, (key, _) in enumerate(rows):
        lowest[root(i)] = min(key, lowest.get(root(i), key))
    return sorted((key, len(sets[i]), lowest[root(i)]) for i, (key, _) in enumerate(rows))


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def _corpus():
    """Made-up texts: families of copies with few to many edits, a shared passage, and odd rows."""
    rng = random.Random(5)
    passage = " ".join(f"shared{i}" for i in range(25))
    rows = []
    for family in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 200]))]
        rows += [_edited(rng, base, rng.randrange(0, max(2, len(base) // 12))) for _ in range(25)]
    rows += [f"{passage} own{i} text{i}" for i in range(30)]
    rows += ["", None, " \t\n", "one", "One", "one two", "two one", "x y z", "\x1c", "a b c", "A  b\nC", "É a b", "é a b"]
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    return list(zip(ids, rows))


def test_components_equal_brute_force(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(3)
    for length, percent in ((3, 90), (5, 80)):
        got = jaccard_components(docs, shingle_words=length, percent=percent).collect()
        assert sorted(map(tuple, got)) == _expected(rows, length, percent)


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_components(empty).collect() == []
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "other words here"), (None, None)], "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in jaccard_components(rows).collect())))
    assert got == sorted(map(str, [(None, 2, 4), (4, 2, 4), (4, 1, 4), (None, 0, None)]))


def test_one_document_of_each_component_stays(spark):
    docs = odd_documents(spark)
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    components = jaccard_components(docs).where("n_shingles > 0")
    wordless = jaccard_components(docs).where("n_shingles = 0").count()
    assert kept.count() == components.select("component_id").distinct().count() + wordless
    assert without_near_copies(no_documents(spark)).collect() == []


def test_few_texts_are_in_memory_at_once(spark):
    def texts(batches):
        for batch in batches:
            if batch.num_rows > BATCH_ROWS:
                raise ValueError(f"{batch.num_rows} texts in one batch")
            ids = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([f"text {i // 2} has words of its own" for i in ids])], ["doc_id", "text"])

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(0, 2 * BATCH_ROWS, numPartitions=1).mapInArrow(texts, "doc_id long, text string")
    found = jaccard_components(docs)
    assert spark.conf.get(setting) == before
    assert found.where("component_id = doc_id - doc_id % 2").count() == 2 * BATCH_ROWS
