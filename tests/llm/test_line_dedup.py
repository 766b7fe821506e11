"""Deleted blocks against the rule applied one document after the other in the test."""

import random

from odd_rows import no_documents, odd_documents

from zonemetrics.llm.line_dedup import without_repeated_lines


def _without_common_stretches(docs, least):
    """Each document's lines outside all stretches of ``least`` words that an earlier document has too."""
    kept = {}
    for n, lines in enumerate(docs):
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                stretch = lines[start:end]
                if len(" ".join(stretch).split()) >= least and any(stretch == other[i : i + len(stretch)] for other in docs[:n] for i in range(len(other))):
                    gone.update(range(start, end))
        kept[n] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return kept


def _deleted_from(spark, docs, least):
    rows = spark.createDataFrame([(n, "\n".join(lines)) for n, lines in enumerate(docs)], "doc_id long, text string")
    return {r.doc_id: r.text for r in without_repeated_lines(rows, block_words=least).collect()}


def test_every_common_stretch_of_random_documents(spark):
    """Made-up documents of few different lines, which they share in any order and number."""
    rng = random.Random(9)
    lines = [" ".join([f"w{i}"] * rng.randrange(1, 6)) for i in range(14)]
    docs = [[rng.choice(lines) for _ in range(rng.randrange(1, 15))] for _ in range(40)]
    for least in (1, 7, 12):
        assert _deleted_from(spark, docs, least) == _without_common_stretches(docs, least)


def test_passages_that_are_repeated_or_swapped(spark):
    one, two = "the first shared passage", "another passage that is shared"
    docs = [[one, "a", one, two], ["b", one], [two, "c", one], [one, one, "d"]]
    for least in (1, 4):
        assert _deleted_from(spark, docs, least) == {0: "\n".join(docs[0]), 1: "b", 2: "c", 3: "d"}


def test_passage_whose_lines_earlier_documents_hold_separately(spark):
    one, two = "six words of the first line", "six words of the second line"
    docs = [[one, "a"], ["b", two], [one, two, "c"], ["d", one, two]]
    assert _deleted_from(spark, docs, 10) == {0: f"{one}\na", 1: f"b\n{two}", 2: f"{one}\n{two}\nc", 3: "d"}


def test_shared_passages(spark):
    """Made-up documents of unlike lines; one passage is in all of them, another in some."""
    rng = random.Random(3)
    own = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
    common, rare, short = [own() for _ in range(5)], [own() for _ in range(3)], "All rights reserved."
    rows, expected = [], {}
    for doc_id in range(60):
        body = [own() for _ in range(4)]
        shared = common + (rare if doc_id % 7 == 3 else [])
        rows.append((doc_id, "\n".join(body[:2] + shared + [short, ""] + body[2:]), -1))
        kept = body[:2] + (shared if doc_id == 0 else rare if doc_id == 3 else []) + [short, ""] + body[2:]
        expected[doc_id] = "\n".join(kept)
    docs = spark.createDataFrame(rows, "doc_id long, text string, deleted_lines int").repartition(3)
    found = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    # the short line follows the passage everywhere, so the aligned block holds it too
    assert found[0] == expected[0]
    assert all(found[i].replace(short + "\n", "") == expected[i].replace(short + "\n", "") for i in expected)


def test_only_lone_short_lines_stay(spark):
    """Made-up documents that share a longer line, a short line by itself, and short lines that follow each other."""
    long, alone, poem = "This page was last changed yesterday.", "And.", "To sea.\nTo sail.\nAnd home."
    rows = [(i, f"own {i}\n{long}\nown words {i}\n{alone}\nmore {i}\n{poem}\nend {i}") for i in range(20)]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: text if i == 0 else text.replace(f"{long}\n", "").replace(f"{poem}\n", "") for i, text in rows}


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    found = without_repeated_lines(docs)
    assert found.count() == docs.count() and found.columns == [*docs.columns, "deleted_lines"]
    assert found.where("text is null").count() == docs.where("text is null").count()
    assert without_repeated_lines(no_documents(spark)).collect() == []
