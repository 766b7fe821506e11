"""Duplicates against groups built in the test, and the trie against a dictionary."""

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

from odd_rows import no_documents, odd_documents

from zonemetrics.llm.exact_dedup import Trie, exact_duplicates


def test_trie_keeps_smallest_owner_and_counts():
    rng, trie, plain = random.Random(1), Trie(), {}
    for i in range(3000):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randrange(9)))
        owner = (-rng.randrange(3), False, i)
        trie.insert(text, owner)
        best, count = plain.get(text, (owner, 0))
        plain[text] = min(best, owner), count + 1
    assert {text: (owner, copies) for text, owner, copies in trie.drain()} == plain
    assert list(trie.drain()) == []


def test_size_covers_the_memory_of_short_texts():
    trie = Trie()
    tracemalloc.start()
    for i in range(20_000):
        trie.insert(hashlib.md5(str(i).encode()).digest(), (-16, False, i))
    taken, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert taken < 1.5 * trie.size


def test_groups(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    rows = docs.collect()
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    expected = []
    for text, members in groups.items():
        best = min(members, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(r.doc_id, best.doc_id, len(members), r.doc_id == best.doc_id, digest) for r in members]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in exact_duplicates(docs).collect())


def test_partitions_do_not_matter(spark):
    docs = odd_documents(spark)
    assert sorted(map(str, exact_duplicates(docs).collect())) == sorted(map(str, exact_duplicates(docs.coalesce(1)).collect()))


def test_empty_table(spark):
    assert exact_duplicates(no_documents(spark)).collect() == []
