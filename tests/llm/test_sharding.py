"""Shards are contiguous, nearly equal in bytes and numbered without gaps."""

from collections import defaultdict

from odd_rows import no_documents, odd_documents

from zonemetrics.llm.sharding import shard_slots, with_shards


def test_contiguous_and_balanced(spark):
    docs = odd_documents(spark).where("length(text) < 10000 or text is null")
    rows = shard_slots(docs, 4).collect()
    assert len(rows) == docs.count()
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id is not None and r.doc_id for r in ordered] == sorted(r.doc_id is not None and r.doc_id for r in rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in ordered:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(found == list(range(len(found))) for found in slots.values())
    largest = max(r.size for r in rows)
    assert all(abs(size - sum(sizes.values()) / 4) <= largest for size in sizes.values())


def test_columns_stay_and_shards_agree(spark):
    docs = odd_documents(spark)
    sharded = with_shards(docs, 4)
    assert sorted(sharded.columns) == sorted(docs.columns)
    slots = {(r.doc_id, r.text_crc32, r.size): r.shard for r in shard_slots(docs, 4).collect()}
    assert {r.shard for r in sharded.collect()} <= set(slots.values())
    assert sharded.where("doc_id = 5").first().shard == next(v for k, v in slots.items() if k[0] == 5)


def test_empty_table(spark):
    assert shard_slots(no_documents(spark), 8).collect() == []
    assert with_shards(no_documents(spark), 8).collect() == []
