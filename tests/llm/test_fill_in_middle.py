"""Cuts and orders against a plain version with a regular expression."""

import hashlib
import random
import re

from odd_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from zonemetrics.llm.fill_in_middle import UnitIndex, fill_in_middle, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_cut_of_odd_texts():
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab ü\n€😀\x0b\x85") for _ in range(rng.randrange(1, 90))) for _ in range(300)]
    for text in ["", " ", "a", "  a ", "ü" * 50, " " * 50, *texts]:
        for block_bytes in (1, 3, 16, 1 << 11):
            index, units = UnitIndex(text.encode(), block_bytes), UNIT.findall(text)
            assert (index.units, index.chars) == (len(units), len(text))
            for cut in range(len(units) + 1):
                before = "".join(units[:cut])
                assert index.cut(cut) == (len(before.encode()), len(before))


def test_texts_longer_than_one_stretch():
    text = "wörd  " * 400_000
    index = UnitIndex(text.encode())
    assert index.units == 400_001
    assert index.cut(400_000) == (7 * 400_000 - 2, 6 * 400_000 - 2)


def test_orders_and_round_trip(spark):
    marked = spark.createDataFrame([(9000 + i, f"a <{'PSM'[i % 3]}> b", None, None, 1, 1, "x") for i in range(9)], odd_documents(spark).schema)
    almost = spark.createDataFrame([(9100 + i, "<S <P <M < S> <P", None, None, 1, 1, "x") for i in range(40)], marked.schema)
    docs = odd_documents(spark).unionByName(marked).unionByName(almost)
    found = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    source = docs.collect()
    assert sorted((str(r.doc_id), r.restored) for r in found) == sorted((str(r.doc_id), r.text or "") for r in source)
    assert sorted(map(str, (tuple(r)[:-1] for r in found))) == sorted(str((r.doc_id, *plain_version(r.doc_id, r.text))) for r in source)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(no_documents(spark)).collect() == []
