"""Round trips of token ids, and random access to single ones."""

import os
from unicodedata import category

import numpy as np
import pytest
from odd_rows import no_documents, odd_documents
from tokenizers import Tokenizer

from zonemetrics.llm.token_files import TokenSegment, _WordEncoder, encode_ids, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], list(range(0, 70_000, 7))])
def test_random_access(ids):
    segment = TokenSegment(encode_ids(np.array(ids, dtype=np.uint32)))
    assert segment.ids().tolist() == ids
    assert [segment[i] for i in range(len(segment))] == ids


@pytest.mark.parametrize(("by_words", "segment_tokens"), [(True, 1 << 21), (True, 300), (False, 300)])
def test_files_hold_all_ids_in_order(spark, tmp_path, by_words, segment_tokens):
    docs = odd_documents(spark)
    write_token_files(docs, str(tmp_path / "tokens"), TOKENIZER, end_id=1, by_words=by_words, segment_tokens=segment_tokens)
    rows = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    tokenizer, place = Tokenizer.from_file(TOKENIZER), 0
    source = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    for row, doc in zip(rows, source, strict=True):
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert (row.doc_id, row.start) == (doc.doc_id, place)
        assert ids == tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        place += len(ids)


def test_every_character_before_punctuation():
    with open(TOKENIZER, encoding="utf-8") as file:
        by_words = _WordEncoder(file.read())
    tokenizer, step = Tokenizer.from_file(TOKENIZER), 20_000
    texts = [f"ab{chr(c)}, {chr(c)}. {chr(c)}b!" for c in range(0x110000) if category(chr(c)) not in ("Cn", "Co", "Cs")]
    for start in range(0, len(texts), step):
        some = texts[start : start + step]
        expected = tokenizer.encode_batch(some, add_special_tokens=False)
        assert [text for text, ids, e in zip(some, by_words(some), expected) if ids.tolist() != e.ids] == []


def test_empty_table(spark, tmp_path):
    write_token_files(no_documents(spark), str(tmp_path / "tokens"), TOKENIZER, end_id=1)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
