"""Ids against the tiktoken library, and the round trip back to bytes."""

import os
import random

import pytest
import tiktoken
from odd_rows import no_documents, odd_documents

from zonemetrics.llm.byte_pairs import BytePairs, decode_ids, encode_texts, read_ranks
from zonemetrics.llm.queries import PIECES


def library(ranks):
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks={t.encode("latin-1"): r for t, r in ranks.items()}, special_tokens={})


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_odd_documents(spark, rank_file):
    docs, reference = odd_documents(spark), library(read_ranks(rank_file))
    found = decode_ids(encode_texts(docs, rank_file, PIECES), rank_file).collect()
    source = docs.collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in found) == sorted((str(r.doc_id), reference.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in source)


def test_random_pieces_of_many_scripts(rank_file):
    ranks, rng = read_ranks(rank_file), random.Random(4)
    encoder, reference = BytePairs(ranks, PIECES), library(ranks)
    letters = "abcdeeeennnstrrr'" * 3 + " \n\t  012ßéüжтоиन्दी漢字かな😀‍\x85　\x1c"
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(1, 60)))
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text), repr(text)


def test_few_letters_with_many_overlapping_tokens():
    """Made-up ranks over two letters, some of which merging never gives, make the search go back often."""
    rng = random.Random(6)
    for _ in range(60):
        tokens = {"".join(rng.choice("ab") for _ in range(rng.randrange(2, 6))) for _ in range(rng.randrange(1, 14))}
        order = [*map(chr, range(256)), *sorted(tokens, key=lambda t: rng.random())]
        ranks = {token: rank for rank, token in enumerate(order)}
        encoder, reference = BytePairs(ranks, PIECES), library(ranks)
        for _ in range(60):
            text = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 40)))
            assert encoder.encode(text).tolist() == reference.encode_ordinary(text), (tokens, text)


def test_long_pieces_take_linear_time(rank_file):
    encoder = BytePairs(read_ranks(rank_file), PIECES)
    text = "aababbaab" * 30_000
    assert "".join(encoder.tokens[i] for i in encoder.encode(text).tolist()) == text


def test_missing_bytes_are_refused():
    with pytest.raises(ValueError, match="255 single bytes"):
        BytePairs({"a": 0}, PIECES)


def test_empty_table(spark, rank_file):
    assert decode_ids(encode_texts(no_documents(spark), rank_file, PIECES), rank_file).collect() == []
