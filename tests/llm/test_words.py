"""Word hashes agree exactly where the words do."""

import re

import numpy as np

from zonemetrics.llm import words
from zonemetrics.llm.words import word_hashes

TEXTS = ["", " ", "a", "The end. the END, the.end", "x\x0by\x0cz\r\n\tx", "é É \x1c é", "--- (a) a! !a", "b" * 5000 + " b", "aab aba baa ab b a"]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _agree(found, expected):
    assert len(found) == len(expected)
    assert len(set(found)) == len(set(expected)) == len(set(zip(found, expected)))


def test_equal_words_have_equal_hashes():
    _agree([h for t in TEXTS for h in word_hashes(t).tolist()], [w for t in TEXTS for w in _words(t)])
    marks = "".join(map(chr, np.flatnonzero(words.MARKS)))
    _agree([h for t in TEXTS for h in word_hashes(t, plain=True).tolist()], [w.strip(marks) for t in TEXTS for w in _words(t)])
    assert len(word_hashes(None)) == 0


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    text = " ".join(TEXTS) * 3
    whole = word_hashes(text).tolist()
    monkeypatch.setattr(words, "STRETCH", 7)
    assert word_hashes(text).tolist() == whole
