# The texts below are made up for the tests.
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescope.llm.quality import BUCKETS, gram_ratios, judge, word_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, likeness string"


def plain_statistics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


@settings(max_examples=1500, deadline=None)
@given(st.text("ab \n\t#|é\x0b\x1c ", max_size=60))
def test_word_statistics_equal_a_plain_version(text):
    assert word_statistics(text.encode()) == plain_statistics(text)


def test_likeness_equals_a_plain_count(spark):
    texts = ["the ship sails over the sea", "the dog sleeps", "#### $$$$ ####", "abc", "", None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    ratios = gram_ratios(docs, spark.createDataFrame([(0,), (1,), (1,), (None,)], "doc_id long"))
    bucket = lambda gram: int.from_bytes(gram, "little") * 0x9E3779B1 % 2 ** 32 >> 16
    counts = np.zeros((2, BUCKETS))
    grams = [[bucket((t or "").encode()[i:i + 4]) for i in range(len(t or "") - 3)] for t in texts]
    for i, found in enumerate(grams):
        np.add.at(counts[0], found, 1)
        if i < 2:
            np.add.at(counts[1], found, 1)
    corpus = (counts[0] + 1) / (counts[0] + 1).sum()
    trusted = (counts[1] + 0.01 * BUCKETS * corpus) / (counts[1].sum() + 0.01 * BUCKETS)
    got = {r.doc_id: r.likeness for r in judge(docs, ratios).collect()}
    for i, found in enumerate(grams):
        assert got[i] == pytest.approx(np.log(trusted / corpus)[found].mean() if found else 0.0, abs=1e-5)


def test_verdicts_on_odd_rows(spark):
    prose = " ".join(f"word{i}" for i in range(50))
    rows = [(1, None), (2, ""), (3, prose), (3, prose), (4, prose.rsplit(" ", 1)[0]), (5, "same three words " * 40), (6, prose * 20_000), (None, prose)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = judge(docs, np.zeros(BUCKETS, np.float32)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.base_failed for r in got} == {1: True, 2: True, 3: False, 4: True, 5: True, 6: True, None: False}
    assert all(r.kept == (not r.base_failed) for r in got)
    strict = judge(docs, np.full(BUCKETS, -9.0, np.float32)).collect()
    assert not any(r.kept for r in strict)
    assert judge(docs.limit(0), gram_ratios(docs.limit(0), docs.limit(0).select("doc_id"))).count() == 0
