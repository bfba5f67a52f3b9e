import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.llm import repeats


def plain_kept(texts, length=200):
    """Remaining bytes and number of removed runs, by counting every string."""
    times = {}
    raw = [(t or "").encode() for t in texts]
    for t in raw:
        for i in range(len(t) - length + 1):
            times[t[i:i + length]] = times.get(t[i:i + length], 0) + 1
    out = []
    for t in raw:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((bytes(b for b, g in zip(t, gone) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return out


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=90), min_size=1, max_size=12), st.sampled_from([1, 7, 8, 33, 40]))
def test_deep_shallow_sorting_finds_equal_prefixes(parts, length):
    text = "".join(parts + parts[:3]).encode()
    start = np.arange(max(0, len(text) - length + 1))
    prefix = [text[i:i + length] for i in start]
    got = repeats.repeated_suffixes(np.frombuffer(text, np.uint8), start, length)
    assert got.tolist() == [prefix.count(p) > 1 for p in prefix]


@pytest.mark.parametrize("crowded", [20_000, 3])
def test_matches_counting_every_string(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    draw = random.Random(11)
    prose = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    passages = [prose(n) for n in (199, 200, 201, 260, 500, 1500)]
    texts = [None, "", "short", "ab" * 700, "ab" * 90 + prose(50), "x" * 199, "y" * 201, prose(37) * 12]
    for i in range(120):
        parts = [prose(draw.randint(0, 300)) for _ in range(3)]
        for _ in range(draw.randint(0, 2)):
            passage = draw.choice(passages)
            low = draw.randint(0, 150)
            parts.insert(draw.randint(0, 3), passage[low:] if draw.random() < 0.5 else passage[:len(passage) - low])
        texts.append("".join(parts))
    texts += [texts[-1], texts[-2][:-1] + "!", texts[-3][100:]]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, "same id")], "doc_id long, text string") \
        .withColumn("gram", F.lit(1)).withColumn("id", F.lit(1))
    got = repeats.remove_repeats(docs).where("n_bytes <> 7").collect()
    want = plain_kept(texts)
    assert len(got) == len(texts)
    for r in got:
        assert (bytes(r.kept), len(r.spans)) == want[r.doc_id], r.doc_id
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
