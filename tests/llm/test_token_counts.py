# The texts below are made up for the tests.
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from salescope.llm import token_counts

SCHEMA = "doc_id long, text string, n_tokens string"
ODD = [None, "", " \n\t ", "It's 42 cafés, isn't it?", "<|endoftext|>mid<|startoftext|> <|endoftext|>", "é ́x  y",
       "1234567 \U0001F600‍\U0001F525 你好。世界", "a  b\r\nc\x0bd\x1ce", "x" * 5000, "İSTANBUL ΣΣ Σ", "nul\x00byte"]


def random_texts(n):
    draw = random.Random(4)
    signs = "abcdeXYZ0189'!.,<|> \n\té́ß  你\U0001F600"
    return ["".join(draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_whole_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD + random_texts(2000) + ["long words again " * 20_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], None), (None, "no id", None)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), path).collect()
    plain = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), n := len(plain.encode(t or "", add_special_tokens=False)), n > 2048)
                for i, t, _ in rows]
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.WORD_TOKENIZER)
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), path).collect() == []
    assert token_counts.token_counts(np.zeros(0, np.uint8), np.zeros(1, np.int64), token_counts.load(open(path).read())).size == 0
