# The texts below are made up for the tests.
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from salescope.llm import token_alignment

SCHEMA = "doc_id long, text string, links string"
ODD = [None, "", " ", "   ", "a", "a ", " a", "a  ", "\n a  b\t ", "é 你好 世界 \U0001F9FF 𐍈", "non  breaking   space　 x",
       "U+2581 ▁ here", "<|endoftext|> <s> </s> <0x41>", "it's 12345 o'clock \r\n\r\n  ok", "nul\x00 byte", "café à la   crème", "x" * 3000]


def random_texts(n):
    draw = random.Random(7)
    signs = "abcdetXY01'.,<> \n\té你\U0001F600  "
    emoji = [chr(draw.randrange(0x1F600, 0x1F64F)) for _ in range(30)] + list("żółćšžřčáíéあいうえお漢字")
    return ["".join(draw.choice(signs) for _ in range(draw.randrange(50))) for _ in range(n)] + [
        "".join(draw.choice(emoji) for _ in range(draw.randrange(1, 12))) for _ in range(n)]


def plain_alignment(texts, folder):
    """Every pair of tokens compared, over whole texts."""
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_TOKENIZER))
    alphabet = token_alignment._byte_alphabet()
    docs, counts = [], Counter()
    for text in texts:
        text = text or ""
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spelt = [[bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                  for i in ids[1]]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelt):
            docs.append(None)
            continue
        ends = [np.cumsum([len(x) for x in s]).tolist() for s in spelt]
        spans = [list(zip([0, *e], e)) for e in ends]
        links = [(x, y) for x, (s, e) in zip(ids[0], spans[0]) for y, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
        both = sorted(set(ends[0]) & set(ends[1]))
        groups = ";".join("|".join(",".join(str(x) for x, (_, e) in zip(i, s) if lo < e <= hi) for i, s in zip(ids, spans))
                          for lo, hi in zip([0, *both], both))
        docs.append((len(ids[0]), len(ids[1]), len(both), links, hashlib.sha256(groups.encode()).hexdigest()))
        counts.update(set(links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else
            (*d[:3], len(d[3]), sum(counts[p] == best[p[0]] for p in d[3]), sum(counts[p] for p in d[3]), d[4]) for d in docs]


def test_alignment_equals_comparing_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "ENCODE_STRETCHES", 50)
    folder = os.environ["TOKENIZER_DIR"]
    texts = ODD + random_texts(600) + ["a longer text with common words " * 40] * 2
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    files = [os.path.join(folder, name) for name in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER)]
    got = token_alignment.score_alignment(token_alignment.align_tokens(frame, *files)).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(texts)))
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got] == \
        plain_alignment(texts, folder)
    assert token_alignment.score_alignment(token_alignment.align_tokens(frame.limit(0), *files)).collect() == []
