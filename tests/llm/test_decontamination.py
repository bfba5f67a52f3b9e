import random
import re

from pyspark.sql import functions as F

from salescope.llm import decontamination


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_finds_what_comparing_all_pairs_finds(spark, monkeypatch):
    draw = random.Random(3)
    word = lambda: draw.choice("ab cde fgh ijk lé mn op qr st uv wx yz".split()) + str(draw.randint(0, 30))
    texts = [" ".join(word() for _ in range(draw.choice([6, 20, 60, 200]))) for _ in range(30)]
    items = list(enumerate(texts)) + [(30, None), (31, ""), (32, "one two"), (33, texts[1]), (3, texts[3])]
    docs = [(0, None), (1, ""), (2, texts[0].upper() + "!"), (2, texts[0].upper() + "!")]
    for i in range(3, 150):
        part = texts[i % 30].split()
        for _ in range(draw.randint(0, max(1, len(part) // 12))):
            part[draw.randrange(len(part))] = "changed"
        filler = [word() for _ in range(draw.choice([0, 30, 3000]))]
        docs.append((i, ", ".join(filler[:9] + part + filler[9:])))
    want = {(d, i) for d, t in docs for i, s in items if (x := shingles(s)) and len(x & shingles(t)) >= 0.8 * len(x)}
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit(1)).withColumn("hash", F.lit(1))
    items = spark.createDataFrame(items, "item_id long, text string").withColumn("held", F.lit(1))
    for limit in (1_000_000, 900):
        monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", limit)
        got = decontamination.find_contained(docs, items).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) and 40 < len(want)
    assert decontamination.find_contained(docs.limit(0), items).count() == 0
    assert decontamination.find_contained(docs, items.limit(0)).count() == 0
