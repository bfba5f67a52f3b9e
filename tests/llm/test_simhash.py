import re

import pytest
import xxhash
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.simhash import near_duplicate_groups, near_links

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=3):
    """Smallest reachable id for every id, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if j > i and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_matches_all_pairs_on_odd_texts(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(1, base), (2, base.upper()), (3, base.replace("word7 ", "")), (4, base + " more"), (5, None), (6, ""),
            (7, "one"), (8, "ONE"), (9, "two\x0bwords"), (10, "two words"), (11, "ümläut stays one word"),
            (12, " \t\n"), (13, "a b c"), (14, "a b c" * 9000), (4, base + " more")]
    docs = spark.createDataFrame([(i, t, "x", 0, i) for i, t in rows], "doc_id long, text string, print string, "
                                                                         "component_id int, node long")
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints)


def test_grid_finds_every_near_pair(spark):
    import random

    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(60)]
    prints = {i: centres[i % 60] ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for i in range(500)}
    nodes = {p: i for i, p in reversed(prints.items())}
    frame = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for p, i in nodes.items()],
                                  "node long, print long")
    found = {r.node: r.component for r in connected_components(near_links(frame)).collect()}
    want = plain_groups({i: p for p, i in nodes.items()})
    assert {i: found.get(i, i) for i in want} == want


def test_crowded_cells_are_split_without_losing_links(spark, monkeypatch):
    from salescope.llm import simhash

    monkeypatch.setattr(simhash, "CELL_BLOCK", 8)
    prints = {i: i for i in range(200)}
    frame = spark.createDataFrame(list(prints.items()), "node long, print long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(frame)).collect()}
    assert found == {i: 0 for i in range(1, 200)}


@pytest.mark.parametrize("schema", ["doc_id long, text string"])
def test_empty_table(spark, schema):
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0


def test_chain_component(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected_components(chain).collect()} == {0}
