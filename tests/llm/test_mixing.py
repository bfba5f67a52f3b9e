import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import mixing


def plain_targets(sizes):
    """Share out by weight, cut what is too much and share that out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, rest, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while rest > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = 0.0
        for s in list(free):
            if target[s] >= 3 * sizes[s]:
                rest += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                free.remove(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 5000, "c": 900, None: 40, "é": 7, "d": 0}, {"a": 1}, {None: 0, "": 3}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_rounding_keeps_the_total_and_the_odds():
    size, share = np.array([3.0, 10, 1, 7, 40, 2]), np.full(6, 0.3)
    runs = np.array([mixing.round_pairs(size, share, np.random.default_rng(i)) for i in range(20_000)])
    assert np.allclose(runs @ size, size @ share)
    assert ((runs > 0) & (runs < 1)).sum(1).max() <= 1
    assert np.allclose(runs.mean(0), share, atol=0.015)


def test_mix_meets_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 10)
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 37).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 2 == 0, F.concat(F.lit("s"), F.col("id") % 5))
        .alias("source"), F.lit(1).alias("size"), F.lit(2).alias("block"))
    docs = docs.unionByName(spark.createDataFrame([(9000, None, None, 1, 2)], docs.schema))
    first = mixing.mix(docs)
    rows = first.collect()
    assert len(rows) == 3001 and all(r["size"] == r.doc_id % 37 for r in rows if r.doc_id < 9000)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 37
        assert own[0].source_size == sum(r["size"] for r in own)
    assert max(r.copies for r in rows) <= 3
    assert sorted(rows, key=str) == sorted(mixing.mix(docs.repartition(7)).collect(), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0
