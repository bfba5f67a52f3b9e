"""Mix sources to target weights by copying and leaving out whole documents.

Each source's target, divided by its size, gives the number of copies that each
of its documents should have on average.  The whole part is certain.  The
fraction is settled by pivotal dependent rounding: two documents with undecided
fractions trade words, in a random direction that keeps both expectations,
until one of them is fully in or out.  Their joint number of words never
changes, so a source meets its target to within one document.

Blocks of documents are rounded in parallel; each leaves at most one undecided
document, and these meet in the next level of a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.texts import documents
from salescope.sources.worktables import cut_lineage

WEIGHTS = (5, 2, 1)     # of the sources in order, repeating
MOST_COPIES = 3
BLOCK_DOCUMENTS = 4000  # documents rounded in one group
FAN_IN = 64             # blocks whose undecided documents meet in one group
SEED = 20
NEARLY = 1e-9
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words of all sources
    shared out by weight, with no target above ``most`` times its source.

    ``sizes`` has one row per source, which is what the two windows order.
    Sources are taken by code point, null last.  Sorted by size per weight,
    the capped sources come first, so one running total finds the level at
    which the rest share what is left.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(upto), F.lit(0)))
             / F.sum("weight").over(after))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return (weighed.withColumn("level", level).withColumn("level", open_level)
            .select("source", "source_size",
                    F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("most")), "most").cast("double").alias("target")))


def round_pairs(size: np.ndarray, share: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Shares of which all but at most one are 0 or 1, with the same total of
    ``size * share`` and the same expectations."""
    share, luck, last = share.copy(), draw.random(share.size), -1
    for i in np.flatnonzero((share > NEARLY) & (share < 1 - NEARLY)).tolist():
        if last >= 0:
            a, b, p, q = size[last], size[i], share[last], share[i]
            gain, loss = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
            moved = gain if luck[i] * (gain + loss) < loss else -loss
            share[last], share[i] = p + moved / a, q - moved / b
            if not NEARLY < share[i] < 1 - NEARLY:
                continue
        last = i
    whole = np.rint(share)
    return np.where(np.abs(share - whole) <= NEARLY, whole, share)


def _round_group(seed: int):
    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("size", "ascending")])
        size, share = table["size"].to_numpy(), table["share"].to_numpy()
        draws = np.random.default_rng([seed, size.size, *table["draw"].to_numpy()[:1].view(np.uint64)])
        return table.set_column(table.column_names.index("share"), "share", pa.array(round_pairs(size, share, draws)))

    return settle


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    and ``copies`` of every document.

    The same documents get the same copies in every run.  Documents without
    words (null texts among them) add nothing to any target and get no copy.
    Null is a source like any other.  Repeated rows are mixed row by row.
    """
    sized = cut_lineage(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    per_source = cut_lineage(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    blocks = max(1, -(-(per_source.agg(F.sum("n")).first()[0] or 0) // BLOCK_DOCUMENTS))
    targets = source_targets(per_source.drop("n"))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = targets.withColumnRenamed("source", "of")
    open_rows = (sized.join(known, sized["source"].eqNullSafe(known["of"])).drop("of")
                 .withColumn("whole", F.floor(rate + NEARLY))
                 .withColumn("share", F.greatest(rate - F.col("whole"), F.lit(0.0)))
                 .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
                 .withColumn("block", F.pmod("draw", F.lit(blocks))))
    fraction = f"share > {NEARLY} and share < {1 - NEARLY}"
    settled = open_rows.where(f"not ({fraction})")
    open_rows = open_rows.where(fraction)
    while True:
        rounded = cut_lineage(open_rows.groupBy("source", "block").applyInArrow(_round_group(seed), open_rows.schema))
        if blocks == 1:
            # One document per source is left: in or out at its odds.
            luck = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text_hash"), F.lit(1 << 30)) / (1 << 30)
            settled = settled.unionByName(rounded.withColumn("share", F.when(
                F.expr(fraction), (luck < F.col("share")).cast("double")).otherwise(F.col("share"))))
            break
        settled = settled.unionByName(rounded.where(f"not ({fraction})"))
        open_rows = rounded.where(fraction).withColumn("block", F.floor(F.col("block") / FAN_IN))
        blocks = -(-blocks // FAN_IN)
    return settled.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("whole") + F.rint("share")).cast("long").alias("copies"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
