"""Find benchmark items inside training documents.

An item is found in a document if the document holds at least 80% of the item's
five-word shingles, however long the document is.  Items are partitioned by
size, and each partition keeps a MinHash sketch of a fixed number of its items'
smallest shingle hashes: one more than an item of that size may lack.  A
document that contains an item therefore holds at least one hash of the sketch,
so the search misses nothing, and only hits are shuffled.  Candidates are then
verified by exact shingle containment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import documents
from salescope.operators.joins import broadcast_if_small
from salescope.sources.worktables import cut_lineage

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_SHINGLES = 1_000_000  # item shingles held against the documents at once (8 MB)


def split_words(text: Column) -> Column:
    """Words without case and punctuation; the first and last can be empty."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _run_hash(words: Column, start: Column) -> Column:
    return F.xxhash64(*[F.get(words, start + step) for step in range(SHINGLE_WORDS)])


def shingle_hashes(words: Column) -> Column:
    """Distinct hashes of all runs of five words; null for fewer words.
    ``words`` should be a plain column, since each run reads it."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS))
    return F.array_distinct(F.transform(starts, lambda i: _run_hash(words, i)))


def _sketch_size(shingles: Column) -> Column:
    """One more than the shingles that the largest item of this size class may
    lack; classes are powers of two."""
    largest = F.pow(F.lit(2), F.floor(F.log2(shingles)) + 1) - 1
    return (F.floor(largest * (1 - CONTAINMENT) + 1e-9) + 1).cast("int")


def find_contained(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with ``shared`` and ``item_shingles``
    (numbers of distinct shingles) and their ratio ``containment``.

    Items of fewer than five words, null or empty ones among them, cannot be
    told from ordinary prose and are never found.  Repeated rows give one pair.
    Other columns are ignored.  Items are taken in blocks of bounded size, each
    held against all documents.
    """
    sized = cut_lineage(
        items.select("item_id", F.filter(split_words(F.col("text").cast("string")), lambda w: w != "").alias("words"))
        .select("item_id", shingle_hashes(F.col("words")).alias("item")).where("item is not null"))
    total = sized.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_SHINGLES))
    last = F.size("words") - SHINGLE_WORDS
    # Exploding the starts and not the shingles keeps hashing and look-up in generated code.
    runs = (docs.select("doc_id", split_words(F.col("text").cast("string")).alias("words"))
            .select("doc_id", "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("start"))
            .select("doc_id", "words", _run_hash(F.col("words"), F.col("start")).alias("hash")))
    hits = []
    for block in range(blocks):
        part = sized.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block)
        sketch = part.select("item_id", F.explode(F.slice(
            F.array_sort("item"), 1, _sketch_size(F.size("item")))).alias("hash"))
        hits.append(runs.join(F.broadcast(sketch), "hash").select("doc_id", "item_id"))
    candidates = cut_lineage(reduce(DataFrame.unionByName, hits).distinct())
    # Only the texts of candidates are read again.
    return (docs.select("doc_id", split_words(F.col("text").cast("string")).alias("words"))
            .join(broadcast_if_small(candidates, candidates.count()), "doc_id")
            .select("doc_id", "item_id", shingle_hashes(F.col("words")).alias("held"))
            .join(sized, "item_id")
            .select("doc_id", "item_id", F.size(F.array_intersect("held", "item")).alias("shared"),
                    F.size("item").alias("item_shingles"))
            .where(F.col("shared") >= CONTAINMENT * F.col("item_shingles") - 1e-9).distinct()
            .withColumn("containment", F.col("shared") / F.col("item_shingles")))


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_contained(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
