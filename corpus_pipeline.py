"""From raw documents to a training mix.

Texts in no language go, one document of each group of near-duplicates stays,
documents that hold benchmark items go, personal data is masked, and sources are
mixed to their target weights.  Each stage takes all documents that the stage
before it kept.  Stages return the columns of ``documents``; the last one adds
``copy``, as it repeats documents.

Every row is judged for itself, with or without a doc_id of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.decontamination import find_contained
from salescope.llm.language import fit_outside_held_out, keep_identified
from salescope.llm.mixing import mix
from salescope.llm.personal_data import find_personal_data, redacted
from salescope.llm.simhash import near_duplicate_groups
from salescope.llm.texts import documents
from salescope.operators.joins import broadcast_if_small
from salescope.sources.worktables import cut_lineage, shared_folder


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in some language."""
    return keep_identified(docs, fit_outside_held_out(docs))


ROW = "_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a row number, which tells rows apart that have no
    id or the same one."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _by_row(numbered: DataFrame) -> DataFrame:
    """The rows with their number in place of the id."""
    return numbered.withColumn("doc_id", F.col(ROW))


def one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, repeated rows among them, the first row."""
    numbered = _numbered(docs)
    copies = cut_lineage(near_duplicate_groups(_by_row(numbered)).where("doc_id <> component_id")
                         .select(F.col("doc_id").alias(ROW)))
    return numbered.join(broadcast_if_small(copies, copies.count()), ROW, "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    numbered = _numbered(docs)
    found = cut_lineage(find_contained(_by_row(numbered), items).select(F.col("doc_id").alias(ROW)).distinct())
    return numbered.join(broadcast_if_small(found, found.count()), ROW, "left_anti").select(*docs.columns)


def masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    numbered = _numbered(docs)
    found = cut_lineage(find_personal_data(_by_row(numbered)).where("spans <> ''")
                        .select(F.col("doc_id").alias(ROW), "span_list"))
    joined = numbered.join(broadcast_if_small(found, found.count()), ROW, "left")
    text = F.when(found["span_list"].isNull(), docs["text"]).otherwise(redacted(docs["text"], found["span_list"]))
    changed = {"text": text, "n_chars": F.coalesce(F.length(text).cast("long"), docs["n_chars"])}
    return joined.select(*[changed.get(name, docs[name]).alias(name) for name in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, numbered by ``copy``."""
    numbered = _numbered(docs)
    taken = cut_lineage(mix(_by_row(numbered)).where("copies > 0").select(F.col("doc_id").alias(ROW), "copies"))
    joined = numbered.join(broadcast_if_small(taken, taken.count()), ROW)
    return joined.select(*[docs[name] for name in docs.columns if name != "copy"],
                         F.explode(F.sequence(F.lit(1), taken["copies"].cast("int"))).alias("copy"))


STAGES = [
    ("language", identified),
    ("near_duplicates", one_per_group),
    ("decontamination", without_benchmarks),
    ("personal_data", masked),
    ("mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages; each writes its result for the next to read."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
