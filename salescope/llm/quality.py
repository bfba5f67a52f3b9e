"""Quality filter: word statistics, then likeness to a trusted corpus.

A multinomial over hashed byte n-grams is counted for the whole corpus and for
trusted documents.  A text's score is the mean log-likelihood ratio of its
n-grams, so length does not matter.  Ordinary prose scores a little above zero;
shouting, symbol noise and lists of fragments consist of n-grams that trusted
documents lack, and score far below.  Every document is held against the same
fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import documents, flat, slices

BUCKETS = 1 << 16
GRAM_BYTES = 4
TRUSTED_DOCUMENTS = 20_000  # most labelled documents that the trusted counts are learned from
LEAST_SCORE = -1.2          # mean log-likelihood ratio per n-gram; prose stays above -0.9, noise below -1.6
LEAST_WORDS = 50
MOST_REPEATED = 50          # percent of words in repeated windows
WINDOW = 3
SEPARATORS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram that lies within one text, and the text's index."""
    n = max(0, data.size - GRAM_BYTES + 1)
    packed = np.zeros(n, np.uint32)
    for i in range(GRAM_BYTES):
        packed |= data[i:i + n].astype(np.uint32) << np.uint32(8 * i)
    per_doc = np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)
    doc = np.repeat(np.arange(per_doc.size), per_doc)
    at = offsets[doc] + np.arange(doc.size) - (np.cumsum(per_doc) - per_doc)[doc]
    return (packed[at] * np.uint32(0x9E3779B1)) >> np.uint32(16), doc


def gram_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of trusted over corpus probability for every bucket.

    All documents count towards the corpus; ``trusted`` names the trusted ones
    by ``doc_id``, of which at most ``TRUSTED_DOCUMENTS`` are used, chosen by
    hash.  Without any, all ratios are zero.
    """
    chosen = (trusted.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches, "text"):
            gram, doc = _grams(*flat(batch["text"]))
            total[0] += np.bincount(gram, minlength=BUCKETS)
            marked = batch["trusted"].fill_null(False).to_numpy(zero_copy_only=False)
            total[1] += np.bincount(gram[marked[doc]], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])],
                                         ["bucket", "corpus", "trusted"])

    counted = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .join(F.broadcast(chosen), "doc_id", "left").select("text", "trusted")
               .mapInArrow(count, "bucket long, corpus long, trusted long")
               .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    totals = np.zeros((2, BUCKETS))
    totals[:, counted.bucket] = counted.corpus, counted.trusted
    if not totals[1].any():
        return np.zeros(BUCKETS, np.float32)
    # One shared pseudo-count per bucket, spread as in the corpus.
    corpus = (totals[0] + 1) / (totals[0] + 1).sum()
    aside = (totals[1] + BUCKETS * corpus * 0.01) / (totals[1].sum() + BUCKETS * 0.01)
    return np.log(aside / corpus).astype(np.float32)


def word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in
    repeated windows of one UTF-8 text."""
    found = text.split()
    solid = text.translate(None, SEPARATORS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(*(found[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, upto = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + WINDOW - max(i, upto)
                upto = i + WINDOW
    return (len(found), len(solid.decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def judge(docs: DataFrame, ratios: np.ndarray, least_score: float = LEAST_SCORE) -> DataFrame:
    """One row per document with its word statistics, ``likeness`` (the mean
    log-likelihood ratio), ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail.  Texts shorter than an n-gram
    have likeness 0.  Repeated rows are judged alike; other columns are ignored.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "likeness"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = flat(batch["text"])
            raw = data.tobytes()
            stats = np.array([word_statistics(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
            gram, doc = _grams(data, offsets)
            n = np.bincount(doc, minlength=len(stats))
            likeness = np.bincount(doc, ratios[gram], minlength=len(stats)) / np.maximum(n, 1)
            failed = (stats[:, 0] < LEAST_WORDS) | (100 * stats[:, 4] > MOST_REPEATED * stats[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, stats.T.copy()), pa.array(failed),
                 pa.array(~failed & (likeness >= least_score)), pa.array(likeness)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, likeness double")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and verdict for every document; the documents labelled
    good and not toxic are the trusted ones."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return judge(docs, gram_ratios(docs, labels.where("quality = 1 and toxic = 0")))
