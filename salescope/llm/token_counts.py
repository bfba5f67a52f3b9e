"""Token counts of whole texts, without keeping any tokens.

Texts are encoded inside Arrow functions in batches of equal bytes, and only
lengths come back.  A tokenizer that drops white space never joins what white
space parts, so there a text, however long, is split before encoding; words that
come again in a batch are encoded once and their lengths added up.  For other
tokenizers no such boundary is known, and texts are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import documents, flat, slices, words

WORD_TOKENIZER = "word_bpe_49k.json"
MOST_TOKENS = 2048
SLICE_BYTES = 16 << 20   # text whose repeated words are found together
ENCODE_BYTES = 1 << 20   # text handed to the tokenizer at once


class Counter(NamedTuple):
    tokenizer: object
    splits: bool  # white space has no tokens, so texts can be split there


def load(definition: str) -> Counter:
    """The tokenizer of a JSON definition."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Counter(tokenizer, not len(tokenizer.encode(" \t\n\x0b\x0c\r", add_special_tokens=False)))


def _lengths(tokenizer, texts: pa.Array) -> np.ndarray:
    """Tokens of every text, encoded in batches of about ``ENCODE_BYTES``."""
    counts = [np.zeros(0, np.int64)]
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", ENCODE_BYTES):
        plain = [text.decode("utf-8", "replace") for text in part["text"].to_pylist()]
        encoded = tokenizer.encode_batch_fast(plain, add_special_tokens=False)
        counts.append(np.fromiter(map(len, encoded), np.int64, len(plain)))
    return np.concatenate(counts)


def token_counts(data: np.ndarray, offsets: np.ndarray, counter: Counter) -> np.ndarray:
    """Tokens of each of the texts that lie one after the other in ``data``."""
    if not counter.splits:
        return _lengths(counter.tokenizer, pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), offsets.size - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]))
    found = words(data, offsets)
    # A word goes on to the next one's start; the white space between has no tokens.
    edges = np.append(found.start, data.size).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), found.start.size, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
    counts = _lengths(counter.tokenizer, pieces.dictionary)[pieces.indices.to_numpy()]
    return np.bincount(found.doc, counts, offsets.size - 1).astype(np.int64)


def count_tokens(docs: DataFrame, tokenizer_file: str, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``most_tokens``) of every row.

    ``tokenizer_file`` is a tokenizer's JSON definition, read here and sent to
    the tasks.  No begin, end or other special tokens are added; their strings
    inside a text count as the tokenizer treats them by default.  Null and
    empty texts have no tokens, repeated rows are counted alike, and other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(definition)
        for batch in slices(batches, "text", SLICE_BYTES):
            data, offsets = flat(batch["text"])
            counts = token_counts(data, offsets, counter)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(counts), pa.array(counts > most_tokens)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document under the word tokenizer in ``TOKENIZER_DIR``."""
    return count_tokens(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
