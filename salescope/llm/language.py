"""Language of whole texts, span by span.

Each word is scored under every learned language by its letter trigrams.  The
word's script first narrows the languages that come into question.  A Viterbi
pass with a penalty for switching then labels the words, so that a text in two
languages falls into few spans instead of flickering from word to word.  The
text's own language is the one that holds most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import SLICE_BYTES, documents, slices

NO_LANGUAGE = "und"
TRAINING_TEXTS = 500    # labelled texts per language that the trigram counts are learned from, on average
SWITCH_PENALTY = 12.0   # log-likelihood that a change of language between two words must gain
BUCKETS = 1 << 15       # hashed trigrams
SCRIPT_SHARE = 0.01     # a language uses a script that holds this share of its letters

# First code point of each script's range; letters of other ranges count as Latin.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B80: "Tamil",
    0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0E00: "Thai", 0x10A0: "Georgian", 0x1100: "Hangul",
    0x1200: "Ethiopic", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "Latin", 0x3040: "Kana", 0x3100: "Han",
    0xAC00: "Hangul", 0xD7B0: "Latin", 0xF900: "Han", 0xFB00: "Latin", 0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray   # trigram bucket x language: log-probability
    allowed: np.ndarray  # script x language: 0, or a prohibitive score


class Letters(NamedTuple):
    trigram: np.ndarray  # bucket of each letter with its neighbours in the word
    script: np.ndarray
    at: np.ndarray       # code point position in the slice
    word: np.ndarray     # index of the first letter of each word
    doc: np.ndarray      # text of each word
    begins: np.ndarray   # position of each text in the slice


_letter_tables: list[tuple[np.ndarray, np.ndarray]] = []  # made once per task, when first needed


def _letter_table() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its lower-case letter (0 if it is none) and script."""
    if not _letter_tables:
        lower = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            letter = chr(code)
            if letter.isalpha():
                small = letter.lower()
                lower[code] = ord(small) if len(small) == 1 else code
        starts = sorted(SCRIPT_STARTS)
        names = np.array([SCRIPTS.index(SCRIPT_STARTS[s]) for s in starts], np.uint8)
        _letter_tables.append((lower, names[np.searchsorted(starts, np.arange(0x110000), "right") - 1]))
    return _letter_tables[0]


def letters_of(texts: pa.Array) -> Letters:
    """Letters of all texts, grouped into words (runs of letters)."""
    lower, script = _letter_table()
    texts = pc.fill_null(texts, "")
    codes = np.frombuffer("\n".join(texts.to_pylist() + [""]).encode("utf-32-le", "replace"), np.uint32)
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    begins = np.cumsum(lengths) - lengths
    letter = np.zeros(codes.size + 2, np.uint64)
    letter[1:-1] = lower[codes]
    at = np.flatnonzero(letter[1:-1])
    mixed = (letter[at] * np.uint64(0x9E3779B1) + letter[at + 1] * np.uint64(0x85EBCA77)
             + letter[at + 2] * np.uint64(0xC2B2AE3D)) * np.uint64(0x9E3779B97F4A7C15)
    word = np.flatnonzero(letter[at] == 0)
    doc = np.searchsorted(begins, at[word], "right") - 1
    return Letters((mixed >> np.uint64(49)).astype(np.int32), script[codes[at]], at, word, doc, begins)


def fit(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Learn from ``text`` and non-null ``lang``; ``None`` without labelled rows.

    About ``training_texts`` different whole texts per language are used, chosen
    by a hash of the text, so that the fit costs the same for any corpus size.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, training_texts / n))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = letters_of(batch["text"])
            lang = pc.dictionary_encode(batch["lang"])
            per_word = np.diff(np.append(found.word, found.at.size))
            owner = np.repeat(lang.indices.to_numpy()[found.doc], per_word).astype(np.int64)
            for kind, feature, width in (("trigram", found.trigram, BUCKETS), ("script", found.script, len(SCRIPTS))):
                key, n = np.unique(owner * width + feature, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind] * key.size), lang.dictionary.take(pa.array(key // width)), pa.array(key % width),
                     pa.array(n)], ["kind", "lang", "feature", "n"])

    counted = (sample.mapInArrow(count, "kind string, lang string, feature long, n long")
               .groupBy("kind", "lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted.lang.unique())
    if not languages:
        return None
    tables = {}
    for kind, width in (("trigram", BUCKETS), ("script", len(SCRIPTS))):
        part = counted[counted.kind == kind]
        table = np.zeros((width, len(languages)))
        table[part.feature, [languages.index(x) for x in part.lang]] = part.n
        tables[kind] = table
    smooth = tables["trigram"] + 0.5
    used = tables["script"] >= SCRIPT_SHARE * tables["script"].sum(0)
    used |= ~used.any(1, keepdims=True)  # a script that nobody uses rules out nobody
    return LanguageModel(languages, np.log(smooth / smooth.sum(0)).astype(np.float32),
                         np.where(used, 0, -1e4).astype(np.float32))


def viterbi(scores: np.ndarray, doc: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word; all texts advance together, word by word."""
    docs, first, length = np.unique(doc, return_index=True, return_counts=True)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if docs.size else 0), "left")
    came_from = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((docs.size, scores.shape[1]), np.float32)
    for step, k in enumerate(active.tolist()):
        here, at = total[:k], first[:k] + step
        best = here.argmax(1)
        switched = here[np.arange(k), best][:, None] - penalty
        stay = here >= switched
        came_from[at] = np.where(stay, own, best[:, None])
        total[:k] = np.where(stay, here, switched) + scores[at]
    label = np.empty(doc.size, np.int16)
    current = total.argmax(1)
    for step in range(active.size - 1, -1, -1):
        k = active[step]
        at = first[:k] + step
        label[at] = current[:k]
        current[:k] = came_from[at, current[:k]]
    return label


def _labeller(model: LanguageModel | None, penalty: float, with_spans: bool):
    """A function from a slice of texts to their language, score and spans."""
    names = np.array((model.languages if model else []) + [NO_LANGUAGE], object)

    def label(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
        n, width = len(texts), names.size - 1
        weight = np.zeros((n, names.size), np.int64)
        spans: list[list[dict]] = [[] for _ in range(n)]
        found = letters_of(texts) if width else None
        if found and found.word.size:
            scores = np.add.reduceat(model.scores[found.trigram], found.word, axis=0)
            scores += model.allowed[found.script[found.word]]
            lang = viterbi(scores, found.doc, penalty)
            np.add.at(weight, (found.doc, lang), np.diff(np.append(found.word, found.at.size)))
            if with_spans:
                new = np.flatnonzero((np.diff(found.doc, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0))
                ends = found.at[np.append(found.word, found.at.size)[np.append(new[1:], lang.size)] - 1] + 1
                for w, end in zip(new.tolist(), ends.tolist()):
                    begin = found.begins[found.doc[w]]
                    spans[found.doc[w]].append({"lang": names[lang[w]], "start": int(found.at[found.word[w]] - begin),
                                                "end": int(end - begin)})
        letters = weight.sum(1)
        best = np.where(letters > 0, weight.argmax(1), width)
        return names[best], np.where(letters > 0, weight.max(1) / np.maximum(letters, 1), 0.0), spans

    return label, max(1 << 16, SLICE_BYTES * 4 // max(4, names.size))


def label_languages(docs: DataFrame, model: LanguageModel | None, penalty: float = SWITCH_PENALTY,
                    with_spans: bool = True) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the language's share of the
    letters) and, if asked for, ``spans``: language, start and end (code
    points, end exclusive) of each run of words in one language.

    One row per input row.  A text that is null or has no letter is ``und``
    with score 0, and so is every text when there is no model.  Ties go to the
    alphabetically first language.  Other columns are never read.
    """
    label, size = _labeller(model, penalty, with_spans)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", size):
            names, score, spans = label(batch["text"])
            out = [batch["doc_id"], pa.array(names, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(out + [pa.array(spans, SPAN_TYPE)] * with_spans,
                                             ["doc_id", "lang_pred", "score", "spans"][:3 + with_spans])

    schema = "doc_id long, lang_pred string, score double" + ", spans array<struct<lang:string,start:long,end:long>>" * with_spans
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, schema)


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is in some
    language.  Without a model nothing can be told, and all rows stay."""
    if model is None:
        return docs
    label, size = _labeller(model, SWITCH_PENALTY, False)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", size):
            yield batch.filter(pa.array(label(batch["text"])[0] != NO_LANGUAGE))

    return docs.mapInArrow(read, docs.schema)


SPAN_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def held_out() -> Column:
    """A quarter of the documents, by the checksum of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_outside_held_out(docs: DataFrame) -> LanguageModel | None:
    return fit(docs.where(~F.coalesce(held_out(), F.lit(False))))


def identify_languages(docs: DataFrame, with_spans: bool = False) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter, then
    label every document."""
    return label_languages(docs, fit_outside_held_out(docs), with_spans=with_spans)


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and confidence of every document."""
    return identify_languages(documents(spark, tables_dir)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
