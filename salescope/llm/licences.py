"""Licence of every file, from notices in files and from licence files above them.

Files are compared with short notices and whole licence texts by the cosine of
their TF-IDF vectors.  A notice can stand anywhere, wrapped over comment lines or
inside a long one, so each template is compared with stretches of words of about
its own length.  Only files that hold enough of a template's terms to reach the
cosine at all are looked at closely.  A file without a notice takes the licence of
the nearest directory above it that holds a licence file.  One that reserves its
rights, or has or names terms that no template describes, takes nothing.  Texts
that differ in little but name and version are told apart by these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.sources.worktables import cut_lineage

# Usual short notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software under the terms of the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
PROPRIETARY, UNKNOWN = "proprietary", "unknown"
# Notices that count only in files without a known licence, many of which reserve rights too.
RESERVED = {
    PROPRIETARY: ["All rights reserved.", "Proprietary and confidential.",
                  "Unauthorized copying of this file, via any medium, is strictly prohibited."],
    UNKNOWN: ["Some rights reserved."],
}
# A grant under any licence, in words without punctuation.
GRANT = re.compile(r"\b(?:licen[cs]ed under|spdx license identifier|(?:available|covered|distributed|governed|published|released)"
                   r" (?:under|by) (?:\S+ ){0,8}licen[cs]e)\b")
# Name and version of a licence, which alone tell some texts apart.
TITLE = re.compile(r"\b(?:[^\W0-9]\S* ){1,4}licen[cs]e version [0-9]+(?:\.[0-9]+)*(?= |$)")
LEGAL = re.compile(r"licen[cs]|copyright|permission|warrant")
LEAST_COSINE = 0.8
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
TERM = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def licence_texts() -> dict[str, list[str]]:
    """Whole licence texts by SPDX identifier."""
    return {path.stem: [path.read_text("utf-8")] for path in (Path(__file__).parent / "licence_texts").glob("*.txt")}


class NoticeIndex:
    """TF-IDF vectors of short notices and whole licence texts."""

    def __init__(self, notices: dict[str, list[str]] = NOTICES, texts: dict[str, list[str]] | None = None,
                 least: float = LEAST_COSINE):
        # A whole text says more than a notice, which another licence's text may quote.
        ranked = [(2, licence_texts() if texts is None else texts), (1, notices), (0, RESERVED)]
        found = [(rank, name, TERM.findall(text.lower())) for rank, group in ranked for name, each in sorted(group.items())
                 for text in each]
        self.least = least
        self.names = [(rank, name) for rank, name, _ in found]
        self.titles = [self.title(" ".join(words)) for _, _, words in found]
        self.lengths = [len(words) for _, _, words in found]
        self.terms = {term: i for i, term in enumerate(sorted({term for _, _, words in found for term in words}))}
        counts = np.zeros((len(found), len(self.terms) + 1))  # the last column stands for all other terms
        for row, (_, _, words) in zip(counts, found):
            np.add.at(row, [self.terms[term] for term in words], 1)
        self.idf = 1 + np.log((1 + len(found)) / (1 + (counts > 0).sum(0)))
        raw = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * self.idf
        self.vectors = raw / np.maximum(np.sqrt((raw * raw).sum(1, keepdims=True)), 1e-9)
        self.squares = self.vectors ** 2

    @staticmethod
    def title(text: str) -> str | None:
        """The first licence that a text names with its version."""
        found = TITLE.search(text)
        return found and re.sub("^(.* )?the ", "", found[0])

    def cosine(self, template: int, words: np.ndarray) -> float:
        term, n = np.unique(words, return_counts=True)
        column = np.minimum(term, len(self.terms))
        own = (1 + np.log(n)) * self.idf[column]
        return round(float(own @ self.vectors[template, column] / np.sqrt(own @ own)), 6)

    def stretches(self, template: int, words: np.ndarray) -> Iterator[np.ndarray]:
        """Stretches that could come near the template, from its first term to its last."""
        square = self.squares[template, np.minimum(words, len(self.terms))]
        mass, inside = np.append(0, np.cumsum(square)), np.flatnonzero(square)
        spans = set()
        for size in (self.lengths[template], self.lengths[template] * 3 // 2):
            size = min(size, words.size)
            begin = np.append(np.arange(0, words.size - size, max(1, size // 16)), words.size - size)
            begin = begin[mass[begin + size] - mass[begin] >= self.least ** 2 - 1e-6]
            first, last = inside[np.searchsorted(inside, begin)], inside[np.searchsorted(inside, begin + size) - 1]
            spans.update(zip(first.tolist(), (last + 1).tolist()))
        return (words[a:b] for a, b in sorted(spans))

    def best(self, text: str) -> tuple[float | None, str] | None:
        """Highest cosine in a lower-case text and its licence; ties go to the
        first by name.  A grant that is near no template is unknown, without a cosine."""
        words = TERM.findall(text)
        known = [self.terms[term] for term in self.terms.keys() & set(words)]
        near = np.flatnonzero(self.squares[:, known].sum(1) >= self.least ** 2 - 1e-6)
        top = self._nearest(near.tolist(), words) if near.size else None
        if (top is None or top[0] == 0) and "licen" in text and GRANT.search(" ".join(words)):
            return None, UNKNOWN
        return top and top[1:]

    def _nearest(self, near: list[int], words: list[str]) -> tuple[int, float, str] | None:
        others: dict[str, int] = {}
        coded = np.array([self.terms[w] if w in self.terms else len(self.terms) + others.setdefault(w, len(others))
                          for w in words])
        top = (-1, 0.0, "")
        joined = " ".join(words)
        first = self.title(joined)
        for i in near:
            rank, name = self.names[i]
            # A whole text is headed by its title; a notice names it somewhere.
            if self.titles[i] and first and not (f" {first}".endswith(f" {self.titles[i]}") if rank == 2 else
                                                 f" {self.titles[i]} " in f" {joined} "):
                continue
            cosine = max((self.cosine(i, part) for part in self.stretches(i, coded)), default=0.0)
            if cosine >= self.least and (rank, cosine) > top[:2]:
                top = (rank, cosine, name)
        return top if top[2] else None

    def scan(self, text: str) -> tuple[float | None, str] | None:
        return self.best(text.lower())


def own_licences(files: DataFrame, index: NoticeIndex) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, text in zip(batch["path"].to_pylist(), batch["text"].to_pylist()):
                own = index.scan(text or "")
                if own is None and re.search(LICENCE_FILE, path or "") and LEGAL.search((text or "").lower()):
                    own = None, UNKNOWN  # terms that no template describes
                found.append(own or (None, None))
            yield pa.RecordBatch.from_arrays(
                [batch["file_id"], batch["path"], pa.array([x[1] for x in found], pa.string()),
                 pa.array([x[0] for x in found], pa.float64())], ["file_id", "path", "own", "cosine"])

    return files.select(F.col("file_id").cast("long"), F.col("path").cast("string"), F.col("text").cast("string")) \
        .mapInArrow(read, "file_id long, path string, own string, cosine double")


def _directory(path: Column) -> Column:
    """The path up to its last slash, without it; the root is empty."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``file_id``, ``path``, ``licence``, ``cosine`` (of its own notice) and
    ``from_directory`` (of the licence file it inherits from, else null).

    ``files`` has ``file_id``, ``path`` and ``text``; other columns are
    ignored.  One row per input row.  Null texts have no notice, and null paths
    inherit nothing.  If a directory has several licence files, a known licence
    counts before ``proprietary`` and ``unknown``, then the best match, then the
    first by name.
    """
    scanned = cut_lineage(own_licences(files, NoticeIndex(notices)).withColumn("directory", _directory(F.col("path"))))
    granted = (scanned.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy("directory")
               .agg(F.min(F.struct(F.col("own").isin(PROPRIETARY, UNKNOWN).alias("last"),
                                 (-F.coalesce("cosine", F.lit(0.0))).alias("order"), "own")).alias("grant"))
               .select(F.col("directory").alias("above"), F.col("grant.own").alias("inherited")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (scanned.select("directory").where("directory is not null").distinct()
               .select("directory", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above")
               .groupBy("directory").agg(F.max(F.struct(F.length("above"), "above", "inherited")).alias("nearest")))
    return scanned.join(nearest, "directory", "left").select(
        "file_id", "path", F.coalesce("own", "nearest.inherited").alias("licence"), "cosine",
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("from_directory"))
