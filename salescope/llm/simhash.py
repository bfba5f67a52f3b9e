"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are 64-bit majority votes over hashed word shingles.  To find
fingerprints at a small Hamming distance without comparing all of them, each
one is embedded as the vector of bit counts of its 32 two-bit segments.  The
Manhattan distance of two such vectors never exceeds the Hamming distance of
the fingerprints.  The vector's axes are dealt into ``max_bits + 3`` groups:
within ``max_bits``, at least three groups must agree in every count, so two
near fingerprints meet in the grid cell of some three groups.  Cells are then
compared exactly, bit by bit.

Equal fingerprints are merged before the search.  Crowded cells are split into
pairs of blocks, and a cell returns a spanning forest of its links instead of
every pair, so that work per task and rows stay bounded however many near
copies share a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.texts import LOWER, SEPARATOR, documents, flat, slices, words
from salescope.sources.worktables import cut_lineage

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
AGREEING_GROUPS = 3
CELL_BLOCK = 4096  # distinct fingerprints of a cell compared with each other in one go
LOW_BITS = 0x5555_5555_5555_5555


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle and the index of its text, in order."""
    found = words(data, offsets)
    if not found.start.size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # The texts again with A-Z lower-cased and one space after each word.
    joined = LOWER[data]
    kept = np.append(~SEPARATOR[data], False)
    gaps = found.end[:-1][found.end[:-1] < found.start[1:]]
    joined[gaps] = 32
    kept[gaps] = True
    place = np.cumsum(kept) - kept
    raw = joined[kept[:-1]].tobytes()
    per_doc = np.bincount(found.doc, minlength=offsets.size - 1)
    begins = np.cumsum(per_doc) - per_doc
    count = np.where(per_doc >= width, per_doc - width + 1, np.minimum(per_doc, 1))
    doc = np.repeat(np.arange(per_doc.size), count)
    first = begins[doc] + np.arange(doc.size) - (np.cumsum(count) - count)[doc]
    last = first + np.minimum(width, per_doc[doc]) - 1
    start, end = place[found.start[first]], place[found.end[last] - 1] + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[s:e], HASH_SEED) for s, e in zip(start.tolist(), end.tolist())),
                         np.uint64, start.size)
    return hashes, doc


def simhash(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit fingerprint per text: a bit is 1 if set in over half the
    shingle hashes.  A text without words has fingerprint 0."""
    hashes, doc = _shingle_hashes(data, offsets, width)
    prints = np.zeros(offsets.size - 1, np.uint64)
    if hashes.size:
        present, begins, count = np.unique(doc, return_index=True, return_counts=True)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        prints[present] = np.packbits(2 * votes > count[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return prints


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its ``print`` (the fingerprint as a signed long)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = simhash(*flat(batch["text"]), width).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(read, "doc_id long, print long")


def _grid_cells(fingerprint: Column, max_bits: int) -> Column:
    """The cells in which a fingerprint meets every other within ``max_bits``."""
    # Each two-bit segment becomes its own bit count: 10 turns into 01, and 11 into 10.
    high, low = F.shiftrightunsigned(fingerprint, 1), F.lit(LOW_BITS)
    counts = fingerprint.bitwiseXOR(high).bitwiseAND(low).bitwiseOR(
        F.shiftleft(fingerprint.bitwiseAND(high).bitwiseAND(low), 1))
    groups = max_bits + AGREEING_GROUPS
    cells = []
    for number, chosen in enumerate(combinations(range(groups), AGREEING_GROUPS)):
        mask = sum(3 << 2 * axis for axis in range(32) if axis % groups in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        cells.append(F.xxhash64(F.lit(number), counts.bitwiseAND(F.lit(signed))))
    return F.array(*cells)


def spanning_links(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions linked within their cell, without links between positions
    that earlier ones already connect.  ``cell`` is sorted."""
    root = np.arange(cell.size)
    cell_end = np.searchsorted(cell, cell, "right")
    links: list[tuple[int, int]] = []
    step, left = 1, np.flatnonzero(cell_end - root > 1)
    while left.size:
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        for a in near.tolist():
            x, y = a, a + step
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((a, a + step))
        while near.size and not np.array_equal(root, shorter := root[root]):
            root = shorter
        step += 1
        left = left[cell_end[left] - left > step]
    return links


def _link_cells(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None  # a cell may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            cell = table["cell"].to_numpy()
            if not cell.size:
                continue
            whole = int(np.searchsorted(cell, cell[-1], "left"))
            rest = table.slice(whole)
            yield from linked(table.slice(0, whole))
        if rest is not None:
            yield from linked(rest)

    def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table["node"].to_numpy()
        pairs = spanning_links(table["cell"].to_numpy(), table["print"].to_numpy().view(np.uint64), max_bits)
        if pairs:
            a, b = np.array(pairs).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return link


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``nodes`` (``node``, distinct
    ``print``) whose fingerprints differ in at most ``max_bits`` bits."""
    cells = nodes.select("node", "print", F.explode(_grid_cells(F.col("print"), max_bits)).alias("cell"))
    crowded = (cells.groupBy("cell").agg(F.ceil(F.count("*") / CELL_BLOCK).alias("blocks")).where("blocks > 1"))
    # A member of a crowded cell goes to every pair of blocks that holds its own.
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        F.col("cell"), F.least(own, other), F.greatest(own, other)))
    spread = (cells.join(crowded, "cell", "left")
              .select("node", "print", F.explode(F.when(F.col("blocks").isNull(), F.array("cell"))
                                                 .otherwise(pairs)).alias("cell")))
    return (spread.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_link_cells(max_bits), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest doc_id reachable over links of at most ``max_bits`` bits.

    One row per input row, repeated rows included; other columns are ignored.
    Null and empty texts have fingerprint zero and are linked like any other.
    A row without a doc_id gets a fingerprint but takes no part in linking and
    is reported with the component of its equals, if there are any.
    """
    prints = cut_lineage(fingerprints(docs, width))
    nodes = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("node")).where("node is not null"))
    groups = connected_components(near_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(named, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, tables_dir))
