"""Remove every passage of a given length that occurs more than once.

A passage is any string of ``LENGTH`` bytes; it is removed wherever it starts,
first occurrence included.  Sorting all suffixes of a corpus would show them,
but most text repeats nowhere.  So the work is narrowed down first:

1. Each passage is assigned its smallest 32-byte gram, by hash.  Neighbouring
   passages mostly share it and form a stretch; equal passages have equal grams.
   Stretches whose gram occurs once in the corpus hold no repeats.
2. Where all stretches of a gram are equal, every passage in them repeats.
3. The rest, mostly edges of copied text, is decided by sorting.  One copy of
   each different stretch is fetched and the suffixes in it are ordered by
   deep-shallow sorting: multikey quicksort on the first ten bytes, then blind
   tries for groups that still have a common prefix.  Suffixes that share
   ``LENGTH`` bytes are repeats.

A gram at the edge of a passage that very many documents share has as many
different stretches.  Too many to sort in one task, their passages are counted
by hash instead, which combines them before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import documents, flat, slices
from salescope.sources.worktables import cut_lineage

LENGTH = 200
GRAM = 32
BLOCK = 256                        # a stretch is told by the hashes of its first and last block
MOST_STARTS = 2 * BLOCK - LENGTH + 1  # so it is cut where the two would leave a gap
SCAN_BYTES = 1 << 19               # text searched at once, so that its arrays stay in the processor's cache
WORD = 8                           # bytes compared at once
CHARACTER = 5                      # bytes that multikey quicksort takes at once
SHALLOW = 10                       # depth to which it goes
SORT_STRETCHES = 8_000             # stretches sorted together, rounded up to whole grams
CROWDED = 20_000                   # a gram with more different stretches is counted, not sorted
ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * ODD + right
    out ^= out >> np.uint64(29)
    return out * MIX


def _block_hashes(data: np.ndarray, most: int) -> dict[int, np.ndarray]:
    """Hashes of all blocks whose width is a power of two up to ``most``."""
    level, width, hashes = data.astype(np.uint64) + np.uint64(1), 1, {}
    while width < most and level.size > width:
        level = _joined(level[:-width], level[width:])
        width *= 2
        hashes[width] = level
    return hashes


def stretches(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Stretches of passage starts in all texts: ``gram`` and ``region``
    hashes, text index ``doc``, first start ``at``, number of starts ``n`` and
    ``inner``, which is set if passages within the stretch can be equal."""
    none = {name: np.zeros(0, np.int64) for name in ("gram", "region", "doc", "at", "n", "inner")}
    if data.size < LENGTH:
        return none
    hashes = _block_hashes(data, BLOCK)
    grams, span = hashes[GRAM], LENGTH - GRAM + 1
    least, covered = grams, 1
    while 2 * covered <= span:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    starts = data.size - LENGTH + 1
    least = np.minimum(least[:starts], least[span - covered:span - covered + starts])

    texts = np.flatnonzero(np.diff(offsets) >= LENGTH)
    begin, end = offsets[texts], offsets[texts + 1] - LENGTH + 1
    edge = np.zeros(starts + 1, np.int8)
    edge[begin] += 1
    np.subtract.at(edge, end, 1)
    valid = np.cumsum(edge[:-1], dtype=np.int8) > 0
    first = valid.copy()
    first[1:] &= least[1:] != least[:-1]
    first[begin] = True
    at = np.flatnonzero(first)
    if not at.size:
        return none
    owner = np.searchsorted(begin, at, "right") - 1
    n = np.minimum(np.append(at[1:], starts), end[owner]) - at

    # Equal passages in one stretch need two places with the least gram.
    opens, closes = grams[:starts] == least, grams[span - 1:span - 1 + starts] == least
    both = np.zeros(starts, bool)
    both[span - 1:] = opens[span - 1:] & (np.maximum.accumulate(np.where(first, np.arange(starts), 0))[span - 1:]
                                          <= np.arange(starts - span + 1))
    places = np.append(0, np.cumsum((opens & valid).astype(np.int64) + (closes & valid) - (both & valid)))
    inner = places[at + n] - places[at] > 1

    pieces = -(-n // MOST_STARTS)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at, n = np.repeat(at, pieces) + piece * MOST_STARTS, np.minimum(np.repeat(n, pieces) - piece * MOST_STARTS, MOST_STARTS)
    owner, inner = np.repeat(owner, pieces), np.repeat(inner, pieces)
    size = n + LENGTH - 1
    region = np.empty(at.size, np.uint64)
    for block, chosen in ((BLOCK, size >= BLOCK), (BLOCK // 2, size < BLOCK)):
        if chosen.any():
            region[chosen] = _joined(hashes[block][at[chosen]], hashes[block][(at + size)[chosen] - block])
    region = _joined(region, size.astype(np.uint64))
    return {"gram": least[at].view(np.int64), "region": region.view(np.int64), "doc": texts[owner],
            "at": at - begin[owner], "n": n, "inner": inner.astype(np.int64)}


def _split(order: np.ndarray, group: np.ndarray, key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order each group by ``key`` (of ``bits`` bits); members with a key of
    their own are done."""
    both = group.astype(np.uint64) << np.uint64(bits) | key.astype(np.uint64)
    by = np.argsort(both)
    both = both[by]
    number = np.cumsum(np.append(False, both[1:] != both[:-1]))[:both.size]
    several = np.bincount(number)[number] > 1
    number = number[several]
    return order[by[several]], np.cumsum(np.append(False, number[1:] != number[:-1]))[:number.size]


def repeated_suffixes(data: np.ndarray, start: np.ndarray, length: int = LENGTH,
                      group: np.ndarray | None = None) -> np.ndarray:
    """Which of the suffixes at ``start`` share ``length`` bytes with another.

    Multikey quicksort splits the suffixes by one five-byte character after
    the other.  From the shallow depth on, each group is a blind trie: only the
    depth at which its members first part is looked up, and they branch there
    by a single byte.  All tries grow level by level at the same time.
    ``group`` can number suffixes that are known to differ between groups.
    """
    padded = np.append(data, np.zeros(WORD, np.uint8))
    words = np.ndarray((data.size + 1,), "<u8", padded, strides=(1,))
    repeated = np.zeros(start.size, bool)
    order, group = np.arange(start.size), np.zeros(start.size, np.int64) if group is None else group
    shallow = min(SHALLOW, length) // CHARACTER * CHARACTER
    for at in range(0, shallow, CHARACTER):
        order, group = _split(order, group, words[start[order] + at].byteswap() >> np.uint64(64 - 8 * CHARACTER),
                              8 * CHARACTER)
    depth = np.full(order.size, shallow)
    while order.size:
        head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        members = np.diff(np.append(head, order.size))
        own = start[order]
        # Where each member parts from the first one of its group.
        going, here, there = np.arange(order.size), own + depth, np.repeat(own[head], members) + depth
        parts = np.full(order.size, length)
        while going.size:
            differs = words[here] ^ words[there]
            apart = np.flatnonzero(differs)
            if apart.size:
                lowest = differs[apart] & (~differs[apart] + np.uint64(1))
                equal = np.bitwise_count(lowest - np.uint64(1)) // 8
                parts[going[apart]] = np.minimum(here[apart] - own[going[apart]] + equal, length)
            left = (differs == 0) & (here + WORD - own[going] < length)
            going, here, there = going[left], here[left] + WORD, there[left] + WORD
        branch = np.repeat(np.minimum.reduceat(parts, head), members)
        whole = branch >= length
        repeated[order[whole]] = True
        order, group, branch = order[~whole], group[~whole], branch[~whole]
        if order.size:
            kept = np.zeros(start.size, np.int64)
            kept[order] = branch
            order, group = _split(order, group, data[start[order] + branch], 8)
            depth = kept[order]
    return repeated


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    step = np.diff(np.concatenate(([0], marked.astype(np.int8), [0])))
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def _sort_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of every stretch, as ranges; input is sorted by gram."""
    held: list[pa.RecordBatch] = []

    def flush(upto: pa.Table) -> pa.RecordBatch:
        upto = upto.combine_chunks()
        data, offsets = flat(upto["piece"].chunk(0))
        n = np.diff(offsets) - LENGTH + 1
        base = np.cumsum(n) - n
        owner = np.repeat(np.arange(n.size), n)
        grams = upto["gram"].to_numpy()
        number = np.cumsum(np.append(False, grams[1:] != grams[:-1]))
        hit = repeated_suffixes(data, offsets[owner] + np.arange(owner.size) - base[owner], group=number[owner])
        # Ranges must not run on from one stretch into the next.
        spaced = np.zeros(owner.size + n.size, bool)
        spaced[np.arange(owner.size) + owner] = hit
        low, high = _runs(spaced)
        of = np.searchsorted(base + np.arange(n.size), low, "right") - 1
        shift = (base + np.arange(n.size))[of]
        return pa.RecordBatch.from_arrays(
            [upto["gram"].chunk(0).take(pa.array(of)), upto["region"].chunk(0).take(pa.array(of)),
             pa.array(low - shift), pa.array(high - shift)], ["gram", "region", "low", "high"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SORT_STRETCHES:
            table = pa.Table.from_batches(held)
            grams = table["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1], "left"))
            if whole:
                yield flush(table.slice(0, whole))
                held = table.slice(whole).to_batches()
    if sum(b.num_rows for b in held):
        yield flush(pa.Table.from_batches(held))


def _hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage of every stretch, by its start ``low`` and a hash."""
    for batch in slices(batches, "piece"):
        data, offsets = flat(batch["piece"])
        half = _block_hashes(data, BLOCK // 2)[BLOCK // 2]
        n = np.diff(offsets) - LENGTH + 1
        owner = np.repeat(np.arange(n.size), n)
        low = np.arange(owner.size) - (np.cumsum(n) - n)[owner]
        at = offsets[owner] + low
        digest = _joined(half[at], half[at + LENGTH - BLOCK // 2])
        of = pa.array(owner)
        yield pa.RecordBatch.from_arrays([batch["gram"].take(of), batch["region"].take(of), pa.array(low),
                                          pa.array(digest.view(np.int64))], ["gram", "region", "low", "digest"])


def _row_key(docs: DataFrame) -> DataFrame:
    """Rows are told apart by id and text, in case an id is repeated."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.hash("doc_id", "text").alias("mark"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``id``, ``mark``, ``start`` and ``end`` (bytes) of repeated text;
    spans can overlap."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SCAN_BYTES):
            found = stretches(*flat(batch["text"]))
            doc = pa.array(found.pop("doc"))
            yield pa.RecordBatch.from_arrays([batch["id"].take(doc), batch["mark"].take(doc), *map(pa.array, found.values())],
                                             ["id", "mark", *found])

    every = rows.select("id", "mark", "text").mapInArrow(
        find, "id long, mark int, gram long, region long, at long, n long, inner long").withColumn(
        "at", F.col("at") * 1024 + F.col("n") * 2 + F.col("inner")).drop("n", "inner")
    grams = (every.groupBy("gram").agg(F.count("*").alias("times"), F.min("region").alias("low"), F.max("region").alias("high"),
                                       F.max(F.col("at") % 2).alias("inner")).where("times > 1 or inner = 1")
             .select("gram", (F.expr("times > 1 and low = high")).alias("equal")))
    hits = cut_lineage(every.join(grams, "gram"))
    start, n = F.floor(F.col("at") / 1024), F.floor(F.col("at") % 1024 / 2)
    certain = hits.where("equal").select("id", "mark", start.alias("start"), (start + n + LENGTH - 1).alias("end"))
    mixed = hits.where("not equal")

    # One copy of each different stretch is fetched from its text and sorted.
    different = cut_lineage(mixed.groupBy("gram", "region").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "mark", "at")).alias("one")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = flat(batch["text"])
            raw, parts = data.tobytes(), batch["wanted"].flatten()
            at = parts.field("at").to_numpy()
            begin = np.repeat(offsets[:-1], pc.list_value_length(batch["wanted"]).to_numpy()) + at // 1024
            end = begin + at % 1024 // 2 + LENGTH - 1
            pieces = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([parts.field("gram"), parts.field("region"), pa.array(pieces, pa.binary())],
                                             ["gram", "region", "piece"])

    def fetched(chosen: DataFrame) -> DataFrame:
        wanted = (chosen.select("one.id", "one.mark", F.struct("gram", "region", F.col("one.at").alias("at")).alias("s"))
                  .groupBy("id", "mark").agg(F.collect_list("s").alias("wanted")))
        return rows.join(wanted, ["id", "mark"]).select("text", "wanted").mapInArrow(
            cut, "gram long, region long, piece binary")

    crowded = cut_lineage(different.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).select("gram"))
    some = not crowded.isEmpty()
    ranges = fetched(different.join(crowded, "gram", "left_anti") if some else different) \
        .repartition("gram").sortWithinPartitions("gram") \
        .mapInArrow(_sort_stretches, "gram long, region long, low long, high long")
    if some:
        passages = fetched(different.join(crowded, "gram", "left_semi")).mapInArrow(
            _hash_passages, "gram long, region long, low long, digest long")
        twice = passages.groupBy("gram", "digest").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        ranges = ranges.unionByName(passages.join(twice, ["gram", "digest"]).select(
            "gram", "region", "low", (F.col("low") + 1).alias("high")))
    several = different.where("times > 1").select("gram", "region", F.lit(0).cast("long").alias("low"), F.floor(
        F.col("one.at") % 1024 / 2).alias("high"))
    sorted_out = mixed.join(ranges.unionByName(several), ["gram", "region"]).select(
        "id", "mark", (start + F.col("low")).alias("start"), (start + F.col("high") + LENGTH - 1).alias("end"))
    return certain.unionByName(sorted_out)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, the removed ``spans``
    (start and end in UTF-8 bytes, merged where they touch) and ``kept``, the
    remaining bytes.

    Null and short texts lose nothing.  Repeated rows are documents like any
    other, so they repeat each other.  Other columns are ignored.
    """
    rows = _row_key(docs)
    spans = repeated_spans(rows).groupBy("id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = flat(batch["text"])
            found = batch["found"].flatten()
            base = np.repeat(offsets[:-1], pc.fill_null(pc.list_value_length(batch["found"]), 0).to_numpy())
            edge = np.zeros(data.size + 1, np.int64)
            np.add.at(edge, base + found.field("start").to_numpy(), 1)
            np.subtract.at(edge, base + found.field("end").to_numpy(), 1)
            gone = np.cumsum(edge[:-1]) > 0
            cuts, kept = [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                low, high = _runs(gone[a:b]) if gone[a:b].any() else ((), ())
                cuts.append([{"start": int(x), "end": int(y)} for x, y in zip(low, high)])
                kept.append(data[a:b][~gone[a:b]].tobytes() if len(low) else data[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(cuts, SPANS), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    return rows.join(spans, ["id", "mark"], "left").select("doc_id", "text", "found").mapInArrow(
        take_out, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
