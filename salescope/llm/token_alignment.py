"""Which tokens of one tokenizer cover the same text as which of another.

Both tokenizers' own spans say where tokens end.  They count characters, so in
text beyond ASCII, where a token can end inside a character or hold one byte of
it, the tokens' decoded bytes place the end.  Where both tokenizers end a token,
the text falls into groups; within a group every overlapping pair is a link.

Neither tokenizer joins a word with the space after it, so texts are taken apart
there and each distinct stretch of a batch is aligned once.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.texts import documents, flat, slices
from salescope.operators.joins import broadcast_if_small
from salescope.sources.worktables import cut_lineage, work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SLICE_BYTES = 16 << 20     # text whose repeated stretches are found together
ENCODE_STRETCHES = 500     # stretches handed to the tokenizers at once
SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "links array<struct<a:int,b:int,times:int>>")


class Tokenizers(NamedTuple):
    a: object              # byte-level tokenizer
    b: object              # SentencePiece model
    bytes_a: list[bytes]   # what each token stands for
    bytes_b: list[bytes]
    sizes_a: np.ndarray    # and how many bytes that is
    sizes_b: np.ndarray
    written: list[str]     # every id with each of the signs that can follow it
    splits: bool           # texts can be taken apart into stretches


class Aligned(NamedTuple):
    """Distinct stretches; all but ``right`` leaves out those that are not."""
    right: np.ndarray   # whether both tokenizers' tokens spell the stretch
    sizes: np.ndarray   # tokens of A, tokens of B, groups, links
    groups: list[str]
    links: np.ndarray   # of all stretches; id of A in the upper half, id of B in the lower


def _byte_alphabet() -> dict[str, int]:
    """Printable characters by which byte-level vocabularies write bytes:
    printable Latin-1 as itself, all others from code point 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load(definition: str, model: bytes) -> Tokenizers:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(definition)
    a.no_truncation()
    a.no_padding()
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=model)
    alphabet = _byte_alphabet()
    size = max(a.get_vocab().values(), default=-1) + 1
    bytes_a = [bytes(alphabet.get(sign, 63) for sign in a.id_to_token(i) or "") for i in range(size)]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
               b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]
    # No text is taken apart where some token could lie across the cut.
    spelt = [token + b"." for token in bytes_a + bytes_b]
    offsets = np.append(0, np.cumsum([len(token) for token in spelt]))
    uncut = stretches(np.frombuffer(b"".join(spelt), np.uint8), offsets).size == len(spelt)
    written = [f"{i}{sign}" for i in range(max(len(bytes_a), len(bytes_b))) for sign in ",|;\n"]
    return Tokenizers(a, b, bytes_a, bytes_b, *(np.array(list(map(len, side))) for side in (bytes_a, bytes_b)), written, uncut)


def stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the stretches of texts begin that each start with a space.

    A stretch begins at a space that follows something other than white space
    and is not the text's last byte.  Characters that begin with the bytes C2 or
    E1 to E3 count as white space here, since they may be.
    """
    begins = data == 32
    begins[1:] &= data[:-1] > 32
    begins[2:] &= data[:-2] != 0xC2
    begins[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    begins[offsets[1:] - 1] = False
    begins[offsets[:-1]] = True
    return np.flatnonzero(begins)


def _token_ends(spans: list[tuple[int, int]], shift: int, ids: np.ndarray, sizes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Byte positions at which tokens end.  ``chars`` has the byte position of
    every character and ``sizes`` how many bytes each token stands for.

    A span's end counts unless the next token begins in the same character or
    the span is empty, as for single bytes; there the decoded bytes count.
    """
    begin, end = (np.array([span[side] for span in spans], np.int64) for side in (0, 1))
    whole = (end > begin) & (np.append(begin[1:], chars.size - 1 - shift) == end)
    return np.where(whole, chars[end + shift], np.cumsum(sizes[ids]))


def _tokens(texts: list[bytes], tokenizers: Tokenizers) -> tuple[np.ndarray, ...] | None:
    """Ids and byte ends of both tokenizers over all texts, or nothing if some
    token stands for other bytes.  Each text begins with a space, which the
    second tokenizer adds itself."""
    plain = [text.decode("utf-8", "replace") for text in texts]
    of_a = tokenizers.a.encode_batch(plain, add_special_tokens=False)
    of_b = tokenizers.b.encode([text[1:] for text in plain], num_threads=1, return_type="offset_mapping")
    found, begin = [], 0
    for text, a, b in zip(texts, of_a, of_b):
        data = np.frombuffer(text, np.uint8)
        chars = np.append(np.flatnonzero(data & 0xC0 != 0x80), data.size)
        for ids, spans, shift, spelling, sizes in ((a.ids, a.offsets, 0, tokenizers.bytes_a, tokenizers.sizes_a),
                                                   (b["ids"], b["offsets"], 1, tokenizers.bytes_b, tokenizers.sizes_b)):
            if b"".join([spelling[i] for i in ids]) != text:
                return None
            ids = np.array(ids, np.int64)
            found += [ids, _token_ends(spans, shift, ids, sizes, chars) + begin]
        begin += data.size
    return tuple(np.concatenate([np.zeros(0, np.int64), *found[i::4]]) for i in range(4))


def _held(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are among others; both are sorted, and the others go at least as far."""
    return among[np.searchsorted(among, values)] == values if among.size else np.zeros(values.size, bool)


def _align(raw: list[bytes], tokenizers: Tokenizers) -> Aligned:
    """Align every stretch.  They are encoded as one text, but for those that
    end in white space, which would run into the next."""
    last = [text[-3:] for text in raw]
    closed = [tokenizers.splits and end[-1] > 32 and (end[-1] < 128 or end[-2] != 0xC2 and not 0xE1 <= end[0] <= 0xE3) for end in last]
    order = sorted(range(len(raw)), key=lambda i: not closed[i])
    together = b"".join([raw[i] for i in order[:sum(closed)]])
    found = _tokens([together] * bool(together) + [raw[i] for i in order[sum(closed):]], tokenizers)
    if found is None:
        if len(raw) == 1:
            return Aligned(np.zeros(1, bool), np.zeros((0, 4), np.int64), [], np.zeros(0, np.int64))
        return _joined([_align(part, tokenizers) for part in (raw[:len(raw) // 2], raw[len(raw) // 2:])])
    ids_a, ends_a, ids_b, ends_b = found
    upto = np.cumsum([len(raw[i]) for i in order])
    # Between neighbouring ends of either tokenizer lies one token of each: a link.
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    again = np.diff(ends, append=-1) == 0
    ends, common = ends[~again], ends[again]
    links = ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]
    sizes = np.column_stack([np.diff(np.searchsorted(found, upto, "right"), prepend=0) for found in (ends_a, ends_b, common, ends)])
    # Ids with the sign after each, the tokens of A first in every group.
    groups = np.concatenate([2 * np.searchsorted(common, ends_a), 2 * np.searchsorted(common, ends_b) + 1])
    last_a, last_b, last = (_held(*pair) for pair in ((ends_a, common), (ends_b, common), (ends_b, upto)))
    signs = np.concatenate([last_a * 1, last_b * 2 + last])
    written = (4 * np.concatenate([ids_a, ids_b]) + signs)[np.argsort(groups, kind="stable")]
    lines = "".join([tokenizers.written[i] for i in written.tolist()]).split("\n")[:-1]
    # Back to the given order.
    place = np.argsort(order)
    first = np.cumsum(sizes[:, 3]) - sizes[:, 3]
    many = sizes[place, 3]
    at = np.repeat(first[place] - np.cumsum(many) + many, many) + np.arange(many.sum())
    return Aligned(np.ones(len(raw), bool), sizes[place], [lines[i] for i in place.tolist()], links[at])


def _joined(parts: list[Aligned]) -> Aligned:
    right, sizes, groups, links = zip(*parts)
    return Aligned(np.concatenate(right), np.concatenate(sizes), list(chain.from_iterable(groups)), np.concatenate(links))


def _aligned(texts: pa.Array, tokenizers: Tokenizers) -> Aligned:
    none = Aligned(np.zeros(0, bool), np.zeros((0, 4), np.int64), [], np.zeros(0, np.int64))
    return _joined([none] + [_align(texts.slice(begin, ENCODE_STRETCHES).to_pylist(), tokenizers)
                             for begin in range(0, len(texts), ENCODE_STRETCHES)])


def _align_batch(texts: pa.Array, tokenizers: Tokenizers) -> list[pa.Array]:
    """Per text: tokens of both, groups, links, the groups' hash, and the distinct links."""
    data, offsets = flat(texts)
    sizes = np.diff(offsets)
    data = np.insert(data, offsets[:-1][sizes > 0], 32)
    offsets = np.append(0, np.cumsum(sizes + (sizes > 0)))
    filled = np.append(offsets[:-1][sizes > 0], data.size)
    begins = np.append(stretches(data, filled) if tokenizers.splits and data.size else filled[:-1], data.size)
    coded = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), begins.size - 1, [None, pa.py_buffer(begins), pa.py_buffer(data)]).dictionary_encode()
    known = _aligned(coded.dictionary, tokenizers)
    place = np.where(known.right, np.cumsum(known.right) - 1, -1)[coded.indices.to_numpy()]
    first_link = np.cumsum(known.sizes[:, 3]) - known.sizes[:, 3]
    counts, hashes, links, times = np.zeros((sizes.size, 4), np.int64), [""] * sizes.size, [], []
    n_distinct = np.zeros(sizes.size + 1, np.int64)
    edges = np.searchsorted(begins, offsets)
    for doc in range(sizes.size):
        own = place[edges[doc]:edges[doc + 1]]
        if not own.size or own.min() < 0:
            continue
        many = known.sizes[own, 3]
        upto = np.cumsum(many)
        at = np.repeat(first_link[own] - upto + many, many) + np.arange(upto[-1])
        found, repeats = np.unique(known.links[at], return_counts=True)
        counts[doc] = known.sizes[own].sum(0)
        hashes[doc] = hashlib.sha256(";".join([known.groups[i] for i in own.tolist()]).encode()).hexdigest()
        links.append(found)
        times.append(repeats)
        n_distinct[doc + 1] = found.size
    found = np.concatenate([np.zeros(0, np.int64), *links])
    of_link = [found >> 32, found & 0xFFFF_FFFF, np.concatenate([np.zeros(0, np.int64), *times])]
    return [*map(pa.array, counts.T.copy()), pa.array(hashes, pa.string()), pa.ListArray.from_arrays(
        pa.array(np.cumsum(n_distinct), pa.int32()),
        pa.StructArray.from_arrays([pa.array(column, pa.int32()) for column in of_link], ["a", "b", "times"]))]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Per row ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256`` and the distinct ``links`` with how often each occurs.

    The files, a byte-level tokenizer's JSON definition and a SentencePiece
    model, are read here and sent to the tasks.  Texts are encoded with a space
    before them and without special tokens.  Null and empty texts, and those
    that either tokenizer's tokens do not spell byte by byte, have no tokens:
    zeros, no links, and the hash is an empty string.  Other columns are ignored.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model, "rb") as file:
        model = file.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load(definition, model)
        for batch in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *_align_batch(batch["text"], tokenizers)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, SCHEMA)


def pair_counts(links: DataFrame) -> DataFrame:
    """For each linked pair ``a``, ``b`` the number of documents that hold it and
    whether no other pair of ``a`` has more.  ``links`` has one row per document
    and pair; a token's partners are bounded by the other vocabulary."""
    return (links.groupBy("a", "b").agg(F.count("*").alias("count"))
            .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a"))))


def score_alignment(aligned: DataFrame) -> DataFrame:
    """Replace the links of ``align_tokens`` by ``n_best``, those whose pair is
    its first token's most common one, and ``count_sum``, the pairs' document
    counts added up over all links."""
    spark = aligned.sparkSession
    if folder := work_dir(spark):
        # Read twice, so written once; as a table the links take a tenth of a checkpoint's space.
        path = f"{folder}/token-links-{uuid.uuid4().hex}"
        aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
        aligned = spark.read.parquet(path)
    else:
        aligned = cut_lineage(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = aligned.select("row", F.inline("links"))
    pairs = cut_lineage(pair_counts(links))
    scores = (links.join(broadcast_if_small(pairs, pairs.count()), ["a", "b"]).groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                   F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return (aligned.drop("links").join(scores, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document under the two tokenizers in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(documents(spark, tables_dir), os.path.join(folder, BYTE_TOKENIZER),
                           os.path.join(folder, PIECE_TOKENIZER))
    return score_alignment(aligned)
