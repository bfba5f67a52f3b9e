"""Personal data in whole texts: fixed formats, then bootstrapped contexts.

E-mail and IP addresses, card and phone numbers in their standard formats are
found by rule.  They are the seeds of a bootstrap: the words around them induce
lexical patterns; a pattern is trusted as far as the distinct values it
surrounds are known ones and not of another kind, such as dates, and a value as
far as its best pattern is trusted.  Values of which nothing is known say little.
A number must also be written like known ones: its groups of digits are the last
groups of several phone numbers, so order numbers in a phone number's place stay.
Pattern and value scores are worked out in Spark, round by round, until no
further value is accepted.  This finds identifiers in formats that the rules
miss, such as a phone number without its country code after "call me on".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import documents, flat, slices
from salescope.sources.worktables import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
HARMLESS = len(KINDS)    # kind of dates and ranges of years, which speak against a pattern
LEAST_KNOWN = 5          # distinct known values that a pattern must surround
PATTERN_CONFIDENCE = 0.85  # share of known values among all that it surrounds, weighted
UNLABELLED_WEIGHT = 0.05  # of a value in no known format, against 1 for one of another kind
CONTEXT_CHARS = 60       # how far to look for the two words before a value and the one after

LOCAL_PART = "".join(map(chr, range(48, 58))) + "".join(map(chr, range(65, 91))) + "".join(
    map(chr, range(97, 123))) + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a digit run that did not match from its start.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER_LIKE = re.compile(r"[0-9][\x20().0-9-]*[0-9]")
ADDRESS_LIKE = re.compile(r"(?<![^\s<>(),;])[^\s<>(),;@]+@[^\s<>(),;@]*[^\s<>(),;@.!?]")
# IPv6 addresses, and IPv4 ones with hidden parts.
IP_LIKE = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}(?:[0-9A-Fa-f]{1,4}|(?<=[0-9A-Fa-f]::))(?!\w)"
                     r"|(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){0,2}(?:\.[xX*]{1,3}){1,3}(?!\w)")
YEAR, MONTH, DAY = "(?:1[0-9]|20)[0-9]{2}", "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
DATE_LIKE = re.compile(f"{YEAR}([ .-]){MONTH}\\1{DAY}(?: [0-9]{{1,2}})?|{DAY}([ .-]){MONTH}\\2{YEAR}(?: [0-9]{{1,2}})?|{YEAR} ?- ?{YEAR}")
NOT_DIGIT = re.compile(r"[^0-9]+")

MENTION = pa.struct([("kind", pa.int32()), ("known", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()),
                     ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
MENTION_SQL = "struct<kind:int,known:boolean,start:long,end:long,value:string,patterns:array<string>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - (len(before) - len(before.rstrip(LOCAL_PART)))
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def standard_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of every value in a standard format; per kind the
    leftmost non-overlapping matches, of which those that fail a check go."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans that look somewhat like a kind but are in no standard format, and
    harmless ones that look like numbers."""
    taken = sorted((a, b) for _, a, b in known)
    starts = [a for a, _ in taken]
    found = [(0, *m.span()) for m in ADDRESS_LIKE.finditer(text)]
    found += [(1, *m.span()) for m in IP_LIKE.finditer(text)
              if (m[0].count(".") == 3 if "." in m[0] else "::" in m[0] or m[0].count(":") == 7)]
    for m in NUMBER_LIKE.finditer(text):
        n = len(NOT_DIGIT.sub("", m[0]))
        if DATE_LIKE.fullmatch(m[0]):
            found.append((HARMLESS, *m.span()))
            continue
        found += [(3, *m.span())] * (7 <= n <= 15) + [(2, *m.span())] * (16 <= n <= 19)
    for kind, a, b in found:
        i = int(np.searchsorted(starts, b)) - 1
        if i < 0 or max(end for _, end in taken[max(0, i - len(KINDS)):i + 1]) <= a:
            yield kind, a, b


def _patterns(text: str, start: int, end: int) -> list[str]:
    before = text[max(0, start - CONTEXT_CHARS):start].lower().split()[-2:]
    after = text[end:end + CONTEXT_CHARS].lower().split()[:1]
    return [f"{' '.join(x)} _ {' '.join(y)}".strip() for x, y in ((before[-1:], []), (before, []), (before[-1:], after))
            if x]


def mentions(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` and ``text_hash`` with all standard and candidate
    mentions."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = np.zeros(256, bool)
        signs[[*b"0123456789@:"]] = True
        for batch in slices(batches, "text"):
            data, offsets = flat(batch["text"])
            marked = np.append(0, np.cumsum(signs[data]))[offsets]
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(np.diff(marked)).tolist():
                text = batch["text"][i].as_py()
                known = standard_spans(text)
                spans = [(True, *x) for x in known] + [(False, *x) for x in _candidates(text, known)]
                found[i] = [{"kind": kind, "known": sure, "start": a, "end": b, "value": text[a:b].lower(),
                             "patterns": _patterns(text, a, b)} for sure, kind, a, b in spans]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(found, pa.list_(MENTION))],
                                             ["doc_id", "text_hash", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash")) \
        .mapInArrow(read, f"doc_id long, text_hash long, found array<{MENTION_SQL}>")


def discovered_values(found: DataFrame) -> DataFrame:
    """``kind`` and ``value`` of candidates accepted through their contexts.

    ``found`` has ``kind``, ``known``, ``value`` and ``pattern``.  Counts are
    over distinct values, so one value repeated in many copies counts once.
    """
    edges = cut_lineage(found.groupBy("pattern", "kind", "value").agg(F.max("known").alias("known")))
    refuted = (F.col("kind") == HARMLESS) | (
        (F.col("kind") == KINDS.index("card")) & ~F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))"))
    groups = F.transform(F.regexp_extract_all("value", F.lit("[0-9]+"), F.lit(0)), F.length)
    phone = F.col("kind") == KINDS.index("phone")
    written = edges.where(phone).select("value", "known", groups.alias("groups")).distinct()
    usual = (written.where("known").select("value", F.explode(F.transform(
                F.sequence(F.lit(1), F.size("groups")), lambda i: F.slice("groups", i, F.size("groups")))).alias("groups"))
             .distinct().groupBy("groups").count().where(f"count >= {LEAST_KNOWN}"))
    strange = cut_lineage(written.where("not known").join(usual, "groups", "left_anti").select(
        F.lit(KINDS.index("phone")).alias("kind"), "value"))
    open_edges = cut_lineage(edges.where("not known").join(strange, ["kind", "value"], "left_anti"))
    accepted = None
    size = 0
    while True:
        now = edges if accepted is None else edges.join(accepted.withColumn("accepted", F.lit(True)), ["kind", "value"],
                                                        "left").select(
            "pattern", "kind", "value", (F.col("known") | F.coalesce("accepted", F.lit(False))).alias("known"))
        # A value of another kind in the same place speaks against the pattern, and so does a failed check digit.
        around = now.groupBy("pattern").agg(
            F.sum(F.when(F.col("known") | refuted, 1.0).otherwise(UNLABELLED_WEIGHT)).alias("all"), *[F.count_if((F.col("kind") == k) & F.col("known")).alias(name)
                                         for k, name in enumerate(KINDS)])
        trusted = (around.select("pattern", F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), (F.col(name) / F.col("all")).alias("confidence"),
                     F.col(name).alias("support")) for k, name in enumerate(KINDS)])).alias("p"))
            .select("pattern", "p.*").where(f"support >= {LEAST_KNOWN} and confidence >= {PATTERN_CONFIDENCE}"))
        accepted = cut_lineage(open_edges.join(trusted, ["pattern", "kind"]).select("kind", "value").distinct())
        before, size = size, accepted.count()
        if size <= before:
            return accepted


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: the number of values of each kind in standard
    format, ``base_sha256`` over their positions, and ``spans`` and
    ``span_list`` with those and the discovered ones.  ``text_hash`` tells
    texts apart that share a doc_id.

    Positions are code points, end exclusive.  Null and empty texts have no
    spans.  Repeated rows are reported row by row; other columns are ignored.
    """
    rows = cut_lineage(mentions(docs).withColumn("row", F.monotonically_increasing_id()))
    each = rows.select("row", F.explode("found").alias("m")).select("row", "m.*")
    found = discovered_values(each.select("kind", "known", "value", F.explode("patterns").alias("pattern")))
    span = F.struct("kind", "start", "end")
    added = (each.where("not known").join(found, ["kind", "value"]).groupBy("row")
             .agg(F.collect_set(span).alias("added")))
    base = F.transform(F.filter("found", lambda m: m["known"]), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    every = F.concat("base", F.coalesce("added", F.array().cast("array<struct<kind:int,start:long,end:long>>")))
    return (rows.withColumn("base", base).join(added, "row", "left")
            .select("doc_id", "text_hash",
                    *[_number_of(F.col("base"), k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
                    F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(every).alias("spans"),
                    F.array_sort(every).alias("span_list")))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; a span
    that overlaps an earlier one extends it."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                  s["kind"].alias("kind"))))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    out = F.aggregate(by_start, begin, lambda acc, s: F.struct(
        F.when(s["start"] >= acc["at"], F.concat(
            acc["done"], F.substring(text, acc["at"].cast("int") + 1, (s["start"] - acc["at"]).cast("int")),
            F.get(names, s["kind"]))).otherwise(acc["done"]).alias("done"),
        F.greatest(acc["at"], s["end"]).alias("at")))
    return F.concat(out["done"], F.substring(text, out["at"].cast("int") + 1, F.length(text)))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, tables_dir)).drop("span_list", "text_hash")
