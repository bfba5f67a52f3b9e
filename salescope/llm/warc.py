"""WARC archives as a Spark data source.

Writing: every task writes its own files, and only files named in the commit
list exist for readers, so a task that is lost and run again leaves no trace.
Payloads are stored with HTTP content encoding in otherwise plain records.  A
reader can therefore parse a record's headers first and step over a payload
that nobody wants without decoding it.

Reading: one partition per file.  Equality filters on header columns are pushed
into the scan.  Payloads are decoded only if the requested schema has a
``payload`` column or the option ``verify`` is set.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

from salescope.sources.worktables import shared_folder

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
          "refers_to string, payload binary")
HEADER_OF = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
             "payload_digest": "WARC-Payload-Digest", "payload_bytes": "WARC-Payload-Length",
             "refers_to": "WARC-Refers-To"}
COMMITTED = "_committed.json"
FILE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"  # for pages that came without a capture time


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


@dataclass
class ArchiveFile(InputPartition):
    path: str


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: object) -> str:
    """Header values hold no line breaks."""
    return " ".join(str(value).split())


def encode_record(row: dict) -> bytes:
    """One record; a revisit carries the headers of its payload only."""
    body = b""
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if row["record_type"] != "revisit":
        body = gzip.compress(row["payload"] or b"", 1, mtime=0)
        http += f"Content-Encoding: gzip\r\nContent-Length: {len(body)}\r\n"
    block = (http + "\r\n").encode() + body
    headers = {HEADER_OF[name]: row[name] for name in HEADER_OF if row[name] is not None}
    headers |= {"WARC-Date": DATE, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = REVISIT_PROFILE
    lines = "".join(f"{name}: {_line(value)}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_records(file: io.BufferedReader, wanted: dict[str, set], decode: bool) -> Iterator[dict]:
    """Records whose header columns have a wanted value."""
    while file.readline().startswith(b"WARC/"):
        headers = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        row = {name: headers.get(header.lower()) for name, header in HEADER_OF.items()}
        row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
        length = int(headers["content-length"])
        keep = all(row[name] in values for name, values in wanted.items())
        if keep and decode and row["record_type"] != "revisit":
            http, _, body = file.read(length).partition(b"\r\n\r\n")
            row["payload"] = gzip.decompress(body) if b"content-encoding: gzip" in http.lower() else body
            file.seek(4, io.SEEK_CUR)
        else:
            file.seek(length + 4, io.SEEK_CUR)
        if keep:
            yield row


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = FileSystem.from_uri(self.path)
        files, out = [], None
        for batch in iterator:
            for at in range(batch.num_rows):
                if out is None or out.tell() >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc")
                    out = store.open_output_stream(f"{root}/{files[-1]}")
                out.write(encode_record({name: batch[name][at].as_py() for name in batch.schema.names}))
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = FileSystem.from_uri(self.path)
        names = sorted(name for message in messages if message for name in message.files)
        with store.open_output_stream(f"{root}/{COMMITTED}-{uuid.uuid4().hex}") as out:
            out.write(json.dumps(names).encode())


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], verify: bool):
        self.path, self.columns, self.verify = path, columns, verify
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for each in filters:
            values = {each.value} if isinstance(each, EqualTo) else set(each.value) if isinstance(each, In) else None
            name = each.attribute[0] if values is not None else None
            if name in HEADER_OF:
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield each

    def partitions(self) -> list[ArchiveFile]:
        """The files of every committed write, or all ``.warc`` and ``.warc.gz``
        files of an archive from elsewhere."""
        store, root = FileSystem.from_uri(self.path)
        names = {info.base_name for info in store.get_file_info(FileSelector(root))}
        if lists := [name for name in names if name.startswith(COMMITTED)]:
            names = set()
            for name in lists:
                with store.open_input_stream(f"{root}/{name}") as listed:
                    names.update(json.loads(listed.read()))
        return [ArchiveFile(f"{root}/{name}") for name in sorted(names) if name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None or not getattr(partition, "path", None):
            return
        store, _ = FileSystem.from_uri(self.path)
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in self.columns])
        rows: list[dict] = []
        held = 0
        stored = store.open_input_file(partition.path)
        with io.BufferedReader(gzip.GzipFile(fileobj=stored) if partition.path.endswith(".gz") else stored, 1 << 18) as file:
            for row in read_records(file, self.wanted, self.verify or "payload" in self.columns):
                if self.verify and "payload" in row and (
                        len(row["payload"]), payload_digest(row["payload"])) != (row["payload_bytes"], row["payload_digest"]):
                    raise ValueError(f"damaged record {row['record_id']} in {partition.path}")
                rows.append({name: row.get(name) for name in self.columns})
                held += 500 + len(rows[-1].get("payload") or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").schema(...)`` and ``df.write.format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names, self.options.get("verify", "false") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        store, root = FileSystem.from_uri(self.options["path"])
        store.create_dir(root, recursive=True)
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session and allow it to take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def as_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive records of ``page_id``, ``url`` and ``html``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id is a response; the others revisit it.  Null html
    is an empty payload.  Repeated rows of the response are responses as well;
    rows without a page_id revisit a page that has one.
    """
    page = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    page = page.withColumn("sha1", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    kept = page.groupBy("sha1", "payload_bytes").agg(F.max("page_id").alias("kept"))
    original = (F.col("payload_bytes") < least_bytes) | F.col("kept").isNull() | F.coalesce(
        F.col("page_id") == F.col("kept"), F.lit(False))
    return page.join(kept, ["sha1", "payload_bytes"]).select(
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        F.when(original, "response").otherwise("revisit").alias("record_type"), F.col("url").alias("target_uri"),
        base32(F.col("sha1")).alias("payload_digest"), "payload_bytes",
        F.when(~original, F.concat(F.lit("<urn:page:"), F.col("kept").cast("string"), F.lit(">"))).alias("refers_to"),
        F.when(original, F.col("payload")).alias("payload"))


def base32(hexadecimal: Column) -> Column:
    """A 40-digit hexadecimal number in base 32, five digits to four."""
    digits = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    parts = []
    for at in range(0, 40, 5):
        number = F.conv(F.substring(hexadecimal, at + 1, 5), 16, 10).cast("int")
        parts += [F.substring(digits, F.shiftright(number, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                  for shift in (15, 10, 5, 0)]
    return F.concat(*parts)


def archive(pages: DataFrame, path: str) -> None:
    """Write ``pages`` as WARC files into the new folder ``path``."""
    register(pages.sparkSession)
    as_records(pages).write.format("warc").mode("append").save(path)


def page_number(record: Column) -> Column:
    return F.nullif(F.regexp_extract(record, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list what the archive holds, with every stored
    payload decoded and checked against its length and digest."""
    shared = shared_folder(spark)
    path = f"{shared if '://' in shared or shared.startswith('file:') else 'file://' + shared}/archive-{uuid.uuid4().hex}"
    archive(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), path)
    records = spark.read.format("warc").schema(SCHEMA.removesuffix(", payload binary")).option("verify", "true").load(path)
    return records.select(page_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page_number(F.col("refers_to")).alias("refers_to"))
