import base64
import gzip
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salescope.llm import warc


def test_round_trip_with_revisits_and_filters(spark):
    rows = [(1, "http://a/é", "<p>é</p>"), (2, "http://b\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "x" * 300_000),
            (6, "v", "WARC/1.1\r\n\r\n"), (None, "w", "<p>é</p>"), (7, "z", "only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha1", F.lit(1))
    path = "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/new"
    warc.archive(pages, path)
    read = spark.read.format("warc").load(path)
    got = {warc_id: r for r in read.withColumn("id", warc.page_number(F.col("record_id"))).collect() for warc_id in [r.id]}
    newest = {h or "": max(i for i, _, g in rows if i and (g or "") == (h or "")) for _, _, h in rows}
    for page, _, html in rows:
        raw, r = (html or "").encode(), got[page]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert r.payload_bytes == len(raw)
        first = newest[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", f"<urn:page:{first}>"))
        assert (None if r.payload is None else bytes(r.payload)) == (raw if page == first else None)
    small = spark.read.format("warc").schema("record_id string, record_type string").load(path)
    assert small.where("record_type = 'revisit'").count() == 3
    assert small.where("record_type in ('response') and record_id = '<urn:page:5>'").count() == 1
    empty = path + "-empty"
    warc.archive(pages.limit(0), empty)
    assert spark.read.format("warc").load(empty).count() == 0


def test_damage_is_noticed():
    row = {"record_id": "<urn:page:1>", "record_type": "response", "target_uri": None, "payload_digest": "A",
           "payload_bytes": 3, "refers_to": None, "payload": b"abc"}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/x.warc", "wb") as out:
        out.write(warc.encode_record(row))
    reader = warc.WarcReader(f"file://{folder}", ["record_id"], verify=True)
    with pytest.raises(ValueError, match="damaged"):
        list(reader.read(reader.partitions()[0]))


def test_appended_and_compressed_archives_are_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for page in (1, 2):
        warc.archive(spark.createDataFrame([(page, "u", f"text {page}")], "page_id long, url string, html string"), f"file://{folder}/own")
    assert spark.read.format("warc").load(f"file://{folder}/own").count() == 2
    os.mkdir(f"{folder}/given")
    with open(f"{folder}/given/x.warc.gz", "wb") as out:
        for name in "ab":
            out.write(gzip.compress(warc.encode_record({
                "record_id": name, "record_type": "response", "target_uri": None, "refers_to": None, "payload": name.encode(),
                "payload_digest": base64.b32encode(hashlib.sha1(name.encode()).digest()).decode(), "payload_bytes": 1})))
    found = spark.read.format("warc").option("verify", "true").load(f"file://{folder}/given").collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in found) == [("a", b"a"), ("b", b"b")]
