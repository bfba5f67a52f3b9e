# The texts below, with their addresses and numbers, are made up for the tests.
import os
import random
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, of string"


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    draw = random.Random(1)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    item, base = prose(30), prose(400)
    texts = {i: prose(60) for i in range(40)} | {
        40: None, 41: "", 42: "123 --- 456", 43: base, 44: base.upper(), 45: prose(20) + " " + item + " " + prose(500),
        46: prose(50) + " mail me@example.org now " + prose(5)}
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in texts.items()]
    rows += [rows[1], (None, prose(80), None, None, None)]
    docs = spark.createDataFrame([r + (7, "x") for r in rows], SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(
            stage(spark, kept, folder).collect(), kept.schema)
        assert kept.columns == docs.columns
        ids.append(sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()))
    clean = [-1, *range(40)]
    assert ids[0] == sorted(clean + [1, 43, 44, 45, 46])
    assert ids[1] == clean + [43, 45, 46]
    assert ids[2] == ids[3] == clean + [43, 46]
    row = kept.where("doc_id = 46").first()
    assert "<EMAIL>" in row.text and "example" not in row.text and row.n_chars == len(row.text)
    assert kept.where("doc_id = 3").first().text == texts[3]
    last = corpus_pipeline.run(spark, folder)
    assert set(last.columns) == {*docs.columns, "copy"} and last.count() > 20
    assert last.groupBy("doc_id", "copy").count().where("count > 1 and doc_id is not null").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_rows_without_an_id_of_their_own(spark):
    draw = random.Random(2)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    item = prose(30)
    rows = [(i if i % 2 else None, prose(50), "en", f"s{i % 3}", 299) for i in range(600)]
    odd_rows = [(7, prose(70), "en", "s1", 419), (None, f"{prose(30)} {item} {prose(300)}", "en", "s1", 2159)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows + odd_rows, schema)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.text for r in corpus_pipeline.one_per_group(spark, docs, folder).collect()}
    assert kept == {r[1] for r in rows + odd_rows}  # two texts under one id both stay
    clean = corpus_pipeline.without_benchmarks(spark, docs, folder)
    assert {r.text for r in clean.collect()} == kept - {odd_rows[1][1]}
    words = {}
    for r in corpus_pipeline.mixed(spark, docs.limit(600), folder).collect():
        words[r.source] = words.get(r.source, 0) + len(r.text.split())
    # 30,000 words at weights 5, 2 and 1; no source is above three times its size.
    assert all(abs(words[f"s{i}"] - 30_000 * weight / 8) <= 50 for i, weight in enumerate((5, 2, 1)))
