# The texts below are made up for the tests.
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import language
from salescope.llm.language import fit, identify_languages, label_languages, viterbi

SCHEMA = "doc_id long, text string, lang string, lang_pred string"
WORDS = {"aa": "the house and the dog with three ships", "bb": "das haus und der hund mit drei schiffen",
         "ru": "дом и собака на трёх кораблях"}


def test_copies_do_not_crowd_out_a_language(spark):
    copies = spark.range(20_000).select(F.lit("la la la").alias("text"), F.lit("aa").alias("lang"))
    others = spark.createDataFrame([(f"word {'x' * i}", lang) for i in range(1, 8) for lang in ("aa", "bb")], "text string, lang string")
    assert fit(copies.unionByName(others), training_texts=10).languages == ["aa", "bb"]


def test_viterbi_equals_trying_all_labels():
    draw = np.random.default_rng(3)
    for _ in range(60):
        lengths = draw.integers(1, 6, 4)
        doc = np.repeat(np.arange(4), lengths)
        scores, penalty = draw.normal(size=(doc.size, 3)).astype(np.float32), float(draw.choice([0.3, 1.0, 3.0]))
        got = viterbi(scores, doc, penalty)
        for d, n in enumerate(lengths):
            own = scores[doc == d]
            worth = lambda path: sum(own[i, x] for i, x in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
            best = max(map(worth, itertools.product(range(3), repeat=int(n))))
            assert worth(got[doc == d].tolist()) == pytest.approx(best, abs=1e-4)


def test_spans_and_odd_rows(spark):
    model = fit(spark.createDataFrame([(t, lang) for lang, t in WORDS.items()], "text string, lang string"))
    mixed = f"{WORDS['aa']}. {WORDS['ru']}! {WORDS['bb']}"
    rows = [(1, None), (2, ""), (3, "12 -- 7"), (4, WORDS["bb"]), (4, WORDS["bb"]), (5, (WORDS["aa"] + " ") * 20_000), (6, mixed), (None, WORDS["ru"])]
    got = label_languages(spark.createDataFrame([(i, t, "xx", "yy") for i, t in rows], SCHEMA), model).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.lang_pred for r in got} == {1: "und", 2: "und", 3: "und", 4: "bb", 5: "aa", 6: "bb", None: "ru"}
    row = next(r for r in got if r.doc_id == 6)
    assert [s.lang for s in row.spans] == ["aa", "ru", "bb"]
    assert [mixed[s.start:s.end] for s in row.spans] == [WORDS["aa"], WORDS["ru"], WORDS["bb"]]
    letters = {lang: sum(c.isalpha() for c in text) for lang, text in WORDS.items()}
    assert row.score == pytest.approx(letters["bb"] / sum(letters.values()))
    # Two languages learned from one text tie everywhere: the first by name is taken.
    same = fit(spark.createDataFrame([("one text", "zz"), ("one text", "cc")], "text string, lang string"))
    assert label_languages(spark.createDataFrame([(1, "text", None, None)], SCHEMA), same).first().lang_pred == "cc"
    assert label_languages(spark.createDataFrame([(1, "text", None, None)], SCHEMA), None).first().lang_pred == "und"
    assert identify_languages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_held_out_documents_teach_nothing_and_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    hidden = docs.withColumn("text", F.when(language.held_out(), "zzz").otherwise(F.col("text"))) \
        .withColumn("lang", F.when(language.held_out(), "zz").otherwise(F.col("lang")))
    one, two = language.fit_outside_held_out(docs), language.fit_outside_held_out(hidden)
    assert one.languages == two.languages and np.array_equal(one.scores, two.scores)
    found = language.run_language_id(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null and lang_pred <> 'und'")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count() > 100
