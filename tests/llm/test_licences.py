import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm.licences import NOTICES, RESERVED, TERM, NoticeIndex, licence_texts, scan_licences


def test_scan_skips_no_near_line():
    index = NoticeIndex()
    lines = [t for texts in NOTICES.values() for t in texts] + ["Licensed under the terms of the GNU license", "", "the",
                                                               "released under MIT license today", "x licensed under cc by y"]
    for line in lines:
        assert index.scan(f"prose\n{line}\nmore prose") == index.best(line.lower())
    assert [index.best(t.lower())[1] for t in ("Licensed under CC BY-NC 4.0.", "Released under the MIT License.")] == [
        "CC-BY-NC-4.0", "MIT"]
    assert TERM.findall("version 2.0.") == ["version", "2.0"]


def test_inheritance_from_the_nearest_directory(spark):
    mit, gpl = NOTICES["MIT"][0], "a\n" + NOTICES["GPL-3.0"][0] + "\nb"
    rows = [(1, "LICENSE", mit), (2, "a/b/COPYING.txt", gpl), (3, "a/b/c/d.py", "code"), (4, "a/x.py", None),
            (5, "a/b/own.py", "# " + NOTICES["Apache-2.0"][0]), (6, None, "code"), (7, None, mit), (8, "ab/b/y", ""),
            (8, "ab/b/y", ""), (9, "a/b/long", "word " * 50_000), (10, "a/b/LICENSE", "nothing here")]
    files = spark.createDataFrame(rows, "file_id long, path string, text string").withColumn("own", F.lit(1))
    got = scan_licences(files.withColumn("directory", F.lit("x"))).collect()
    assert len(got) == len(rows)
    assert {r.file_id: (r.licence, r.from_directory) for r in got} == {
        1: ("MIT", None), 2: ("GPL-3.0", None), 3: ("GPL-3.0", "a/b"), 4: ("MIT", ""), 5: ("Apache-2.0", None),
        6: (None, None), 7: ("MIT", None), 8: ("MIT", ""), 9: ("GPL-3.0", "a/b"), 10: ("GPL-3.0", "a/b")}
    assert scan_licences(files.limit(0)).count() == 0


def test_whole_texts_wrapped_headers_and_notices_in_long_lines():
    index, texts = NoticeIndex(), licence_texts()
    for name, (text,) in texts.items():
        assert index.scan(f"{name}\n\nCopyright (c) 2020 Somebody. All rights reserved.\n\n{text}")[1] == name
    header = "/*\n" + "".join(f" * {line}\n" for line in texts["MIT"][0].replace(", ", ",\n").splitlines()) + " */\n"
    assert index.scan(header + "int total = 0; // adds up the parts\n" * 500)[1] == "MIT"
    assert index.scan("# Licensed under the Apache\n# License, Version\n# 2.0.\nimport os\n")[1] == "Apache-2.0"
    assert index.scan("word " * 300 + "Licensed under CC BY-NC 4.0. " + "word " * 300)[1] == "CC-BY-NC-4.0"


def test_files_with_terms_of_their_own_inherit_nothing(spark):
    rows = [(1, "LICENSE", NOTICES["MIT"][0]), (2, "a.py", "# Copyright 2020 Somebody. All rights reserved.\ncode"),
            (3, "b.py", "// Released under the\n// Sunflower License.\ncode"), (4, "c.py", "SPDX-License-Identifier: Sunflower"),
            (5, "d.py", "All rights reserved. Licensed under CC BY 4.0."), (6, "e.py", "The film was released under another title."),
            (7, "in/LICENSE", "All rights reserved."), (8, "in/f.py", "code")]
    got = {r.file_id: (r.licence, r.from_directory) for r in scan_licences(
        spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("proprietary", None), 3: ("unknown", None), 4: ("unknown", None),
                   5: ("CC-BY-4.0", None), 6: ("MIT", ""), 7: ("proprietary", None), 8: ("proprietary", "in")}


def test_near_texts_are_told_apart_by_name_and_version(spark):
    index, texts = NoticeIndex(), licence_texts()
    gpl, lesser = texts["GPL-3.0"][0], texts["LGPL-2.1"][0]
    older = re.sub("(?i)version 3", "Version 1", gpl)
    affero = re.sub("(?i)gnu general public", "GNU Affero General Public", gpl)
    library = re.sub("(?i)lesser", "Library", lesser.replace("2.1", "2"))
    assert [index.scan(text) for text in (older, affero, library)] == [(None, "unknown")] * 3
    assert index.scan(gpl)[1] == "GPL-3.0" and index.scan(lesser)[1] == "LGPL-2.1"
    rows = [(1, "LICENSE", texts["MIT"][0]), (2, "in/LICENSE", "The Sunflower Terms. You may copy this with permission of its author."),
            (3, "in/a.py", "code"), (4, "b.py", "code")]
    got = {r.file_id: r.licence for r in scan_licences(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert got == {1: "MIT", 2: "unknown", 3: "unknown", 4: "MIT"}


def test_cosines_equal_a_plain_version():
    index = NoticeIndex()
    templates = [text for group in (licence_texts(), NOTICES, RESERVED) for _, each in sorted(group.items()) for text in each]
    documents = [Counter(TERM.findall(text.lower())) for text in templates]
    idf = lambda term: 1 + math.log((1 + len(documents)) / (1 + sum(term in doc for doc in documents)))
    weigh = lambda doc: {term: (1 + math.log(n)) * idf(term) for term, n in doc.items()}
    for text in ("Licensed under the MIT License, version 2.0 of it", "All rights reserved. Sunflower", templates[3][:900]):
        words = TERM.findall(text.lower())
        own = weigh(Counter(words))
        coded = np.array([index.terms.get(word, len(index.terms) + i) for i, word in enumerate(words)])
        for i, doc in enumerate(documents):
            other = weigh(doc)
            dot = sum(value * other.get(term, 0) for term, value in own.items())
            norm = math.sqrt(sum(v * v for v in own.values()) * sum(v * v for v in other.values()))
            assert index.cosine(i, coded) == pytest.approx(dot / norm, abs=2e-6)
