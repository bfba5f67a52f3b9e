# All names, numbers and addresses below are made up for the tests.
import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.llm.personal_data import find_personal_data, passes_luhn, redacted, standard_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    digits = lambda m: [int(c) for c in m[0] if c.isdigit()]
    luhn = lambda d: sum(x if i % 2 == 0 else (2 * x if x < 5 else 2 * x - 9) for i, x in enumerate(d[::-1])) % 10 == 0
    checks = [lambda m: True, lambda m: all(int(x) <= 255 for x in m[0].split(".")),
              lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)), lambda m: 8 <= len(digits(m)) <= 15]
    return [(k, *m.span()) for k, (p, ok) in enumerate(zip((EMAIL, IP, CARD, PHONE), checks))
            for m in p.finditer(text) if ok(m)]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text("a@.-_0 +é(", max_size=40), st.text("0125.@ -+9", max_size=60)))
def test_standard_formats_match_the_plain_patterns(text):
    assert standard_spans(text) == plain_spans(text)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_contexts_find_numbers_in_other_formats(spark):
    rows = [(i, f"Übrigens: call me on +1 (212) 555-01{i:02d} today") for i in range(20)]
    rows += [(100, "just call me on 212-555-7788 today"), (101, "the year range 2012-2034 is long"), (102, None),
             (103, ""), (104, "x" * 200_000 + " a@b.org"), (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(1)).withColumn("kind", F.lit(1))
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert got[100].spans == "phone:16:28" and got[100].n_phone == 0
    assert got[101].spans == "" and got[102].spans == "" and got[103].n_email == 0
    assert got[104].spans == "email:200001:200008"
    assert [got[104][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 0, 0, 0] and got[3].n_phone == 1
    assert got[3].base_sha256 == hashlib.sha256(got[3].spans.encode()).hexdigest()
    assert find_personal_data(docs).count() == len(rows)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_redaction_keeps_the_rest(spark):
    row = spark.sql("""select 'é a@b.org, 10.0.0.1!' text, array(named_struct('kind', 1, 'start', 11L, 'end', 19L),
                       named_struct('kind', 0, 'start', 2L, 'end', 9L)) spans""")
    assert row.select(redacted(F.col("text"), F.col("spans"))).first()[0] == "é <EMAIL>, <IP>!"


def test_contexts_in_which_most_values_are_in_other_formats(spark):
    rows = [(i, f"please call me on +1 (212) 555-01{i:02d} today") for i in range(20)]
    rows += [(100 + i, f"please call me on 212-555-77{i:02d} today") for i in range(40)]
    rows += [(200 + i, f"log in from host 10.0.0.{i} now") for i in range(10)]
    rows += [(300 + i, f"log in from host 2001:db8::{i:x} now") for i in range(20)]
    rows += [(400 + i, f"we met at +1 (212) 555-02{i:02d} sharp") for i in range(10)]
    rows += [(500 + i, f"we met at 2021-03-{i:02d} sharp") for i in range(10, 30)] + [(600, "we met at 212-555-7799 sharp")]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[100 + i] for i in range(40)} == {"phone:18:30"}
    assert {got[300 + i].split(":")[0] for i in range(20)} == {"ip"}
    assert {got[i] for i in [*range(510, 530), 600]} == {""}


def test_failed_check_digits_speak_against_a_context(spark):
    numbers = [f"41111111111{i:05d}" for i in range(100)]
    rows = [(i, f"order number {n} shipped") for i, n in enumerate(numbers)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {numbers[r.doc_id] for r in got if r.spans} == {n for n in numbers if passes_luhn(n)}


def test_order_numbers_in_a_phone_numbers_place_stay(spark):
    rows = [(i, f"please note the number +1 (212) 555-01{i:02d} today") for i in range(60)]
    rows += [(100 + i, f"please note the number {4482000 + 37 * i} today") for i in range(200)]
    rows += [(400, "please note the number 212-555-7799 today")]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[100 + i] for i in range(200)} == {""}
    assert all(got[i] for i in range(60)) and got[400] == "phone:23:35"
