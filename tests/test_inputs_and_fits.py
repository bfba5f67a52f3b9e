"""Results follow their input, and fits reach what they aim for."""

import datetime as dt
import itertools
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salescope.operators.aggregates import rfm_as_of
from salescope.operators.kmeans import best_intervals, fit_kmeans_1d
from salescope.operators.scores import churn_score
from salescope.plans import abc, segments
from salescope.sources.sales import clean_lines, latest_versions, load_clean_lines, repeated_lines
from salescope.streaming.exports import ExportStream
from tests.test_laws import raw_frame


def squared_error(x, n, centroids):
    return float((n * np.min((x[:, None] - np.array(centroids)) ** 2, axis=1)).sum())


def test_best_intervals_match_trying_all_cuts():
    draw = np.random.default_rng(4)
    for _ in range(40):
        x, n = np.sort(draw.exponential(5, 9)), draw.integers(1, 9, 9).astype(float)
        for k in (1, 2, 3, 4, 12):
            want = min(squared_error(x, n, [np.average(x[a:b], weights=n[a:b]) for a, b in zip((0, *cut), (*cut, 9))])
                       for cut in itertools.combinations(range(1, 9), min(k, 9) - 1))
            assert squared_error(x, n, best_intervals(x, n, k)) == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("entity", ["client", "product", "churn"])
def test_segments_are_cut_near_the_optimum(spark, sf001, entity):
    lines = load_clean_lines(spark, sf001)
    if entity == "churn":
        scored, col, k = churn_score(rfm_as_of(lines, "2024-07-01")), "churn_score", 4
    else:
        job, k = {"client": (segments.client_segments, 8), "product": (segments.product_segments, 10)}[entity]
        scored, col = job(lines), "rfm_score"
    values = np.array([float(r[0]) for r in scored.select(col).filter(F.col(col).isNotNull()).collect()])
    x, n = np.unique(values, return_counts=True)
    best = squared_error(x, n, best_intervals(x, n.astype(float), k))
    assert squared_error(x, n, fit_kmeans_1d(scored, col, k).values) <= 1.05 * best + 1e-9


def test_a_replaced_table_gives_new_results(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = (1, "c", 1, " bolt ", "2024-01-01 10:00:00", "5.00", dt.datetime(2024, 1, 2))
    path = os.path.join(folder, "sales_records.parquet")
    for money in ("5.00", "123456.00"):
        pq.write_table(raw_frame(spark, [row[:5] + (money,) + row[6:]]).toArrow(), path)
        assert [str(r.revenue) for r in abc.run_abc_analysis(spark, folder).collect()] == [money]


def test_csv_report_keeps_names_byte_for_byte(spark, sf001):
    want = {r.product_id: r.product_name for r in abc.run_abc_analysis(spark, sf001).collect()}
    got = {int(r.product_id): r.product_name for r in abc.run_abc_report_csv(spark, sf001).collect()}
    assert any(name and name != name.strip() for name in want.values())
    assert got == want


@pytest.mark.parametrize("new_client", ["B", None])
def test_activity_follows_a_line_to_another_client(spark, new_client):
    day = lambda n: dt.datetime(2024, 1, n)
    line = lambda i, client, money, exported: (i, client, 1, "bolt", "2024-01-01 10:00:00", money, day(exported))
    batches = [[line(1, "A", "10.00", 2), line(2, "A", "2.00", 2)], [line(1, new_client, "10.00", 3)], [line(3, "A", "4.00", 4)]]
    stream = ExportStream(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for number, rows in enumerate(batches):
        stream.apply_batch(raw_frame(spark, rows), number)
    every = clean_lines(raw_frame(spark, [row for rows in batches for row in rows]))
    want = {r.client_id: (r.n, r.money) for r in every.filter("client_id is not null").groupBy("client_id").agg(
        F.count("*").alias("n"), F.sum("revenue").alias("money")).collect()}
    assert {r.client_id: (r.frequency, r.monetary) for r in stream.client_activity().collect()} == want


def test_first_and_last_sales_follow_corrections(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    line = lambda i, client, sold, exported: (i, client, 1, "bolt", f"2024-01-{sold:02d} 10:00:00", "1.00", day(exported))
    batches = [[line(i, "A", i, 10) for i in range(1, 6)] + [line(9, "B", 3, 10)],
               [line(1, "A", 4, 11), line(5, "B", 2, 11), line(9, "B", 3, 9)], [line(9, "A", 8, 12), line(5, "A", 2, 12)]]
    stream = ExportStream(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for number, rows in enumerate(batches):
        stream.apply_batch(raw_frame(spark, rows), number)
        every = clean_lines(raw_frame(spark, [row for rows in batches[:number + 1] for row in rows]))
        want = {tuple(r) for r in every.groupBy("client_id").agg(F.min("sale_time"), F.max("sale_time"), F.count("*")).collect()}
        assert {tuple(r)[:4] for r in stream.client_activity().collect()} == want


def test_lines_without_corrections_are_read_without_a_shuffle(spark):
    stream = ExportStream(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stream.apply_batch(raw_frame(spark, [(1, "A", 1, "bolt", "2024-01-01 10:00:00", "1.00", dt.datetime(2024, 1, 2))]), 0)
    lines = stream.clean_lines()
    assert lines.count() == 1
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_lines_are_moved(spark):
    days = [dt.datetime(2024, 1, day) for day in range(1, 4)]
    lines = [(line, days[0], f"first {line}") for line in (5, 3, 9, 1, 7, 2, 8)]
    lines += [(3, days[2], "last 3"), (3, days[1], "second 3"), (9, days[1], "last 9"), (9, days[1], "last 9")]
    raw = spark.createDataFrame(lines, "line_id long, exported_at timestamp_ntz, product_name string").coalesce(1)
    found = [(r.line_id, r.product_name) for r in latest_versions(raw).collect()]
    assert found[:5] == [(line, f"first {line}") for line in (5, 1, 7, 2, 8)]
    assert sorted(found[5:]) == [(3, "last 3"), (9, "last 9")]
    held = spark.createDataFrame([(3, days[2]), (9, days[0]), (5, days[0])], "line_id long, exported_at timestamp_ntz")
    newer = latest_versions(raw, repeated_lines(raw, held)).collect()
    assert {(r.line_id, r.product_name) for r in newer} == {(line, f"first {line}") for line in (1, 7, 2, 8)} | {(9, "last 9")}
    assert len(newer) == 5


def test_ingested_lines_are_not_compared_again(spark, sf0001, monkeypatch):
    lines = load_clean_lines(spark, sf0001).count()
    monkeypatch.setattr("salescope.sources.sales.repeated_lines", lambda *_: pytest.fail("the exports were read again"))
    assert load_clean_lines(spark, sf0001).count() == lines
