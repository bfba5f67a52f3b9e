"""Hand-built edge cases and laws for the analyses SQL cannot state exactly."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.functions.parsing import parse_plain_decimal, parse_sale_time
from salescope.operators.aggregates import entity_rfm, rfm_as_of
from salescope.operators.ranking import dense_codes
from salescope.operators.scores import churn_score, rfm_score
from salescope.plans import abc, segments
from salescope.sources import reports, tables
from salescope.sources.sales import clean_lines, quarantined_lines
from salescope.streaming.exports import ExportStream
from tests.conftest import tables_dir

RAW_COLUMNS = [f.name for f in tables.SALES_RECORDS_SCHEMA.fields]


def raw_frame(spark, rows):
    """Raw export rows from (line_id, client, product, name, date text, money text, exported_at)."""
    full = []
    for line_id, client, product, name, date_text, money, exported in rows:
        full.append((line_id, client, product, name, date_text, money, None, "0", 1.0, 10.0, None, None,
                     None, "STORE", "01", exported))
    return spark.createDataFrame(full, tables.SALES_RECORDS_SCHEMA)


T0 = dt.datetime(2024, 5, 1, 9, 0, 0)


def test_parsing_rules(spark):
    df = spark.createDataFrame(
        [("2024-01-02 03:04:05", "12.50"), ("03/02/2024", "-7"), ("31/02/2023", "1.234,50"),
         ("2024-01-02", "abc"), ("TBD", " 4.5 "), (None, "N/A"), ("", "1.")], "d string, m string")
    got = df.select(parse_sale_time("d").alias("t"), parse_plain_decimal("m").alias("v")).collect()
    assert got[0].t == dt.datetime(2024, 1, 2, 3, 4, 5) and got[0].v == Decimal("12.50")
    assert got[1].t == dt.datetime(2024, 2, 3) and got[1].v == Decimal("-7.00")
    assert got[2].t is None and got[2].v is None
    assert got[3].t is None and got[3].v is None
    assert got[4].t is None and got[4].v == Decimal("4.50")
    assert got[5].t is None and got[5].v is None
    assert got[6].v == Decimal("1.00")


def test_latest_version_wins_and_undated_go_to_quarantine(spark):
    rows = [
        (1, "c1", 10, "bolt", "2024-01-01 10:00:00", "40.00", T0),
        (1, "c1", 10, "bolt", "2024-01-01 10:00:00", "40.00", T0),           # a plain repeat
        (1, "c1", 10, "bolt", "2024-01-01 10:00:00", "35.00", T0 + dt.timedelta(days=30)),  # correction
        (2, "c2", 11, "nut", "not-a-date", "5.00", T0),
        (3, "c2", 11, "nut", "2024-02-01 00:00:00", "5.00", T0),
        (3, "c2", 11, "nut", "TBD", "6.00", T0 + dt.timedelta(days=1)),      # corrected into an undated line
    ]
    raw = raw_frame(spark, rows)
    clean = {r.line_id: r for r in clean_lines(raw).collect()}
    assert set(clean) == {1}
    assert clean[1].revenue == Decimal("35.00")
    quarantine = {r.line_id: r.reason for r in quarantined_lines(raw).collect()}
    assert set(quarantine) == {2, 3}


def test_tiny_sales_rfm_and_churn(spark):
    # The small hand-checkable table: three clients, three products, one undated line.
    rows = [
        (1, "c1", 1, "bolt", "2024-01-01 00:00:00", "40.00", T0),
        (2, "c1", 2, "nut", "2024-04-09 00:00:00", "20.00", T0),
        (3, "c2", 1, "bolt", "2024-03-31 00:00:00", "10.00", T0),
        (4, "c2", 1, "bolt", "2024-04-10 00:00:00", "20.00", T0),
        (5, "c3", 3, "gear", "2024-01-11 00:00:00", "10.00", T0),
        (6, "c3", 2, "nut", "not-a-date", "99.00", T0),
    ]
    lines = clean_lines(raw_frame(spark, rows))
    scored = {r.client_id: r for r in rfm_score(entity_rfm(lines, "client_id")).collect()}
    assert (scored["c1"].recency, scored["c1"].frequency, scored["c1"].monetary) == (2, 2, Decimal("60.00"))
    assert scored["c3"].recency == 91
    assert scored["c1"].rfm_score == pytest.approx(67.037037, abs=1e-5)
    assert scored["c2"].rfm_score == pytest.approx(46.666667, abs=1e-5)
    assert scored["c3"].rfm_score == pytest.approx(33.333333, abs=1e-5)
    churn = {r.client_id: r for r in churn_score(rfm_as_of(lines, "2024-04-20 00:00:00")).collect()}
    assert churn["c1"].recency == 11 and churn["c3"].recency == 100
    assert churn["c1"].churn_score == pytest.approx(0.221667, abs=1e-5)
    assert churn["c3"].churn_score == pytest.approx(0.75, abs=1e-9)
    assert churn["c2"].churn_index == pytest.approx(0.107527, abs=1e-5)
    classes = {r.product_id: r for r in abc.abc_classes(lines).collect()}
    assert [classes[p].abc_class for p in (1, 2, 3)] == ["A", "B", "C"]
    assert classes[2].confidence == pytest.approx(10.0) and classes[3].confidence == pytest.approx(15.0)


def test_one_dominant_product_is_class_c(spark):
    rows = [(1, "c1", 1, "big", "2024-01-01 00:00:00", "95.00", T0),
            (2, "c1", 2, "small", "2024-01-01 00:00:00", "5.00", T0)]
    classes = {r.product_id: r.abc_class for r in abc.abc_classes(clean_lines(raw_frame(spark, rows))).collect()}
    assert classes == {1: "C", 2: "C"}


def test_codes_sort_numbers_as_numbers(spark):
    df = spark.createDataFrame([(10,), (2,), (2,), (None,)], "product_id long")
    codes = {r.product_id: r.code for r in dense_codes(df, "product_id").collect()}
    assert codes == {2: 0, 10: 1}


def test_segment_names_follow_centroid_rank(spark):
    d = tables_dir("sf0.001")
    seg = segments.run_client_segments(spark, d).toPandas()
    means = seg.groupby("segment").rfm_score.mean().sort_values(ascending=False)
    order = [n for n in segments.CLIENT_SEGMENTS if n in set(seg.segment)]
    assert list(means.index) == order
    assert seg.confidence.between(0, 100).all()
    tiers = segments.run_churn_tier_intervals(spark, d).toPandas().set_index("tier")
    present = [t for t in segments.CHURN_TIERS if t in tiers.index]
    for a, b in zip(present, present[1:]):
        assert tiers.loc[b, "min_score"] > tiers.loc[a, "max_score"]


def test_silhouette_equals_all_pairs(spark):
    d = tables_dir("sf0.001")
    sil = segments.run_churn_silhouette(spark, d).toPandas()
    tiers = segments.run_churn_tiers(spark, d).toPandas().merge(sil, on=["client_id", "tier"])
    x, lab = tiers.churn_score.to_numpy(), tiers.tier.to_numpy()
    dist = np.abs(x[:, None] - x[None, :])
    for i in range(len(x)):
        same = lab == lab[i]
        if same.sum() <= 1:
            want = 0.0
        else:
            a = dist[i, same].sum() / (same.sum() - 1)
            b = min(dist[i, lab == u].mean() for u in set(lab) if u != lab[i])
            want = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
        assert tiers.silhouette[i] == pytest.approx(want, abs=1e-9)


def test_csv_report_round_trip(spark):
    # Made-up product names with the characters that break naive CSV.
    names = ['Bolt, "heavy" 10 mm', "Café Señor – ±2%", "line\nbreak", "plain"]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "product_id string, product_name string")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    written = reports.write_csv_report(df, folder)
    back = {r.product_id: r.product_name for r in reports.read_csv_report(spark, written).collect()}
    assert back == {str(i): n for i, n in enumerate(names)}


def test_export_stream_restart_matches_batch(spark):
    """Exports split by export time arrive in two runs of the stream; the
    result equals one batch ingest of all exports."""
    d = tables_dir("sf0.001")
    raw = tables.sales_records(spark, d)
    bounds = raw.select(F.percentile_approx(F.unix_micros(F.col("exported_at").cast("timestamp")),
                                            [0.25, 0.5, 0.75], 1000)).first()[0]
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "exports")
    micros = F.unix_micros(F.col("exported_at").cast("timestamp"))
    parts = [raw.filter(micros <= bounds[0]),
             raw.filter((micros > bounds[0]) & (micros <= bounds[1])),
             raw.filter((micros > bounds[1]) & (micros <= bounds[2])),
             raw.filter(micros > bounds[2])]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{folder}/day={i}")
    first = ExportStream(spark, folder)
    first.run(max_files_per_trigger=1)
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{folder}/day={i}")
    resumed = ExportStream(spark, folder)
    resumed.run(max_files_per_trigger=1)
    streamed = {r.line_id: (r.revenue, r.sale_time) for r in resumed.clean_lines().collect()}
    batch = {r.line_id: (r.revenue, r.sale_time) for r in clean_lines(raw).collect()}
    assert streamed == batch
    daily = {(r.product_id, r.sale_day): (r.revenue, r.lines) for r in resumed.daily_revenue().collect()}
    want = (clean_lines(raw).filter(F.col("product_id").isNotNull())
            .groupBy("product_id", F.to_date("sale_time").alias("sale_day"))
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("lines")).collect())
    assert daily == {(r.product_id, r.sale_day): (r.revenue, r.lines) for r in want}


def test_day_counts_ignore_the_session_time_zone(spark):
    from salescope.functions.dates import whole_days

    df = spark.createDataFrame([("2024-03-09 23:30:00", "2024-03-11 00:00:00"), ("2024-01-01 23:00:00", "2024-01-02 01:00:00")],
                               "a string, b string")
    expr = whole_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("d")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_dst_zone = [r.d for r in df.select(expr).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_dst_zone == [1, 0]


def test_csv_export_reads_into_clean_lines(spark):
    from salescope.sources.sales import clean_lines_from_csv

    # A made-up export in the shop system's format, with a quoted name and a day-first date.
    text = (
        "Client_ID,Product_ID,Product_Name,Sales_Date,Monetary_Value,Brand_Name,Qtd\n"
        'c1,1,"Bolt, ""heavy""",2024-01-01 10:00:00,40.00,north,4\n'
        "c2,2,nut,03/02/2024,20.00,,2\n"
        "c3,3,gear,not-a-date,99.00,south,9\n"
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as handle:
        handle.write(text)
    lines = {r.client_id: r for r in clean_lines_from_csv(spark, folder).collect()}
    assert set(lines) == {"c1", "c2"}
    assert lines["c1"].product_name == 'Bolt, "heavy"'
    assert lines["c2"].sale_time == dt.datetime(2024, 2, 3)
    assert lines["c1"].revenue == Decimal("40.00") and lines["c1"].quantity == 4.0


def test_reapplying_an_export_batch_changes_nothing(spark):
    d = tables_dir("sf0.001")
    raw = tables.sales_records(spark, d)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "exports")
    raw.coalesce(1).write.parquet(folder)
    stream = ExportStream(spark, folder)
    stream.run()
    before = sorted(stream.client_activity().collect())
    daily_before = sorted(stream.daily_revenue().collect())
    stream.apply_batch(raw, 0)
    assert sorted(stream.client_activity().collect()) == before
    assert sorted(stream.daily_revenue().collect()) == daily_before
