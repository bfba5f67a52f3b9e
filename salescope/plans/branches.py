"""Branches: monthly sales per channel, and faults in their exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.parsing import parse_plain_decimal, parse_sale_time
from salescope.operators.aggregates import MONEY
from salescope.sources import tables
from salescope.sources.sales import CLEAN_LINES_SQL, load_clean_lines


def channel_summary(lines: DataFrame) -> DataFrame:
    """Revenue, lines and distinct clients per branch, channel and month.

    Lines are summed per client first, so the walk-in account is one row per
    task and month before anything is shuffled.
    """
    keys = ["branch", "sales_origin", "month"]
    per_client = (lines.withColumn("month", F.trunc("sale_time", "month")).groupBy(*keys, "client_id")
                  .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("lines")))
    return per_client.groupBy(*keys).agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
                                         F.sum("lines").alias("lines"), F.count("client_id").alias("clients"))


def export_quality(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Faults per branch and export month; see the column names.  Repeated
    rows are counted as such and otherwise once."""
    versions = raw.groupBy("line_id", "exported_at").agg(
        F.count("*").alias("copies"), *[F.any_value(c).alias(c) for c in ("filial", "product_id")],
        *[F.max(test).alias(name) for name, test in {
            "undated": parse_sale_time("sales_date").isNull(),
            "unreadable_revenue": parse_plain_decimal("monetary_value").isNull(),
            "no_client": F.col("client_id").isNull()}.items()])
    last = raw.groupBy("line_id").agg(F.max("exported_at").alias("last"))
    known = catalog.select("product_id", F.lit(True).alias("known"))
    return (versions.join(last, "line_id").join(known, "product_id", "left")
            .groupBy(F.col("filial").alias("branch"), F.trunc("exported_at", "month").alias("export_month"))
            .agg(F.sum("copies").alias("export_rows"), F.sum(F.col("copies") - 1).alias("repeats"),
                 F.count_if(F.col("exported_at") < F.col("last")).alias("superseded"),
                 *[F.count_if(name).alias(name) for name in ("undated", "unreadable_revenue", "no_client")],
                 F.count_if(F.col("known").isNull()).alias("unknown_product")))


def run_branch_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, lines and clients per branch and sales channel."""
    return channel_summary(load_clean_lines(spark, tables_dir))


def run_export_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults in the sales exports per branch and export month."""
    return export_quality(tables.sales_records(spark, tables_dir), tables.product_catalog(spark, tables_dir))


BRANCH_CHANNEL_SQL = CLEAN_LINES_SQL + """
SELECT branch, sales_origin, CAST(date_trunc('month', sale_time) AS DATE) AS month,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue, count(*) AS lines,
       count(DISTINCT client_id) AS clients
FROM clean_lines GROUP BY ALL
"""

EXPORT_QUALITY_SQL = r"""
WITH checked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id, exported_at) AS copy,
           max(exported_at) OVER (PARTITION BY line_id) AS last,
           CASE WHEN regexp_full_match(sales_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                    THEN try_strptime(sales_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(sales_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(sales_date, '%d/%m/%Y')
           END AS sale_time,
           coalesce(regexp_full_match(regexp_replace(monetary_value, '^\s+|\s+$', '', 'g'), '-?\d+(\.\d{0,2})?'), false)
               AS readable,
           product_id IN (SELECT product_id FROM product_catalog) AS known
    FROM sales_records
)
SELECT filial AS branch, CAST(date_trunc('month', exported_at) AS DATE) AS export_month, count(*) AS export_rows,
       count(*) FILTER (copy > 1) AS repeats, count(*) FILTER (copy = 1 AND exported_at < last) AS superseded,
       count(*) FILTER (copy = 1 AND sale_time IS NULL) AS undated,
       count(*) FILTER (copy = 1 AND NOT readable) AS unreadable_revenue,
       count(*) FILTER (copy = 1 AND client_id IS NULL) AS no_client,
       count(*) FILTER (copy = 1 AND NOT coalesce(known, false)) AS unknown_product
FROM checked GROUP BY ALL
"""
