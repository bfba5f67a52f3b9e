"""How monthly revenue changed as late and corrected exports came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.parsing import parse_plain_decimal, parse_sale_time
from salescope.operators.aggregates import MONEY
from salescope.sources import tables


def revenue_revisions(raw: DataFrame) -> DataFrame:
    """Revenue per month of sale as it was known at the end of every month.

    A version of a line counts from the month of its export until a later one
    replaces it, so each adds its revenue once and takes it off once; running
    sums over the few months give every state without looking at lines again.
    """
    month = F.trunc("exported_at", "month")
    later = F.lead(month).over(Window.partitionBy("line_id").orderBy("exported_at"))
    versions = (raw.select("line_id", "exported_at", "sales_date", "monetary_value").dropDuplicates(["line_id", "exported_at"])
                .select(F.trunc(parse_sale_time("sales_date"), "month").alias("sale_month"), month.alias("since"),
                        later.alias("until"), parse_plain_decimal("monetary_value").alias("revenue"))
                .filter("sale_month is not null and (until is null or until > since)"))
    changes = versions.select("sale_month", "revenue", F.explode(F.array(
        F.struct(F.col("since").alias("known_month"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("known_month"), F.lit(-1).alias("sign")))).alias("event"))
    sums = changes.filter("event.known_month is not null").groupBy("sale_month", "event.known_month").agg(
        F.sum("event.sign").alias("lines"), F.sum(F.col("revenue") * F.col("event.sign")).alias("revenue"))
    ends = raw.agg(F.trunc(F.min("exported_at"), "month").alias("first"), F.trunc(F.max("exported_at"), "month").alias("last"))
    known = ends.filter("first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("known_month"))
    # Months of sale times months of export: a few thousand rows.
    every = sums.select("sale_month").distinct().join(F.broadcast(known))
    upto = Window.partitionBy("sale_month").orderBy("known_month")
    states = every.join(sums, ["sale_month", "known_month"], "left").select(
        "sale_month", "known_month", F.sum(F.coalesce("lines", F.lit(0))).over(upto).alias("lines"),
        F.sum(F.coalesce("revenue", F.lit(0))).over(upto).cast(MONEY).alias("revenue"))
    before = F.when(F.lag("lines").over(upto) > 0, F.lag("revenue").over(upto))
    return states.withColumn("change", (F.col("revenue") - before).cast(MONEY)).filter("lines > 0")


def run_monthly_revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as known at the end of every later month."""
    return revenue_revisions(tables.sales_records(spark, tables_dir))


REVENUE_REVISIONS_SQL = r"""
WITH known AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(exported_at)), date_trunc('month', max(exported_at)),
                                       INTERVAL 1 MONTH)) AS DATE) AS known_month FROM sales_records
),
latest AS (
    SELECT known_month, sales_date, regexp_replace(monetary_value, '^\s+|\s+$', '', 'g') AS money
    FROM known JOIN sales_records ON exported_at < known_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY known_month, line_id ORDER BY exported_at DESC) = 1
),
dated AS (
    SELECT known_month, CAST(date_trunc('month', CASE
            WHEN regexp_full_match(sales_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sales_date, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(sales_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(sales_date, '%d/%m/%Y') END) AS DATE) AS sale_month,
        CASE WHEN regexp_full_match(money, '-?\d+(\.\d{0,2})?') THEN TRY_CAST(money AS DECIMAL(18,2)) END AS revenue
    FROM latest
),
states AS (
    SELECT sale_month, known_month, count(*) AS lines, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
    FROM dated WHERE sale_month IS NOT NULL GROUP BY sale_month, known_month
)
SELECT a.*, a.revenue - b.revenue AS change
FROM states a LEFT JOIN states b ON a.sale_month = b.sale_month AND b.known_month = a.known_month - INTERVAL 1 MONTH
"""
