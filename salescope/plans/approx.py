"""Approximate dashboard aggregates over the full history.

Distinct buyers use HyperLogLog++ (``approx_count_distinct``) and revenue
quantiles use Greenwald-Khanna summaries (``percentile_approx``): both are
mergeable sketches with a bounded size per group, so a product with a third
of all lines costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources.sales import CLEAN_LINES_SQL, load_clean_lines

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# stated 5% bound on nearly every row.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("product_id").isNotNull())
            .groupBy("product_id", F.trunc(F.to_date("sale_time"), "month").alias("month"))
            .agg(F.approx_count_distinct("client_id", DISTINCT_RSD).alias("buyers"),
                 F.count(F.lit(1)).alias("lines")))


def run_approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buying clients per product and month, approximately."""
    return approx_distinct_buyers(load_clean_lines(spark, tables_dir))


def approx_revenue_quantiles(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.percentile_approx("revenue", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
            .select("product_id", "lines",
                    F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p90")))


def run_approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of line revenue per product, approximately."""
    return approx_revenue_quantiles(load_clean_lines(spark, tables_dir))


# Exact counterparts, for checking the approximations.
EXACT_DISTINCT_BUYERS_SQL = CLEAN_LINES_SQL + """
SELECT product_id, CAST(date_trunc('month', sale_time) AS DATE) AS month,
       count(DISTINCT client_id) AS buyers, count(*) AS lines
FROM clean_lines WHERE product_id IS NOT NULL GROUP BY ALL
"""

EXACT_REVENUE_QUANTILES_SQL = CLEAN_LINES_SQL + """
SELECT product_id, count(*) AS lines,
       list(revenue ORDER BY revenue) AS sorted_revenue
FROM clean_lines WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY product_id
"""
