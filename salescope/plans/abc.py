"""ABC analysis: classify products by their share of cumulative revenue.

Products are ordered by revenue (descending, then id).  A product is class A
while the running share including it is at most 70%, B up to 90%, C beyond;
the product that crosses a line gets the lower class, so a single product
with 95% of all revenue is C.  The confidence index says how far past the
70% line the running share lies: ``(running_pct - 70) / 2`` clamped to
0..100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.aggregates import MONEY, product_sales
from salescope.operators.ranking import running_total
from salescope.sources import reports, worktables
from salescope.sources.sales import CLEAN_LINES_SQL, load_clean_lines


def abc_classes(lines: DataFrame) -> DataFrame:
    """Per product: name, revenue, running revenue, running %, class, share %
    and confidence index."""
    products = worktables.cut_lineage(product_sales(lines))
    total = products.select(F.sum("revenue")).scalar()
    ranked = running_total(
        products, "revenue",
        order_cols=[F.desc("revenue"), F.asc("product_id")],
        out_col="running_revenue",
    )
    has_total = total != 0
    running_pct = F.when(has_total, F.col("running_revenue").cast("double") * 100.0 / total.cast("double"))
    share_pct = F.when(has_total, F.col("revenue").cast("double") * 100.0 / total.cast("double"))
    # Compare in decimal so that a running share of exactly 70% is class A.
    abc_class = (
        F.when(~has_total, F.lit("C"))
        .when(F.col("running_revenue") * 100 <= total * 70, F.lit("A"))
        .when(F.col("running_revenue") * 100 <= total * 90, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    confidence = F.when(
        has_total,
        F.greatest(F.lit(0.0), F.least(F.lit(100.0), (F.col("running_pct") - 70.0) / 2.0)),
    )
    return (
        ranked.select(
            "product_id", "product_name",
            F.col("revenue").cast(MONEY).alias("revenue"),
            F.col("running_revenue").cast(MONEY).alias("running_revenue"),
            running_pct.alias("running_pct"),
            abc_class.alias("abc_class"),
            share_pct.alias("share_pct"),
        )
        .withColumn("confidence", confidence)
    )


def abc_summary(classes: DataFrame) -> DataFrame:
    """Per class: product count, share of products, mean revenue share and
    mean confidence index."""
    all_products = classes.select(F.count(F.lit(1))).scalar()
    return (
        classes.groupBy("abc_class")
        .agg(F.count(F.lit(1)).alias("products"),
             F.avg("share_pct").alias("mean_share_pct"),
             F.avg("confidence").alias("mean_confidence"))
        .select("abc_class", "products",
                (F.col("products") * 100.0 / all_products).alias("product_pct"),
                "mean_share_pct", "mean_confidence")
    )


def report_folder(spark: SparkSession, lines_input: DataFrame, name: str) -> str | None:
    base = worktables.work_dir(spark)
    if base is None:
        return None
    return f"{base}/reports/{name}/{worktables.input_fingerprint(lines_input)}"


def run_abc_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC classes of every product; also written as a CSV report."""
    lines = load_clean_lines(spark, tables_dir)
    result = abc_classes(lines).select(
        "product_id", "product_name", "revenue", "running_revenue", "running_pct", "abc_class", "share_pct")
    folder = report_folder(spark, lines, "abc_analysis")
    if folder is not None:
        reports.write_csv_report(result, folder)
    return result


def run_abc_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: class and confidence index."""
    lines = load_clean_lines(spark, tables_dir)
    return abc_classes(lines).select("product_id", "revenue", "running_pct", "abc_class", "confidence")


def run_abc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = load_clean_lines(spark, tables_dir)
    return abc_summary(abc_classes(lines))


def run_abc_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ABC report as CSV and return it as read back (all strings)."""
    lines = load_clean_lines(spark, tables_dir)
    report = abc_classes(lines).select(
        F.col("product_id").cast("string").alias("product_id"),
        "product_name",
        F.col("revenue").cast("string").alias("revenue"),
        F.col("running_pct").cast("string").alias("running_pct"),
        "abc_class",
    )
    folder = report_folder(spark, lines, "abc_report_csv")
    if folder is None:
        raise RuntimeError("abc_report_csv needs a work folder (salescope.work.dir or spark.checkpoint.dir)")
    written = reports.write_csv_report(report, folder)
    return reports.read_csv_report(spark, written)


ABC_CLASSES_SQL = CLEAN_LINES_SQL + """
, products AS (
    SELECT product_id,
           arg_min(product_name, line_id) FILTER (WHERE product_name IS NOT NULL) AS product_name,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
    FROM clean_lines WHERE product_id IS NOT NULL GROUP BY product_id
),
ranked AS (
    SELECT *,
           CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_id ASC
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_revenue,
           sum(revenue) OVER () AS total
    FROM products
),
classes AS (
    SELECT product_id, product_name, revenue, running_revenue,
           CASE WHEN total <> 0 THEN CAST(running_revenue AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END AS running_pct,
           CASE WHEN total = 0 THEN 'C'
                WHEN running_revenue * 100 <= total * 70 THEN 'A'
                WHEN running_revenue * 100 <= total * 90 THEN 'B'
                ELSE 'C' END AS abc_class,
           CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END AS share_pct
    FROM ranked
),
scored AS (
    SELECT *, CASE WHEN running_pct IS NOT NULL
                   THEN greatest(0.0, least(100.0, (running_pct - 70.0) / 2.0)) END AS confidence
    FROM classes
)
"""

ABC_ANALYSIS_SQL = ABC_CLASSES_SQL + """
SELECT product_id, product_name, revenue, running_revenue, running_pct, abc_class, share_pct FROM scored
"""

ABC_CONFIDENCE_SQL = ABC_CLASSES_SQL + """
SELECT product_id, revenue, running_pct, abc_class, confidence FROM scored
"""

ABC_SUMMARY_SQL = ABC_CLASSES_SQL + """
SELECT abc_class, count(*) AS products,
       count(*) * 100.0 / (SELECT count(*) FROM scored) AS product_pct,
       avg(share_pct) AS mean_share_pct, avg(confidence) AS mean_confidence
FROM scored GROUP BY abc_class
"""
