"""Product families: ABC classes inside each family and clients' preferences.

Families differ in price level, so a product can matter to its family and
still be small in the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators.aggregates import MONEY, product_sales
from salescope.sources import tables
from salescope.sources.sales import CLEAN_LINES_SQL, load_clean_lines


def family_abc(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """ABC classes of products by running revenue within their family.

    One window task per family orders its products, which are few next to the
    lines that were summed for them.
    """
    sold = product_sales(lines).join(catalog.select("product_id", "family"), "product_id", "left")
    whole = Window.partitionBy("family")
    upto = whole.orderBy(F.desc("revenue"), "product_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = sold.withColumn("total", F.sum("revenue").over(whole)).withColumn("running", F.sum("revenue").over(upto))
    some = F.col("total") != 0
    percent = lambda part: F.when(some, F.col(part).cast("double") * 100.0 / F.col("total").cast("double"))
    return summed.select(
        "family", "product_id", "product_name", F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("running").cast(MONEY).alias("running_revenue"), percent("running").alias("running_pct"),
        F.when(some & (percent("running") <= 70), "A").when(some & (percent("running") <= 90), "B").otherwise("C")
        .alias("abc_class"), percent("revenue").alias("share_pct"))


def family_affinity(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each client's lines, revenue and revenue share per family.  Shares are
    of the families with positive revenue; the others have share 0."""
    bought = (lines.filter(F.col("client_id").isNotNull()).groupBy("client_id", "product_id")
              .agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
              .join(catalog.select("product_id", "family"), "product_id", "left").groupBy("client_id", "family")
              .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))
    gain = F.greatest(F.col("revenue"), F.lit(0)).cast("double")
    total = F.sum(gain).over(Window.partitionBy("client_id"))
    return bought.withColumn("share_pct", F.when(total > 0, 100.0 * gain / total))


def run_family_abc_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC classes within each product family."""
    return family_abc(load_clean_lines(spark, tables_dir), tables.product_catalog(spark, tables_dir))


def run_client_family_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients' revenue shares per product family."""
    return family_affinity(load_clean_lines(spark, tables_dir), tables.product_catalog(spark, tables_dir))


FAMILY_ABC_SQL = CLEAN_LINES_SQL + """,
sold AS (
    SELECT product_id, arg_min(product_name, line_id) FILTER (product_name IS NOT NULL) AS product_name,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
    FROM clean_lines WHERE product_id IS NOT NULL GROUP BY product_id
),
summed AS (
    SELECT family, sold.*, sum(revenue) OVER (PARTITION BY family) AS total,
           sum(revenue) OVER (PARTITION BY family ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS running
    FROM sold LEFT JOIN (SELECT product_id, family FROM product_catalog) USING (product_id)
)
SELECT family, product_id, product_name, revenue, running AS running_revenue,
       CASE WHEN total <> 0 THEN running::DOUBLE * 100 / total::DOUBLE END AS running_pct,
       CASE WHEN total <> 0 AND running::DOUBLE * 100 / total::DOUBLE <= 70 THEN 'A'
            WHEN total <> 0 AND running::DOUBLE * 100 / total::DOUBLE <= 90 THEN 'B' ELSE 'C' END AS abc_class,
       CASE WHEN total <> 0 THEN revenue::DOUBLE * 100 / total::DOUBLE END AS share_pct
FROM summed
"""

CLIENT_FAMILY_AFFINITY_SQL = CLEAN_LINES_SQL + """,
bought AS (
    SELECT client_id, family, count(*) AS lines, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
    FROM clean_lines LEFT JOIN (SELECT product_id, family FROM product_catalog) USING (product_id)
    WHERE client_id IS NOT NULL GROUP BY client_id, family
)
SELECT *, 100 * greatest(revenue, 0)::DOUBLE
          / nullif(sum(greatest(revenue, 0)::DOUBLE) OVER (PARTITION BY client_id), 0) AS share_pct
FROM bought
"""
