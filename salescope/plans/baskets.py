"""Products bought together, by the orders that hold both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.ranking import top_k_per_group
from salescope.sources import tables
from salescope.sources.sales import CLEAN_LINES_SQL, load_clean_lines
from salescope.sources.worktables import cut_lineage


def companions(lines: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others that share most orders with it.

    Pairs are counted per order and summed in every map task before they are
    shuffled.  The largest orders hold hundreds of products, so no order makes
    more than some ten thousand pairs.
    """
    held = cut_lineage(lines.filter(F.col("product_id").isNotNull()).select("line_id", "product_id")
                       .join(orders, "line_id").select("order_id", "product_id").distinct())
    sizes = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    all_orders = held.select(F.count_distinct("order_id")).scalar()
    other = held.withColumnRenamed("product_id", "companion_id")
    together = (held.join(other, "order_id").filter("product_id <> companion_id").groupBy("product_id", "companion_id")
                .agg(F.count("*").alias("orders_together")))
    best = top_k_per_group(together, ["product_id"], [F.desc("orders_together"), F.asc("companion_id")], k)
    return (best.join(sizes, "product_id")
            .join(sizes.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("theirs")), "companion_id")
            .select("product_id", "rank", "companion_id", "orders_together",
                    (100.0 * F.col("orders_together") / F.col("orders")).alias("confidence_pct"),
                    (F.col("orders_together").cast("double") * all_orders / (F.col("orders").cast("double") * F.col("theirs")))
                    .alias("lift")))


def run_basket_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten companions of every product, with confidence and lift."""
    return companions(load_clean_lines(spark, tables_dir), tables.order_lines(spark, tables_dir))


BASKET_COMPANIONS_SQL = CLEAN_LINES_SQL + """,
held AS (
    SELECT DISTINCT order_id, product_id FROM clean_lines JOIN order_lines USING (line_id) WHERE product_id IS NOT NULL
),
sizes AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together,
           row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS rank
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT p.product_id, CAST(rank AS INTEGER) AS rank, companion_id, orders_together,
       100.0 * orders_together / a.orders AS confidence_pct,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p JOIN sizes a ON a.product_id = p.product_id JOIN sizes b ON b.product_id = companion_id WHERE rank <= 10
"""
