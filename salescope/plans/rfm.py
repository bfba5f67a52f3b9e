"""Recency-frequency-monetary tables for clients and products.

Two kinds of recency are used.  RFM tables count whole days from an entity's
last sale to an anchor, the day after the latest sale in the data, so they
describe the data as exported.  ``as of`` tables count from a given instant
(default 2024-10-01), as churn scoring does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.scaling import minmax_scale, standard_scale
from salescope.operators.aggregates import (
    DEFAULT_AS_OF, entity_rfm, interaction_sum, rfm_as_of,
)
from salescope.operators.scores import churn_score, rfm_score
from salescope.sources.sales import CLEAN_LINES_SQL, load_clean_lines


def run_client_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: recency to the anchor, line count and summed revenue."""
    return entity_rfm(load_clean_lines(spark, tables_dir), "client_id")


def run_product_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: recency to the anchor, line count and summed revenue."""
    return entity_rfm(load_clean_lines(spark, tables_dir), "product_id")


def run_client_rfm_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per client as of an instant: least line age, line count, revenue,
    churn index and the 90-day inactivity flag."""
    return rfm_as_of(load_clean_lines(spark, tables_dir), as_of)


def run_minmax_scaled_rfm(spark: SparkSession, tables_dir: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Client recency, frequency and monetary value min-max scaled to [lo, hi]."""
    rfm = entity_rfm(load_clean_lines(spark, tables_dir), "client_id")
    return minmax_scale(rfm, ["recency", "frequency", "monetary"], lo, hi).select(
        "client_id", "recency", "frequency", "monetary")


def run_standard_scaled_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client recency, frequency and monetary value standardised (population sigma)."""
    rfm = entity_rfm(load_clean_lines(spark, tables_dir), "client_id")
    return standard_scale(rfm, ["recency", "frequency", "monetary"]).select(
        "client_id", "recency", "frequency", "monetary")


def client_scorecard(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per client: RFM values and score, inactivity, churn score and
    index as of ``as_of``, and the product with the highest spend."""
    rfm = rfm_score(entity_rfm(lines, "client_id"))
    churn = churn_score(rfm_as_of(lines, as_of)).select(
        "client_id", F.col("recency").alias("age_days"), "churn_score", "churn_index")
    spend = interaction_sum(lines)
    top = spend.groupBy("client_id").agg(
        # Highest spend first, then the lowest id: order by (spend, -id).
        F.max_by("product_id", F.struct(F.col("value"), -F.col("product_id"))).alias("top_product_id"))
    return (
        rfm.join(churn, "client_id")
        .join(top, "client_id", "left")
        .select("client_id", "recency", "frequency", "monetary", "rfm_score",
                (F.col("recency") > 90).alias("inactive"),
                "age_days", "churn_score", "churn_index", "top_product_id")
    )


def run_client_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_scorecard(load_clean_lines(spark, tables_dir))


ENTITY_RFM_SQL = CLEAN_LINES_SQL + """
, anchor AS (SELECT max(sale_time) + INTERVAL 1 DAY AS anchor FROM clean_lines)
"""

CLIENT_RFM_SQL = ENTITY_RFM_SQL + """
, client_rfm AS (
    SELECT client_id,
           CAST(floor(date_diff('microsecond', max(sale_time), (SELECT anchor FROM anchor)) / 86400000000.0) AS BIGINT) AS recency,
           count(*) AS frequency,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS monetary
    FROM clean_lines WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT * FROM client_rfm
"""

PRODUCT_RFM_SQL = ENTITY_RFM_SQL + """
SELECT product_id,
       CAST(floor(date_diff('microsecond', max(sale_time), (SELECT anchor FROM anchor)) / 86400000000.0) AS BIGINT) AS recency,
       count(*) AS frequency,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS monetary
FROM clean_lines WHERE product_id IS NOT NULL GROUP BY product_id
"""

CLIENT_RFM_AS_OF_SQL = CLEAN_LINES_SQL + """
, per_client AS (
    SELECT client_id,
           CAST(floor(date_diff('microsecond', max(sale_time), TIMESTAMP '2024-10-01 00:00:00') / 86400000000.0) AS BIGINT) AS recency,
           count(*) AS frequency,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS monetary
    FROM clean_lines WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT client_id, recency, frequency, monetary,
       CASE WHEN monetary <> -1 THEN recency / ((frequency + 1.0) * (CAST(monetary AS DOUBLE) + 1.0)) END AS churn_index,
       CASE WHEN recency > 90 THEN 1 ELSE 0 END AS inactive
FROM per_client
"""

MINMAX_SCALED_RFM_SQL = CLIENT_RFM_SQL.replace("SELECT * FROM client_rfm", """
, stats AS (
    SELECT min(recency) AS r0, max(recency) AS r1, min(frequency) AS f0, max(frequency) AS f1,
           CAST(min(monetary) AS DOUBLE) AS m0, CAST(max(monetary) AS DOUBLE) AS m1 FROM client_rfm
)
SELECT client_id,
       CASE WHEN r1 > r0 THEN (recency - r0) / CAST(r1 - r0 AS DOUBLE) ELSE 0.0 END AS recency,
       CASE WHEN f1 > f0 THEN (frequency - f0) / CAST(f1 - f0 AS DOUBLE) ELSE 0.0 END AS frequency,
       CASE WHEN m1 > m0 THEN (CAST(monetary AS DOUBLE) - m0) / (m1 - m0) ELSE 0.0 END AS monetary
FROM client_rfm, stats
""")

STANDARD_SCALED_RFM_SQL = CLIENT_RFM_SQL.replace("SELECT * FROM client_rfm", """
, stats AS (
    SELECT avg(recency) AS rm, stddev_pop(recency) AS rs, avg(frequency) AS fm, stddev_pop(frequency) AS fs,
           avg(CAST(monetary AS DOUBLE)) AS mm, stddev_pop(CAST(monetary AS DOUBLE)) AS ms FROM client_rfm
)
SELECT client_id,
       CASE WHEN rs > 0 THEN (recency - rm) / rs ELSE 0.0 END AS recency,
       CASE WHEN fs > 0 THEN (frequency - fm) / fs ELSE 0.0 END AS frequency,
       CASE WHEN ms > 0 THEN (CAST(monetary AS DOUBLE) - mm) / ms ELSE 0.0 END AS monetary
FROM client_rfm, stats
""")

CLIENT_SCORECARD_SQL = CLIENT_RFM_SQL.replace("SELECT * FROM client_rfm", """
, stats AS (
    SELECT min(recency) AS r0, max(recency) AS r1, min(frequency) AS f0, max(frequency) AS f1,
           CAST(min(monetary) AS DOUBLE) AS m0, CAST(max(monetary) AS DOUBLE) AS m1 FROM client_rfm
),
as_of AS (
    SELECT client_id,
           CAST(floor(date_diff('microsecond', max(sale_time), TIMESTAMP '2024-10-01 00:00:00') / 86400000000.0) AS BIGINT) AS age_days
    FROM clean_lines WHERE client_id IS NOT NULL GROUP BY client_id
),
max_age AS (SELECT max(age_days) AS a1 FROM as_of),
spend AS (
    SELECT client_id, product_id, sum(revenue) AS value,
           row_number() OVER (PARTITION BY client_id ORDER BY coalesce(sum(revenue), 0) DESC, product_id) AS rn
    FROM clean_lines WHERE client_id IS NOT NULL AND product_id IS NOT NULL GROUP BY client_id, product_id
)
SELECT c.client_id, c.recency, c.frequency, c.monetary,
       100.0 * ((CASE WHEN r1 > r0 THEN (c.recency - r0) / CAST(r1 - r0 AS DOUBLE) ELSE 0.0 END)
              + (CASE WHEN f1 > f0 THEN (c.frequency - f0) / CAST(f1 - f0 AS DOUBLE) ELSE 0.0 END)
              + (CASE WHEN m1 > m0 THEN (CAST(c.monetary AS DOUBLE) - m0) / (m1 - m0) ELSE 0.0 END)) / 3.0 AS rfm_score,
       c.recency > 90 AS inactive,
       a.age_days,
       CASE WHEN a1 <> 0 THEN (1.0 / (1 + c.frequency) + a.age_days / CAST(a1 AS DOUBLE)) / 2.0
            ELSE 1.0 / (1 + c.frequency) END AS churn_score,
       CASE WHEN c.monetary <> -1 THEN a.age_days / ((c.frequency + 1.0) * (CAST(c.monetary AS DOUBLE) + 1.0)) END AS churn_index,
       s.product_id AS top_product_id
FROM client_rfm c CROSS JOIN stats CROSS JOIN max_age
JOIN as_of a USING (client_id)
LEFT JOIN spend s ON s.client_id = c.client_id AND s.rn = 1
""")
