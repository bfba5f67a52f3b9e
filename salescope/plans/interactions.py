"""Product tables, client × product interaction tables, codes and splits.

The interaction matrix is never materialised densely: it is the long table
of (client, product, value) cells that exist, and absent cells are 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.hashing import unit_hash, unit_hash_sql
from salescope.operators import aggregates as agg
from salescope.operators.ranking import dense_codes, top_k_per_group
from salescope.sources.sales import CLEAN_LINES_SQL, load_clean_lines

DEFAULT_SEED = 42
VALIDATION_SEED = 43


def run_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: first name, summed revenue and line count."""
    return agg.product_sales(load_clean_lines(spark, tables_dir))


def run_interaction_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed revenue and line count per (client, product)."""
    return agg.interaction_sum(load_clean_lines(spark, tables_dir))


def run_interaction_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line revenue per (client, product)."""
    return agg.interaction_mean(load_clean_lines(spark, tables_dir))


def run_interaction_vectors(spark: SparkSession, tables_dir: str, orientation: str = "client") -> DataFrame:
    """Sparse interaction rows per client (or per product)."""
    return agg.interaction_vectors(load_clean_lines(spark, tables_dir), orientation)


def run_entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.entity_counts(load_clean_lines(spark, tables_dir))


def run_product_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display name per product id, from its last named line."""
    return agg.product_name_map(load_clean_lines(spark, tables_dir))


def run_resolve_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product name to the id on its first line."""
    return agg.resolve_product_names(load_clean_lines(spark, tables_dir))


def client_top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each client's k products with the highest summed spend."""
    spend = agg.interaction_sum(lines).select("client_id", "product_id", F.col("value").alias("spend"))
    return top_k_per_group(spend, ["client_id"], [F.desc("spend"), F.asc("product_id")], k).select(
        "client_id", F.col("rank").cast("int").alias("rank"), "product_id", "spend")


def run_client_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_top_products(load_clean_lines(spark, tables_dir))


def observed_interactions(lines: DataFrame) -> DataFrame:
    """Pairs observed for training (net value not 0) with their relevance
    for recall (net value positive).  A fully refunded purchase is absent."""
    cells = (
        lines.filter(F.col("client_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("client_id", "product_id")
        .agg(F.sum("revenue").cast(agg.MONEY).alias("value"))
    )
    return cells.filter(F.col("value") != 0).withColumn("relevant", F.col("value") > 0)


def run_observed_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observed_interactions(load_clean_lines(spark, tables_dir))


def entity_codes(lines: DataFrame, kind: str) -> DataFrame:
    """Dense codes 0..n-1 in sorted value order: clients sorted as text by
    code point, products sorted as numbers."""
    key = {"client": "client_id", "product": "product_id"}[kind]
    coded = dense_codes(lines, key)
    return coded.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("value"), "code")


def run_entity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client and product dictionaries, both in one table keyed by kind."""
    lines = load_clean_lines(spark, tables_dir)
    return entity_codes(lines, "client").unionByName(entity_codes(lines, "product"))


def pair_values(lines: DataFrame) -> DataFrame:
    return agg.interaction_sum(lines).select("client_id", "product_id", "value")


def hash_split(df: DataFrame, seed: int, fraction: float, keys: list[str], out_col: str) -> DataFrame:
    """Flags a seeded ``fraction`` of rows, decided by the key alone."""
    return df.withColumn(out_col, unit_hash(seed, *keys) < F.lit(fraction))


def train_test_split(lines: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = 0.2) -> DataFrame:
    return hash_split(pair_values(lines), seed, test_fraction, ["client_id", "product_id"], "is_test")


def run_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of (client, product) pairs."""
    return train_test_split(load_clean_lines(spark, tables_dir))


def validation_split(lines: DataFrame, seed: int = DEFAULT_SEED, validation_seed: int = VALIDATION_SEED,
                     fraction: float = 0.2) -> DataFrame:
    train = train_test_split(lines, seed).filter(~F.col("is_test")).drop("is_test")
    return hash_split(train, validation_seed, fraction, ["client_id", "product_id"], "is_validation")


def run_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded fifth of the training pairs held out for validation."""
    return validation_split(load_clean_lines(spark, tables_dir))


PRODUCT_SALES_SQL = CLEAN_LINES_SQL + """
SELECT product_id,
       arg_min(product_name, line_id) FILTER (WHERE product_name IS NOT NULL) AS product_name,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
       count(*) AS lines
FROM clean_lines WHERE product_id IS NOT NULL GROUP BY product_id
"""

INTERACTION_SUM_SQL = CLEAN_LINES_SQL + """
SELECT client_id, product_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS value, count(*) AS lines
FROM clean_lines WHERE client_id IS NOT NULL AND product_id IS NOT NULL GROUP BY client_id, product_id
"""

INTERACTION_MEAN_SQL = CLEAN_LINES_SQL + """
SELECT client_id, product_id, avg(CAST(revenue AS DOUBLE)) AS value
FROM clean_lines WHERE client_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
GROUP BY client_id, product_id
"""

ENTITY_COUNTS_SQL = CLEAN_LINES_SQL + """
SELECT count(DISTINCT client_id) AS clients,
       count(DISTINCT product_id) AS product_ids,
       count(DISTINCT product_name) AS product_names,
       count(DISTINCT (product_id, product_name)) FILTER (WHERE product_id IS NOT NULL AND product_name IS NOT NULL) AS id_name_pairs,
       count(DISTINCT (client_id, product_id)) FILTER (WHERE client_id IS NOT NULL AND product_id IS NOT NULL) AS client_product_pairs,
       count(*) AS lines
FROM clean_lines
"""

PRODUCT_NAME_MAP_SQL = CLEAN_LINES_SQL + """
SELECT product_id, arg_max(product_name, line_id) AS product_name
FROM clean_lines WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id
"""

RESOLVE_PRODUCT_NAMES_SQL = CLEAN_LINES_SQL + """
SELECT product_name, arg_min(product_id, line_id) AS product_id, count(DISTINCT product_id) AS ids
FROM clean_lines WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_name
"""

CLIENT_TOP_PRODUCTS_SQL = CLEAN_LINES_SQL + """
, spend AS (
    SELECT client_id, product_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS spend
    FROM clean_lines WHERE client_id IS NOT NULL AND product_id IS NOT NULL GROUP BY client_id, product_id
)
SELECT client_id, CAST(rank AS INTEGER) AS rank, product_id, spend FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY spend DESC, product_id) AS rank FROM spend
) WHERE rank <= 10
"""

OBSERVED_INTERACTIONS_SQL = CLEAN_LINES_SQL + """
SELECT client_id, product_id, value, value > 0 AS relevant FROM (
    SELECT client_id, product_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS value
    FROM clean_lines WHERE client_id IS NOT NULL AND product_id IS NOT NULL GROUP BY client_id, product_id
) WHERE value <> 0
"""

ENTITY_CODES_SQL = CLEAN_LINES_SQL + """
SELECT 'client' AS kind, client_id AS value,
       row_number() OVER (ORDER BY encode(client_id)) - 1 AS code
FROM (SELECT DISTINCT client_id FROM clean_lines WHERE client_id IS NOT NULL)
UNION ALL
SELECT 'product' AS kind, CAST(product_id AS VARCHAR) AS value,
       row_number() OVER (ORDER BY product_id) - 1 AS code
FROM (SELECT DISTINCT product_id FROM clean_lines WHERE product_id IS NOT NULL)
"""

_PAIRS_SQL = CLEAN_LINES_SQL + """
, pairs AS (
    SELECT client_id, product_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS value
    FROM clean_lines WHERE client_id IS NOT NULL AND product_id IS NOT NULL GROUP BY client_id, product_id
)
"""

TRAIN_TEST_SPLIT_SQL = _PAIRS_SQL + f"""
SELECT client_id, product_id, value,
       {unit_hash_sql(DEFAULT_SEED, 'client_id', 'product_id')} < 0.2 AS is_test
FROM pairs
"""

VALIDATION_SPLIT_SQL = _PAIRS_SQL + f"""
SELECT client_id, product_id, value,
       {unit_hash_sql(VALIDATION_SEED, 'client_id', 'product_id')} < 0.2 AS is_validation
FROM pairs
WHERE NOT ({unit_hash_sql(DEFAULT_SEED, 'client_id', 'product_id')} < 0.2)
"""
