"""Explicit schemas and readers for the input tables.

Every reader takes the folder that holds the tables (one Parquet dataset per
table, named ``<table>.parquet``) and reads with a fixed schema, so a schema
drift in an export fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_RECORDS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales_date", T.StringType()),
    T.StructField("monetary_value", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("qtd", T.DoubleType()),
    T.StructField("price_br", T.DoubleType()),
    T.StructField("volume_m3", T.DoubleType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("segment", T.StringType()),
    T.StructField("sales_origin", T.StringType()),
    T.StructField("filial", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

PRODUCT_CATALOG_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("price_br", T.DoubleType()),
    T.StructField("volume_m3", T.DoubleType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])

NEXT_PURCHASES_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("bought_at", T.TimestampNTZType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

SERVED_LISTS_SCHEMA = T.StructType([
    T.StructField("serve_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("served_at", T.TimestampNTZType()),
])

LOOKUP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
])

SCHEMAS = {
    "sales_records": SALES_RECORDS_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "next_purchases": NEXT_PURCHASES_SCHEMA,
    "served_lists": SERVED_LISTS_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def sales_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_records")


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def next_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "next_purchases")


def served_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "served_lists")


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_requests")


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")
