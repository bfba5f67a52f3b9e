"""Sales exports delivered as CSV files with the shop system's header.

The header names (``Client_ID``, ``Product_ID``, ``Sales_Date``, …) are
mapped to the ``sales_records`` columns and every field is read as text
(quoted fields may hold commas, quotes and line breaks), so the usual clean-
lines rules apply unchanged.  Files without a line key get one from Spark's
row ids, which follow file order for a given file and split size; files
without an export time get the ``exported_at`` given here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources.tables import SALES_RECORDS_SCHEMA

# Header names of the shop system's export and the columns they feed.
HEADER_TO_COLUMN = {
    "Line_ID": "line_id",
    "Client_ID": "client_id",
    "Product_ID": "product_id",
    "Product_Name": "product_name",
    "Sales_Date": "sales_date",
    "Monetary_Value": "monetary_value",
    "Brand_Name": "brand_name",
    "Discount": "discount",
    "Qtd": "qtd",
    "Price_BR": "price_br",
    "Volume_m3": "volume_m3",
    "Weight_kg": "weight_kg",
    "Segment": "segment",
    "Sales_Origin": "sales_origin",
    "FILIAL": "filial",
    "Exported_At": "exported_at",
}


def read_sales_csv(spark: SparkSession, path: str, exported_at: str | dt.datetime = "1970-01-01 00:00:00") -> DataFrame:
    """Raw sales lines from CSV exports, in the ``sales_records`` schema."""
    text = (spark.read.format("csv")
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("encoding", "UTF-8").option("inferSchema", "false")
            .load(path))
    # An empty field is a missing value, quoted or not.
    text = text.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in text.columns])
    present = {HEADER_TO_COLUMN.get(c, c.lower()): c for c in text.columns}
    if isinstance(exported_at, dt.datetime):
        exported_at = exported_at.strftime("%Y-%m-%d %H:%M:%S")
    columns = []
    for field in SALES_RECORDS_SCHEMA.fields:
        source = present.get(field.name)
        if source is not None:
            columns.append(F.col(f"`{source}`").try_cast(field.dataType).alias(field.name))
        elif field.name == "line_id":
            columns.append(F.monotonically_increasing_id().alias("line_id"))
        elif field.name == "exported_at":
            columns.append(F.lit(exported_at).cast("timestamp_ntz").alias("exported_at"))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*columns)
