"""Per-entity aggregates over clean sales lines.

All of these are hash aggregates with a map-side partial step, so a hot key
(the walk-in account holds about a tenth of all lines) is pre-combined in
every map task before the shuffle and never reaches one reducer as raw rows.
Global values (the RFM anchor, maxima) are scalar subqueries: Spark runs them
once and hands the single value to every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.dates import as_of_literal, plus_one_day, whole_days
from salescope.operators.joins import broadcast_if_small
from salescope.sources.worktables import cut_lineage

MONEY = "decimal(28,2)"
DEFAULT_AS_OF = "2024-10-01 00:00:00"


def money_zero() -> Column:
    return F.lit(0).cast(MONEY)


def summed_revenue(c: str = "revenue") -> Column:
    """Sum of non-null revenue, 0 when every value is null."""
    return F.coalesce(F.sum(c), money_zero()).cast(MONEY)


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product: first name by line, summed revenue and line count."""
    sums = lines.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        summed_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"))
    return sums.join(first_product_names(lines), "product_id", "left").select("product_id", "product_name", "revenue", "lines")


def rfm_anchor(lines: DataFrame) -> Column:
    """Latest sale time over all clean lines plus one day, as a scalar subquery."""
    return lines.select(plus_one_day(F.max("sale_time"))).scalar()


def entity_rfm(lines: DataFrame, key: str) -> DataFrame:
    """Recency (whole days from the last sale to the anchor), line count and
    summed revenue per entity; the anchor is the latest sale + 1 day."""
    anchor = rfm_anchor(lines)
    per_entity = (
        lines.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("sale_time").alias("last_sale"),
             F.count(F.lit(1)).alias("frequency"),
             summed_revenue().alias("monetary"))
    )
    return per_entity.select(
        key,
        whole_days(F.col("last_sale"), anchor).alias("recency"),
        "frequency",
        "monetary",
    )


def churn_index(recency: Column, frequency: Column, monetary: Column) -> Column:
    """recency / ((frequency + 1)(monetary + 1)); null when monetary is -1."""
    denominator = (frequency.cast("double") + 1.0) * (monetary.cast("double") + 1.0)
    return F.try_divide(recency.cast("double"), F.when(denominator != 0, denominator))


def rfm_as_of(lines: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, key: str = "client_id") -> DataFrame:
    """Per client as of an instant: least line age in whole days, line count,
    summed revenue, churn index and the 90-day inactivity flag."""
    as_of_ts = as_of_literal(as_of)
    per_entity = (
        lines.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("sale_time").alias("last_sale"),
             F.count(F.lit(1)).alias("frequency"),
             summed_revenue().alias("monetary"))
        # The least age is the age of the latest sale: floor is monotone.
        .withColumn("recency", whole_days(F.col("last_sale"), as_of_ts))
    )
    return per_entity.select(
        key, "recency", "frequency", "monetary",
        churn_index(F.col("recency"), F.col("frequency"), F.col("monetary")).alias("churn_index"),
        (F.col("recency") > 90).cast("int").alias("inactive"),
    )


def interaction_sum(lines: DataFrame, row_key: str = "client_id", col_key: str = "product_id",
                    value: str = "revenue") -> DataFrame:
    """Summed value and line count per (row, column) pair: the long form of
    the interaction matrix; absent cells are 0."""
    return (
        lines.filter(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
        .groupBy(row_key, col_key)
        .agg(summed_revenue(value).alias("value"), F.count(F.lit(1)).alias("lines"))
    )


def interaction_mean(lines: DataFrame) -> DataFrame:
    """Mean non-null revenue per (client, product), as a double."""
    return (
        lines.filter(F.col("client_id").isNotNull() & F.col("product_id").isNotNull()
                     & F.col("revenue").isNotNull())
        .groupBy("client_id", "product_id")
        .agg(F.avg(F.col("revenue").cast("double")).alias("value"))
    )


def interaction_vectors(lines: DataFrame, orientation: str = "client") -> DataFrame:
    """One sparse row per client (or per product): (id, value) entries sorted by id.

    The cells are aggregated first, so a row holds at most one entry per
    counterpart; the row is bounded by the catalogue (or client) count.
    """
    cells = interaction_sum(lines)
    if orientation == "client":
        key, other = F.col("client_id"), F.col("product_id")
        sort_key = other
    elif orientation == "product":
        key, other = F.col("product_id").cast("string"), F.col("client_id")
        sort_key = other
    else:
        raise ValueError("orientation must be 'client' or 'product'")
    entry = F.struct(sort_key.alias("_sort"), other.cast("string").alias("id"), F.col("value").alias("value"))
    return (
        cells.groupBy(key.alias("key"))
        .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        .select(
            "key",
            F.transform("_entries", lambda e: F.struct(e["id"].alias("id"), e["value"].alias("value"))).alias("entries"),
            F.size("_entries").alias("n"),
        )
    )


def entity_counts(lines: DataFrame) -> DataFrame:
    """Distinct clients, product ids, names, (id, name) and (client, product)
    pairs, and the number of clean lines, in one aggregate row."""
    return lines.agg(
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("product_id").alias("product_ids"),
        F.count_distinct("product_name").alias("product_names"),
        F.count_distinct("product_id", "product_name").alias("id_name_pairs"),
        F.count_distinct("client_id", "product_id").alias("client_product_pairs"),
        F.count(F.lit(1)).alias("lines"),
    )


def _names_by_line(lines: DataFrame, chosen: Column) -> DataFrame:
    """One name per product id: the one on the ``chosen`` of its named lines.

    Text in an aggregate would make Spark sort all lines; a line number does not,
    and the name is fetched from that line afterwards.  Lines stay where they are
    unless there are very many products.
    """
    named = lines.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    numbers = cut_lineage(named.groupBy("product_id").agg(chosen.alias("line_id")))
    return (named.join(broadcast_if_small(numbers, numbers.count()), ["product_id", "line_id"])
            .select("product_id", "product_name"))


def product_name_map(lines: DataFrame) -> DataFrame:
    """One name per product id: the name on its highest named line."""
    return _names_by_line(lines, F.max("line_id"))


def first_product_names(lines: DataFrame) -> DataFrame:
    """One name per product id: the name on its lowest named line."""
    return _names_by_line(lines, F.min("line_id"))


def resolve_product_names(lines: DataFrame) -> DataFrame:
    """Each product name to the id on its lowest line, and how many ids carry it."""
    return (
        lines.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.min_by("product_id", "line_id").alias("product_id"),
             F.count_distinct("product_id").alias("ids"))
    )
