"""Ranking operators: per-group top-k, global running totals and dense codes.

A window without a partition column runs in a single task, so global running
totals and global numbering are worked out in ranges: Spark samples the order
columns and deals the rows out in order, each range is summed or numbered in its
own task, and one offset per range, from a table with one row each, joins them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.sources.worktables import cut_lineage

PLACE_BITS = 33  # of the numbers that Spark gives to the rows of a partition


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (``row_number``; Spark plans the
    filter as a group limit below the window, so a group is never fully
    sorted just to keep its first k rows)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def in_ranges(df: DataFrame, order_cols: list[Column], ranges: int | None = None) -> DataFrame:
    """``df`` written in global order; ``_row`` numbers its rows.

    The rows of a range are one partition: ``_row`` holds the range in the upper
    31 bits and the place within it in the lower 33.  Ranges are cut by all order
    columns, so many rows with one leading key are no burden on one task.
    """
    spread = df.repartitionByRange(ranges, *order_cols) if ranges else df.repartitionByRange(*order_cols)
    return cut_lineage(spread.sortWithinPartitions(*order_cols).withColumn("_row", F.monotonically_increasing_id()))


def _range() -> Column:
    return F.shiftright("_row", PLACE_BITS)


def _with_offsets(ranked: DataFrame, value: Column) -> DataFrame:
    """Adds ``_offset``, the sum of ``value`` over all earlier ranges."""
    totals = ranked.groupBy(_range().alias("_range")).agg(F.sum(value).alias("_total"))
    # One row per range: one task and a broadcast are fine.
    earlier = F.sum("_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_range", F.coalesce(earlier, F.lit(0).cast(totals.schema["_total"].dataType)).alias("_offset"))
    return ranked.withColumn("_range", _range()).join(F.broadcast(offsets), "_range")


def running_total(df: DataFrame, value_col: str, order_cols: list[Column], out_col: str = "running_total",
                  ranges: int | None = None) -> DataFrame:
    """Running sum of ``value_col`` along a global order, row included."""
    ranked = _with_offsets(in_ranges(df, order_cols, ranges), F.col(value_col))
    within = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    return (ranked.withColumn(out_col, F.col("_offset") + F.sum(value_col).over(within))
            .drop("_range", "_offset", "_row"))


def row_codes(df: DataFrame, key: str, tie_cols: list[str], code_col: str = "code",
              ranges: int | None = None) -> DataFrame:
    """Numbers the rows of ``df`` 0..n-1 in (key, *tie_cols) order."""
    ranked = _with_offsets(in_ranges(df, [F.col(name) for name in (key, *tie_cols)], ranges), F.lit(1))
    place = F.col("_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return ranked.withColumn(code_col, F.col("_offset") + place).drop("_range", "_offset", "_row")


def dense_codes(values: DataFrame, key: str, code_col: str = "code", ranges: int | None = None) -> DataFrame:
    """Codes 0..n-1 for the distinct non-null values of ``key`` in sorted order."""
    return row_codes(values.select(key).filter(F.col(key).isNotNull()).distinct(), key, [], code_col, ranges)
