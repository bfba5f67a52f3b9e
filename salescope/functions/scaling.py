"""Whole-table scaling of numeric columns.

Statistics come from one aggregate row used as a scalar subquery, so the
scan for them runs once and every task receives the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minmax_scale(df: DataFrame, cols: list[str], lo: float = 0.0, hi: float = 1.0,
                 suffix: str = "") -> DataFrame:
    """``lo + (hi - lo)(x - min)/(max - min)`` per column; a constant column
    becomes ``lo``.  Writes ``<col><suffix>``."""
    stats = df.select(F.struct(
        *[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in cols],
    )).scalar()
    out = df
    for c in cols:
        low, high = stats[f"min_{c}"], stats[f"max_{c}"]
        span = high - low
        scaled = F.when(span > 0, F.lit(lo) + F.lit(hi - lo) * ((F.col(c).cast("double") - low) / span)) \
            .otherwise(F.when(F.col(c).isNotNull(), F.lit(float(lo))))
        out = out.withColumn(f"{c}{suffix}", scaled)
    return out


def standard_scale(df: DataFrame, cols: list[str], suffix: str = "") -> DataFrame:
    """``(x - mean) / population sigma`` per column; a constant column becomes 0."""
    stats = df.select(F.struct(
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}") for c in cols],
    )).scalar()
    out = df
    for c in cols:
        mean, sd = stats[f"mean_{c}"], stats[f"sd_{c}"]
        scaled = F.when(sd > 0, (F.col(c).cast("double") - mean) / sd) \
            .otherwise(F.when(F.col(c).isNotNull(), F.lit(0.0)))
        out = out.withColumn(f"{c}{suffix}", scaled)
    return out
