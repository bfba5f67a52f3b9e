"""Scores built from per-entity RFM values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.scaling import minmax_scale


def rfm_score(rfm: DataFrame) -> DataFrame:
    """Adds ``rfm_score``: 100 × the mean of min-max scaled recency,
    frequency and monetary value (constant columns scale to 0).

    Recency is not inverted, so staleness raises the score; callers that
    want the opposite can scale ``-recency`` instead.
    """
    scaled = minmax_scale(rfm, ["recency", "frequency", "monetary"], suffix="_scaled")
    return scaled.withColumn(
        "rfm_score",
        100.0 * (F.col("recency_scaled") + F.col("frequency_scaled") + F.col("monetary_scaled")) / 3.0,
    ).drop("recency_scaled", "frequency_scaled", "monetary_scaled")


def churn_score(rfm_as_of: DataFrame, max_recency: Column | None = None) -> DataFrame:
    """Adds ``churn_score``: the mean of ``1/(1+frequency)`` and
    ``recency/max(recency)``; the second term is skipped when the maximum
    recency is 0 (it is undefined, not zero).  The maximum is taken over all
    rows unless it is given."""
    if max_recency is None:
        max_recency = rfm_as_of.select(F.max("recency").cast("double")).scalar()
    loyalty = 1.0 / (1.0 + F.col("frequency").cast("double"))
    staleness = F.when(max_recency != 0, F.col("recency").cast("double") / max_recency)
    score = F.when(staleness.isNull(), loyalty).otherwise((loyalty + staleness) / 2.0)
    return rfm_as_of.withColumn("churn_score", score)
