"""The hybrid recommender's pieces against dense NumPy versions of themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.functions.scaling import minmax_scale


def planted(rows=120, cols=40):
    """A sparse matrix whose rows buy mostly within one of four groups of columns."""
    draw = np.random.default_rng(2)
    group = draw.integers(0, 4, rows)
    likely = np.where(np.arange(cols)[None] % 4 == group[:, None], 0.5, 0.03)
    return np.where(draw.random((rows, cols)) < likely, draw.random((rows, cols)), 0.0)


def cells_of(spark, matrix):
    rows, cols = np.nonzero(matrix)
    return spark.createDataFrame([(f"r{i}", int(j), float(matrix[i, j])) for i, j in zip(rows, cols)],
                                 "row string, col long, value double")


def test_scaled_scores_never_exceed_their_range(spark):
    draw = np.random.default_rng(1)
    values = [(float(v),) for v in draw.random(100_000) * 10.0 ** draw.integers(-3, 6, 100_000)]
    frame = spark.createDataFrame(values, "x double").coalesce(1)
    for part in range(5):
        scaled = minmax_scale(frame.where(F.pmod(F.xxhash64("x"), F.lit(5)) == part), ["x"], 0.0, 100.0)
        low, high = scaled.agg(F.min("x"), F.max("x")).first()
        assert (low, high) == (0.0, 100.0)
