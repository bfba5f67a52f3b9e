"""Property tests of the learned operators on small inputs built here."""

import numpy as np
import pytest
from salescope.operators.kmeans import fit_kmeans_1d
from salescope.plans.segments import davies_bouldin_1d


def test_kmeans_1d_recovers_planted_groups(spark):
    values = [(float(v),) for v in [1, 1.1, 0.9, 10, 10.2, 9.8, 20, 20.1, 19.9]]
    fit = fit_kmeans_1d(spark.createDataFrame(values, "x double"), "x", 3)
    assert fit.values == pytest.approx((1.0, 10.0, 20.0))
    # Fewer distinct values than k: k shrinks.
    few = fit_kmeans_1d(spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "x double"), "x", 8)
    assert few.k == 2


def test_davies_bouldin_one_cluster_is_null(spark):
    df = spark.createDataFrame([("a", "t", 0.1), ("b", "t", 0.2)], "client_id string, tier string, churn_score double")
    assert davies_bouldin_1d(df, "churn_score", "tier").first().davies_bouldin is None
