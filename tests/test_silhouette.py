"""Silhouettes against comparing all pairs."""

import numpy as np
import pytest

from salescope.operators.silhouette import cell_tree, silhouettes


def all_pairs(x, cluster):
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    names, size = np.unique(cluster, return_counts=True)
    sums = np.stack([distance[:, cluster == name].sum(1) for name in names], 1)
    own = np.searchsorted(names, cluster)
    row = np.arange(len(x))
    within = sums[row, own] / np.maximum(size[own] - 1, 1)
    others = sums / size
    others[row, own] = np.inf
    apart = others.min(1)
    return np.where(size[own] > 1, (apart - within) / np.maximum(np.maximum(within, apart), 1e-300), 0.0)


def frame(spark, x, cluster):
    rows = [(f"c{i}", int(k), point.tolist()) for i, (point, k) in enumerate(zip(x, cluster))]
    return spark.createDataFrame(rows, "client_id string, cluster int, latent array<double>")


@pytest.mark.parametrize("shape", ["balls", "line", "heavy"])
def test_silhouettes_equal_all_pairs_at_any_size(spark, shape):
    draw = np.random.default_rng(5)
    for n in (60, 3000):
        cluster = draw.integers(0, 4, n)
        x = draw.normal(size=(n, 3)) + 4 * np.eye(4)[:, :3][cluster]
        if shape == "line":
            x = np.outer(draw.random(n) + cluster, [1.0, 2.0, 0.5])
        elif shape == "heavy":
            x = np.exp(draw.normal(size=(n, 3)) * 2)
            x[: n // 3] = x[0]
        cluster[-1] = 9  # alone
        got = {r.client_id: r.silhouette for r in silhouettes(frame(spark, x, cluster), 3).collect()}
        error = np.abs(np.array([got[f"c{i}"] for i in range(n)]) - all_pairs(x, cluster))
        assert error.max() < 0.01 and got[f"c{n - 1}"] == 0


def test_more_points_of_the_same_shape_need_no_larger_tree(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(40_000, 3))
    sizes = [len(cell_tree(frame(spark, x[:n], np.zeros(n)), 3, error=0.02)) for n in (10_000, 40_000)]
    assert sizes[1] < 1.5 * sizes[0]


def test_one_cluster_and_equal_points(spark):
    same = frame(spark, np.ones((5, 3)), np.array([0, 0, 0, 1, 1]))
    assert {r.silhouette for r in silhouettes(same, 3).collect()} == {0.0}
    alone = frame(spark, np.random.default_rng(1).normal(size=(5, 3)), np.zeros(5))
    assert {r.silhouette for r in silhouettes(alone, 3).collect()} == {0.0}
