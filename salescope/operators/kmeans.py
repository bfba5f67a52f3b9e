"""k-means on one numeric column, reproducible from the data alone.

The column is first aggregated to (value, count).  The best clusters of a
bounded summary of that histogram are found exactly, by dynamic programming,
since clusters of numbers are intervals.  From there Lloyd's algorithm runs on
all distinct values until the centroids rest, with one Spark aggregate per
round.  Only the summary and the k centroids travel to the driver.  A value's
cluster is the number of midpoints between sorted centroids that lie below it
(a value on a midpoint joins the lower cluster).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_BUCKETS = 16_384


@dataclass(frozen=True)
class Centroids1D:
    """Sorted centroids of a fitted 1-D k-means."""

    values: tuple[float, ...]

    @property
    def k(self) -> int:
        return len(self.values)

    def midpoints(self) -> list[float]:
        v = self.values
        return [(v[i] + v[i + 1]) / 2.0 for i in range(len(v) - 1)]

    def cluster(self, x: Column) -> Column:
        """0-based cluster in ascending centroid order."""
        return sum((F.when(x > F.lit(m), 1).otherwise(0) for m in self.midpoints()), F.lit(0)).cast("int")

    def centroid(self, cluster: Column) -> Column:
        return F.element_at(F.array(*[F.lit(float(c)) for c in self.values]), cluster + 1)


def fit_kmeans_1d(df: DataFrame, col: str, k: int, tol: float = 1e-9) -> Centroids1D:
    """Fit k-means with ``k`` clusters (fewer when there are fewer distinct values)."""
    return fit_kmeans_1d_groups(df.withColumn("_all", F.lit(0)), "_all", col, k, tol).get(0, Centroids1D(()))


def fit_kmeans_1d_groups(df: DataFrame, group: str, col: str, k: int, tol: float = 1e-9) -> dict[object, Centroids1D]:
    """One k-means per value of ``group`` (few values), all fitted in the same jobs.

    Rounds stop for a group when no centroid of it moves by more than ``tol``
    times the range of its centroids.
    """
    hist = (df.filter(F.col(col).isNotNull())
            .groupBy(F.col(group).alias("g"), F.col(col).cast("double").alias("x"))
            .agg(F.count(F.lit(1)).alias("n"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        fitted = _best_of_summary(hist, k)
        moving = set(fitted)
        while moving:
            rows = (hist.filter(F.col("g").isin(list(moving)))
                    .groupBy("g", grouped_cluster({g: fitted[g] for g in moving}, F.col("g"), F.col("x")).alias("c"))
                    .agg((F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("m"))
                    .collect())
            means = {(r["g"], r["c"]): r["m"] for r in rows}
            for g in list(moving):
                before = fitted[g].values
                updated = tuple(sorted(means.get((g, i), c) for i, c in enumerate(before)))
                fitted[g] = Centroids1D(updated)
                if max(abs(a - b) for a, b in zip(updated, before)) <= tol * (updated[-1] - updated[0]):
                    moving.remove(g)
        return fitted
    finally:
        hist.unpersist()


def grouped_cluster(fitted: dict[object, Centroids1D], group: Column, x: Column) -> Column:
    """The cluster of ``x`` under the centroids of its group."""
    cluster = F.lit(None).cast("int")
    for g, centroids in fitted.items():
        cluster = F.when(group == F.lit(g), centroids.cluster(x)).otherwise(cluster)
    return cluster


def _best_of_summary(hist: DataFrame, k: int) -> dict[object, Centroids1D]:
    """Per group the best centroids of at most ``SUMMARY_BUCKETS + 1`` weighted
    points: the mean of each equal-width bin that holds values."""
    bounds = hist.groupBy("g").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(SUMMARY_BUCKETS))
    bin_of = F.when(width > 0, F.floor((F.col("x") - F.col("lo")) / width)).otherwise(F.lit(0))
    points = defaultdict(list)
    for r in (hist.join(F.broadcast(bounds), "g").groupBy("g", bin_of.alias("b"))  # one row per group
              .agg(F.sum("n").alias("n"), F.sum(F.col("x") * F.col("n")).alias("s")).collect()):
        points[r["g"]].append((r["s"] / r["n"], r["n"]))
    fitted = {}
    for g, summary in points.items():
        x, n = np.array(sorted(summary), dtype=float).T
        fitted[g] = Centroids1D(best_intervals(x, n, k))
    return fitted


def best_intervals(x: np.ndarray, n: np.ndarray, k: int) -> tuple[float, ...]:
    """Means of the ``k`` intervals of sorted points ``x`` with weights ``n``
    that have the least squared error.

    The best start of a last interval never moves left as its end moves right,
    so each row of the table is filled by halving.
    """
    if not x.size:
        return ()
    x = x - (shift := float(x.mean()))
    weight, first, second = (np.append(0.0, np.cumsum(n * x ** p)) for p in range(3))

    def error(start: np.ndarray, end: int) -> np.ndarray:
        return second[end] - second[start] - (first[end] - first[start]) ** 2 / (weight[end] - weight[start])

    best = np.array([0.0] + [float(error(np.array([0]), end)[0]) for end in range(1, x.size + 1)])
    starts = []
    for count in range(2, min(k, x.size) + 1):
        now, start_of = np.full(x.size + 1, np.inf), np.zeros(x.size + 1, int)
        todo = [(count, x.size, count - 1, x.size - 1)]
        while todo:
            low, high, least, most = todo.pop()
            if low > high:
                continue
            end = (low + high) // 2
            options = np.arange(least, min(most, end - 1) + 1)
            total = best[options] + error(options, end)
            at = int(total.argmin())
            now[end], start_of[end] = total[at], options[at]
            todo += [(low, end - 1, least, start_of[end]), (end + 1, high, start_of[end], most)]
        best = now
        starts.append(start_of)
    cuts = [x.size]
    for start_of in reversed(starts):
        cuts.append(int(start_of[cuts[-1]]))
    cuts = [0, *reversed(cuts)]
    return tuple(float((first[b] - first[a]) / (weight[b] - weight[a])) + shift for a, b in zip(cuts, cuts[1:]))
