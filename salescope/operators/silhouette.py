"""Silhouettes of points in a few dimensions, without comparing all pairs.

Each cluster is summarised by a tree of cells, halved in every dimension from
level to level.  Seen from a point, a cell that is small for its distance counts
as its centre; a nearer one is opened into its parts.  A cell whose members could
only move the cluster's distance sum by a small share is not divided further, so
the size of the tree and the error depend on the shape of the data, not on how
many points there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = 16
ERROR = 0.001        # share of a cluster's distance sum that an undivided cell may hide
NARROW = 0.25        # radius over distance up to which a cell counts as its centre
POINTS_AT_ONCE = 2000


def cell_tree(points: DataFrame, dims: int, error: float = ERROR) -> pd.DataFrame:
    """Cells of every cluster, parents before children: ``cluster``, ``n``, the
    centre ``c0``.., the mean squared distance ``spread`` from it, ``radius``,
    ``first`` child and number of ``parts``."""
    at = [F.col("latent")[i] for i in range(dims)]
    box = points.agg(*[f(x).alias(f"{name}{i}") for i, x in enumerate(at) for name, f in (("lo", F.min), ("hi", F.max))]).first()
    span = max(box[f"hi{i}"] - box[f"lo{i}"] for i in range(dims)) or 1.0
    place = [F.least(F.floor((x - box[f"lo{i}"]) / span * (1 << LEVELS)), F.lit((1 << LEVELS) - 1)) for i, x in enumerate(at)]
    cell = [f"p{i}" for i in range(dims)]
    deep = points.select("cluster", "latent", *[p.alias(name) for p, name in zip(place, cell)],
                         F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    cells = (deep.withColumns({name: F.expr(f"shiftright({name}, {LEVELS} - level)") for name in cell})
             .groupBy("cluster", "level", *cell).agg(
                 F.count("*").alias("n"), F.sum(sum(x * x for x in at)).alias("squares"),
                 *[F.avg(x).alias(f"c{i}") for i, x in enumerate(at)])
             .withColumn("spread", F.greatest(F.col("squares") / F.col("n") - sum(F.col(f"c{i}") ** 2 for i in range(dims)), F.lit(0.0)))
             .withColumn("radius", F.lit(span * np.sqrt(dims) / 2) / F.pow(F.lit(2.0), "level")))
    whole = cells.where("level = 0").select("cluster", (F.col("n") * F.sqrt("spread") * error).alias("slight"))
    divided = (cells.join(F.broadcast(whole), "cluster").where("n * radius > slight")  # one row per cluster
               .select("cluster", (F.col("level") + 1).alias("level"), *[F.col(name).alias(f"up_{name}") for name in cell]))
    parts = cells.withColumns({f"up_{name}": F.shiftright(name, 1) for name in cell}).join(
        divided, ["cluster", "level", *[f"up_{name}" for name in cell]], "left_semi")
    tree = cells.where("level = 0").unionByName(parts.select(*cells.columns)).toPandas()
    # Level by level, parts in the order of what they are parts of.
    tree["path"] = sum((tree[name].to_numpy() >> bit & 1) << (bit * dims + i) for i, name in enumerate(cell) for bit in range(LEVELS))
    tree = tree.sort_values(["level", "cluster", "path"], ignore_index=True)
    up = tree[tree["level"] > 0]
    parent = pd.MultiIndex.from_frame(tree[["level", "cluster", "path"]]).get_indexer(
        pd.MultiIndex.from_arrays([up["level"] - 1, up["cluster"], up["path"] // (1 << dims)]))
    tree["parts"] = np.bincount(parent, minlength=len(tree))
    tree["first"] = len(tree) - len(up) + tree["parts"].cumsum() - tree["parts"]
    return tree


def distance_sums(x: np.ndarray, tree: dict[str, np.ndarray], roots: int) -> np.ndarray:
    """Per point and cluster the sum of distances to the cluster's members."""
    dims = x.shape[1]
    sums = np.zeros((len(x), roots))
    point, root = (side.ravel() for side in np.indices(sums.shape))
    node = root
    while point.size:
        square = ((x[point] - tree["centre"][node]) ** 2).sum(1)
        whole = (tree["parts"][node] == 0) | (tree["radius"][node] <= NARROW * np.sqrt(square))
        near = np.sqrt(square + tree["spread"][node] * (dims - 1) / dims)
        np.add.at(sums, (point[whole], root[whole]), (tree["n"][node] * near)[whole])
        point, root, node = point[~whole], root[~whole], node[~whole]
        parts = tree["parts"][node]
        each = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        point, root, node = np.repeat(point, parts), np.repeat(root, parts), np.repeat(tree["first"][node], parts) + each
    return sums


def silhouettes(points: DataFrame, dims: int, key: str = "client_id") -> DataFrame:
    """(key, silhouette) per point, 0 in a cluster of one and if there is no other.

    ``points`` has ``key``, ``cluster`` and ``latent``.
    """
    tree = cell_tree(points, dims)
    roots = int((tree["level"] == 0).sum())
    clusters = tree["cluster"].iloc[:roots].tolist()
    arrays = {name: tree[name].to_numpy() for name in ("n", "spread", "radius", "parts", "first")}
    shared = points.sparkSession.sparkContext.broadcast(
        arrays | {"centre": tree[[f"c{i}" for i in range(dims)]].to_numpy()})

    def measure(batches):
        size = shared.value["n"][:roots].astype(float)
        for batch in batches:
            for at in range(0, len(batch), POINTS_AT_ONCE):
                part = batch.iloc[at:at + POINTS_AT_ONCE]
                sums = distance_sums(np.stack(part["latent"].to_numpy()), shared.value, roots)
                own, row = part["cluster"].map(clusters.index).to_numpy(), np.arange(len(part))
                within = sums[row, own] / np.maximum(size[own] - 1, 1)
                others = sums / size
                others[row, own] = np.inf
                apart = others.min(1)
                known = (size[own] > 1) & np.isfinite(apart) & (np.maximum(within, apart) > 0)
                value = np.zeros(len(part))
                value[known] = ((apart - within) / np.maximum(within, apart))[known]
                yield pd.DataFrame({key: part[key], "silhouette": value})

    return points.select(key, "cluster", "latent").mapInPandas(
        measure, f"{key} {points.schema[key].dataType.simpleString()}, silhouette double")
