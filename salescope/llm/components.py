"""Connected components of a link table, by alternating large and small stars.

Every round rewires each node's neighbours to the smallest node among them;
both steps are a grouped minimum and a join, so no node's neighbours are ever
gathered in one place.  The rounds end when the links no longer change: then
every node points at the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.worktables import cut_lineage


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node; loops go."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _directed(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    rewired = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _directed(rewired.unionByName(lowest.select("a", F.col("low").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node
    but the smallest itself.  ``links`` has columns ``a`` and ``b``."""
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007))
    links = cut_lineage(_directed(links))
    seen = links.agg(state).first()[0]
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        now = links.agg(state).first()[0]
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
