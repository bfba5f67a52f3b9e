"""Nightly refresh: ingest the exports, then rebuild the ABC classes, client
and product segments and churn tiers, writing each result table.

Every table is written once per input into the shared work folder.  A run
that stopped part-way is simply run again: finished tables are found
committed and left as they are, missing ones are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.plans.abc import abc_classes
from salescope.plans.segments import churn_tiers, client_segments, product_segments
from salescope.sources import tables, worktables
from salescope.sources.sales import load_clean_lines, load_quarantine

RESULT_TABLES = ["clean_lines", "quarantine", "abc_analysis", "client_segments", "product_segments", "churn_tiers"]


def _builders(spark: SparkSession, tables_dir: str):
    lines = load_clean_lines(spark, tables_dir)
    return {
        "clean_lines": lambda: lines,
        "quarantine": lambda: load_quarantine(spark, tables_dir),
        "abc_analysis": lambda: abc_classes(lines).select(
            "product_id", "product_name", "revenue", "running_revenue", "running_pct", "abc_class", "share_pct"),
        "client_segments": lambda: client_segments(lines),
        "product_segments": lambda: product_segments(lines),
        "churn_tiers": lambda: churn_tiers(lines),
    }


def nightly_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build (or complete) every result table; return (table_name, rows)."""
    base = output_dir or worktables.work_dir(spark)
    if base is None:
        raise RuntimeError("nightly_refresh needs an output folder or a work folder")
    run_key = worktables.input_fingerprint(tables.sales_records(spark, tables_dir))
    builders = _builders(spark, tables_dir)
    counts = []
    for name in RESULT_TABLES:
        folder = f"{base}/nightly/{run_key}/{name}"
        done = worktables.committed_attempt(spark, folder)
        if done is None:
            done = worktables.write_once(builders[name](), folder)
        counts.append((name, spark.read.parquet(done).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def run_nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nightly_refresh(spark, tables_dir)
