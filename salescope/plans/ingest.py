"""Ingest job: raw exports to the clean-lines table and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.sales import load_clean_lines, load_quarantine


def run_sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean lines and the quarantine of undated lines (once per
    input; a rerun or a restart after a stop reuses the committed table) and
    return the clean lines."""
    load_quarantine(spark, tables_dir)
    return load_clean_lines(spark, tables_dir)
