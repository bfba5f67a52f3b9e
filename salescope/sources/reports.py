"""CSV reports: comma-separated UTF-8 text with a header line.

Quotes inside values are doubled (RFC 4180 style), so names with commas,
quotes, accents, symbols or line breaks survive a round trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # Spark trims values on writing unless told not to.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_report(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a CSV folder once; returns the committed folder."""
    from salescope.sources.worktables import write_once

    return write_once(df, folder, fmt="csv", **{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})


def read_csv_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV report back with every column as a string."""
    reader = spark.read.format("csv")
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.option("inferSchema", "false").load(folder)
