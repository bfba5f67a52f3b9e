"""From raw exported sales lines to the typed clean-lines table.

A sales line can be exported several times: plain repeats, and re-exports
with a corrected amount and a later ``exported_at``.  The clean-lines table
keeps the latest version of every ``line_id`` whose sale time parses.  Latest
versions that cannot be dated go to a quarantine table with a reason.

Clean lines are the input of every analysis.  ``load_clean_lines`` writes
them once per input (keyed by the input's file list) to the shared work
folder and reads them back, so a session running many analyses pays for the
deduplicating shuffle once, and a lost executor recomputes from storage
rather than from the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.parsing import parse_plain_decimal, parse_plain_double, parse_sale_time
from salescope.operators.joins import broadcast_if_small
from salescope.sources import tables, worktables

CLEAN_COLUMNS = [
    "line_id", "client_id", "product_id", "product_name", "sale_time", "revenue",
    "brand_name", "discount", "quantity", "unit_price", "volume_m3", "weight_kg",
    "segment", "sales_origin", "branch", "exported_at",
]

REPEATED_SHIPPED = 5_000_000  # most repeated lines sent to every executor: three numbers each

QUARANTINE_COLUMNS = ["line_id", "sales_date", "reason", "exported_at", "client_id", "product_id", "monetary_value"]


def repeated_lines(raw: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """(line_id, newest, held_at) of the lines that ``raw`` has more than once
    or that ``held`` has, too; ``held_at`` is null for those it does not have.
    Of all other lines only the ids and times are shuffled."""
    keys = raw.groupBy("line_id").agg(F.max("exported_at").alias("newest"), F.count(F.lit(1)).alias("times"))
    if held is None:
        keys = keys.withColumn("held_at", F.lit(None).cast("timestamp_ntz"))
    else:
        keys = keys.join(held.select("line_id", F.col("exported_at").alias("held_at")), "line_id", "left")
    return worktables.cut_lineage(keys.filter("times > 1 or held_at is not null").drop("times"))


def latest_versions(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per ``line_id``: the version with the latest ``exported_at``.

    ``repeated`` are the ``repeated_lines`` of ``raw``.  Lines that they say are
    held in that version or a later one are left out.  Rows equal in (line_id,
    exported_at) are copies, of which one stays.  Most lines are exported once
    and stay where they were read; only repeated ones are compared.
    """
    if repeated is None:
        repeated = repeated_lines(raw)
    marked = raw.filter("line_id is not null and exported_at is not null").join(
        broadcast_if_small(repeated, repeated.count(), REPEATED_SHIPPED), "line_id", "left")
    once = marked.filter("newest is null")
    latest = marked.filter("exported_at = newest and (held_at is null or newest > held_at)").distinct()
    return once.unionByName(latest).drop("newest", "held_at")


def parse_lines(latest: DataFrame) -> DataFrame:
    """Type the raw text columns; ``sale_time`` is null where the date is bad."""
    return latest.select(
        "line_id", "client_id", "product_id", "product_name",
        parse_sale_time("sales_date").alias("sale_time"),
        parse_plain_decimal("monetary_value").alias("revenue"),
        "brand_name",
        parse_plain_double("discount").alias("discount"),
        F.col("qtd").alias("quantity"),
        F.col("price_br").alias("unit_price"),
        "volume_m3", "weight_kg", "segment", "sales_origin",
        F.col("filial").alias("branch"),
        "exported_at",
        "sales_date", "monetary_value",
    )


def _with_reason(parsed: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("sale_time").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("sales_date").isNull() | (F.trim("sales_date") == ""), F.lit("sales_date missing"))
        .otherwise(F.lit("sales_date not a valid date"))
    )
    return parsed.withColumn("reason", reason).withColumn("dated", F.col("sale_time").isNotNull())


def clean_lines(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated lines with a valid sale time."""
    return parse_lines(latest_versions(raw)).filter(F.col("sale_time").isNotNull()).select(*CLEAN_COLUMNS)


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Latest versions whose sale time is missing or does not parse."""
    return _with_reason(parse_lines(latest_versions(raw))).filter(~F.col("dated")).select(*QUARANTINE_COLUMNS)


def ingest(spark: SparkSession, tables_dir: str) -> str | None:
    """Write the latest version of every line once per input, split by
    whether it could be dated; returns the table folder (``None`` without a
    work folder).  One deduplicating shuffle feeds both the clean lines and
    the quarantine; a rerun reuses a committed table."""
    raw = tables.sales_records(spark, tables_dir)
    base = worktables.work_dir(spark)
    if base is None:
        return None
    return _ingested(raw, f"{base}/ingested_lines/{worktables.input_fingerprint(raw)}")


def _ingested(raw: DataFrame, folder: str) -> str:
    """The committed table under ``folder``; ``raw`` is only read if there is none."""
    done = worktables.committed_attempt(raw.sparkSession, folder)
    if done is not None:
        return done
    latest = _with_reason(parse_lines(latest_versions(raw)))
    return worktables.write_once(latest.select(*CLEAN_COLUMNS, "sales_date", "monetary_value", "reason", "dated"),
                                 folder, partition_by=["dated"])


def ingest_csv(spark: SparkSession, exports: str, folder: str) -> DataFrame:
    """Ingest CSV exports into ``folder``: clean lines under ``dated=true`` and
    the quarantine of undated lines, with reasons, under ``dated=false``.
    Returns the clean lines."""
    from salescope.sources.csv_exports import read_sales_csv

    written = _ingested(read_sales_csv(spark, exports), folder)
    return spark.read.parquet(written).filter(F.col("dated").cast("boolean")).select(*CLEAN_COLUMNS)


def clean_lines_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clean lines of CSV exports with the shop system's header."""
    from salescope.sources.csv_exports import read_sales_csv

    return clean_lines(read_sales_csv(spark, path))


def load_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines of the ``sales_records`` table in ``tables_dir``.

    Materialised once per input in the shared work folder when the session
    names one; otherwise computed lazily from the raw exports.
    """
    folder = ingest(spark, tables_dir)
    if folder is None:
        return clean_lines(tables.sales_records(spark, tables_dir))
    return spark.read.parquet(folder).filter(F.col("dated").cast("boolean")).select(*CLEAN_COLUMNS)


def load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest line versions without a valid sale time, with a reason."""
    folder = ingest(spark, tables_dir)
    if folder is None:
        return quarantined_lines(tables.sales_records(spark, tables_dir))
    return spark.read.parquet(folder).filter(~F.col("dated").cast("boolean")).select(*QUARANTINE_COLUMNS)


# The same clean-lines rule in DuckDB SQL, as the common prefix of the SQL
# statements that state what the analyses return.  Tables are views named
# after the input tables.
CLEAN_LINES_SQL = r"""
WITH latest_versions AS (
    SELECT * FROM sales_records
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC) = 1
),
parsed_lines AS (
    SELECT
        line_id, client_id, product_id, product_name,
        CASE
            WHEN regexp_full_match(sales_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(sales_date, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(sales_date, '\d{2}/\d{2}/\d{4}')
                THEN try_strptime(sales_date, '%d/%m/%Y')
        END AS sale_time,
        CASE WHEN regexp_full_match(regexp_replace(monetary_value, '^\s+|\s+$', '', 'g'), '-?\d+(\.\d{0,2})?')
            THEN TRY_CAST(regexp_replace(monetary_value, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2))
        END AS revenue,
        brand_name,
        CASE WHEN regexp_full_match(regexp_replace(discount, '^\s+|\s+$', '', 'g'), '-?\d+(\.\d{0,2})?')
            THEN TRY_CAST(regexp_replace(discount, '^\s+|\s+$', '', 'g') AS DOUBLE)
        END AS discount,
        qtd AS quantity, price_br AS unit_price, volume_m3, weight_kg, segment, sales_origin,
        filial AS branch, exported_at
    FROM latest_versions
),
clean_lines AS (
    SELECT * FROM parsed_lines WHERE sale_time IS NOT NULL
)
"""

SALES_INGEST_SQL = CLEAN_LINES_SQL + """
SELECT * FROM clean_lines
"""
