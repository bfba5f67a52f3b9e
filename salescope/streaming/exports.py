"""Tables kept current from sales exports arriving as a stream.

One streaming query reads new export files and, for every micro-batch,
appends to four tables in the shared work folder:

* ``versions``: the newest version of each line in the batch, if it is newer
  than what earlier batches hold.
* ``replaced``: the earlier versions that these take the place of.  The
  clean-lines table is ``versions`` without them, so a correction replaces its
  line even when it arrives months later or cannot be dated, and reading the
  table shuffles no lines that were never corrected.
* ``daily_deltas``: per (product, sale day), the revenue and line-count
  change the batch causes: the new version added, the version it replaces
  taken away.  Summing the deltas gives the daily table; nothing is dropped
  for lateness.
* ``activity``: the activity row (first and last sale, lines, revenue) of
  every client the batch changed: its row so far and the change.  Only clients
  that lose their first or last sale are worked out anew from their lines.

Each batch writes each table once, into a folder named after the batch id,
and only committed folders are read.  A batch replayed after a stop finds its
committed folders and skips them, and the stream's checkpoint makes a restart
resume after the last committed batch, so nothing is lost or counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.aggregates import MONEY
from salescope.operators.joins import broadcast_if_small
from salescope.sources import tables, worktables
from salescope.sources.sales import (
    CLEAN_COLUMNS, CLEAN_LINES_SQL, REPEATED_SHIPPED, latest_versions, parse_lines, repeated_lines,
)

# What the tables per product and client need of a line.
SALE_COLUMNS = ["line_id", "exported_at", "client_id", "product_id", "sale_time", "revenue"]


def _stream_root(spark: SparkSession, source: str) -> str:
    base = worktables.work_dir(spark)
    if base is None:
        raise RuntimeError("streaming jobs need a work folder (salescope.work.dir or spark.checkpoint.dir)")
    from salescope import __version__

    key = hashlib.sha1(f"{__version__}|{source}".encode("utf-8")).hexdigest()[:16]
    return f"{base}/export_stream/{key}"


def committed_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of every committed batch under ``root``."""
    fs, hpath = worktables._fs_path(spark, root)
    found = {}
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch="):
                done = worktables.committed_attempt(spark, str(status.getPath().toString()))
                if done is not None:
                    found[int(name.removeprefix("batch="))] = done
    return found


def read_batches(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    """Union of batch folders (empty if none)."""
    if not folders:
        return spark.range(1).filter(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    return spark.read.schema(schema).parquet(*folders)


class ExportStream:
    """The export stream over one source folder and its tables."""

    def __init__(self, spark: SparkSession, source: str, version: str = ""):
        """``version`` keeps the tables of different runs over one source apart."""
        self.spark = spark
        self.source = source
        self.root = _stream_root(spark, source + version)
        self.versions_root = f"{self.root}/versions"
        self.replaced_root = f"{self.root}/replaced"
        self.deltas_root = f"{self.root}/daily_deltas"
        self.activity_root = f"{self.root}/activity"
        self.checkpoint = f"{self.root}/checkpoint"
        self._version_schema = None

    # -- reading the tables -------------------------------------------------
    def version_schema(self) -> T.StructType:
        if self._version_schema is None:
            probe = parse_lines(self.spark.createDataFrame([], tables.SALES_RECORDS_SCHEMA))
            fields = [probe.schema[c] for c in CLEAN_COLUMNS + ["sales_date"]]
            self._version_schema = T.StructType(fields + [T.StructField("batch_id", T.LongType())])
        return self._version_schema

    def current_versions(self, before: int | None = None) -> DataFrame:
        """The latest version of every line (dated or not), as of the end of
        all batches or of those numbered below ``before``."""
        replaced = committed_folders(self.spark, self.replaced_root)
        versions = committed_folders(self.spark, self.versions_root)
        numbers = sorted(n for n in replaced if before is None or n < before)
        keys = T.StructType([f for f in self.version_schema() if f.name in ("line_id", "exported_at")])
        # The first batch replaces nothing.
        gone = read_batches(self.spark, [replaced[n] for n in numbers[1:]], keys)
        return (read_batches(self.spark, [versions[n] for n in numbers], self.version_schema())
                .join(broadcast_if_small(gone, gone.count(), REPEATED_SHIPPED), ["line_id", "exported_at"], "left_anti"))

    def deltas(self) -> DataFrame:
        schema = T.StructType([
            T.StructField("product_id", T.LongType()), T.StructField("sale_day", T.DateType()),
            T.StructField("revenue", T.DecimalType(28, 2)), T.StructField("lines", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ])
        return read_batches(self.spark, list(committed_folders(self.spark, self.deltas_root).values()), schema)

    def activity(self, before: int | None = None) -> DataFrame:
        """Each client's latest activity row."""
        schema = T.StructType([
            T.StructField("client_id", T.StringType()), T.StructField("first_sale", T.TimestampNTZType()),
            T.StructField("last_sale", T.TimestampNTZType()), T.StructField("frequency", T.LongType()),
            T.StructField("monetary", T.DecimalType(28, 2)), T.StructField("batch_id", T.LongType()),
        ])
        done = committed_folders(self.spark, self.activity_root)
        rows = read_batches(self.spark, [done[n] for n in done if before is None or n < before], schema)
        latest = rows.groupBy("client_id").agg(
            F.max_by(F.struct("first_sale", "last_sale", "frequency", "monetary"), "batch_id").alias("a"))
        return latest.select("client_id", "a.*")

    # -- one micro-batch -----------------------------------------------------
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        earlier = self.current_versions(before=batch_id)
        repeated = repeated_lines(batch, held=earlier)
        arriving = parse_lines(latest_versions(batch, repeated)).select(*CLEAN_COLUMNS, "sales_date", number)
        written = worktables.write_once(arriving, f"{self.versions_root}/batch={batch_id}")
        newer = self.spark.read.schema(self.version_schema()).parquet(written).select(*SALE_COLUMNS)
        outdated = repeated.filter("newest > held_at").select("line_id")
        written = worktables.write_once(
            earlier.select(*SALE_COLUMNS).join(broadcast_if_small(outdated, outdated.count(), REPEATED_SHIPPED),
                                               "line_id", "left_semi"), f"{self.replaced_root}/batch={batch_id}")
        replaced = self.spark.read.schema(newer.schema).parquet(written)

        changes = (newer.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
                   .filter(F.col("sale_time").isNotNull())
                   .withColumn("revenue", (F.coalesce("revenue", F.lit(0)) * F.col("sign")).cast(MONEY)))
        deltas = (changes.filter(F.col("product_id").isNotNull())
                  .groupBy("product_id", F.to_date("sale_time").alias("sale_day"))
                  .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("sign").alias("lines"))
                  .withColumn("batch_id", number))
        worktables.write_once(deltas, f"{self.deltas_root}/batch={batch_id}")
        worktables.write_once(self._changed_activity(changes, batch_id).withColumn("batch_id", number),
                              f"{self.activity_root}/batch={batch_id}")

    def _changed_activity(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """The new activity row of every client with ``changes``."""
        added, lost = (F.when(F.col("sign") == sign, F.col("sale_time")) for sign in (1, -1))
        change = changes.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
            F.min(added).alias("first_added"), F.max(added).alias("last_added"), F.min(lost).alias("first_lost"),
            F.max(lost).alias("last_lost"), F.sum("sign").alias("lines"), F.sum("revenue").cast(MONEY).alias("revenue"))
        merged = change.join(self.activity(before=batch_id), "client_id", "left").select(
            "client_id", F.least("first_sale", "first_added").alias("first_sale"),
            F.greatest("last_sale", "last_added").alias("last_sale"),
            (F.coalesce("frequency", F.lit(0)) + F.col("lines")).cast("bigint").alias("frequency"),
            (F.coalesce("monetary", F.lit(0)) + F.col("revenue")).cast(MONEY).alias("monetary"),
            F.coalesce((F.col("first_lost") <= F.col("first_sale")) | (F.col("last_lost") >= F.col("last_sale")),
                       F.lit(False)).alias("edge_lost"))
        merged = worktables.cut_lineage(merged)
        kept = merged.filter(~F.col("edge_lost")).drop("edge_lost")
        unsure = merged.filter("edge_lost").select("client_id", "frequency", "monetary")
        clients = unsure.count()
        if not clients:
            return kept
        edges = (self.current_versions(before=batch_id + 1).filter(F.col("sale_time").isNotNull())
                 .join(broadcast_if_small(unsure.select("client_id"), clients), "client_id", "left_semi")
                 .groupBy("client_id").agg(F.min("sale_time").alias("first_sale"), F.max("sale_time").alias("last_sale")))
        # A client with no dated line left gets an empty row that hides its older rows.
        return kept.unionByName(unsure.join(edges, "client_id", "left"))

    # -- running the stream ---------------------------------------------------
    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process every export file not processed yet, then stop."""
        reader = self.spark.readStream.schema(tables.SALES_RECORDS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        fs, hpath = worktables._fs_path(self.spark, self.source)
        if fs.getFileStatus(hpath).isDirectory():
            folder = self.source
        else:
            # A table stored as one file: watch its folder for that name only.
            folder = str(hpath.getParent().toString())
            reader = reader.option("pathGlobFilter", hpath.getName())
        query = (reader.parquet(folder).writeStream
                 .foreachBatch(lambda df, batch_id: self.apply_batch(df, batch_id))
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    # -- the result tables ------------------------------------------
    def clean_lines(self) -> DataFrame:
        return self.current_versions().filter(F.col("sale_time").isNotNull())

    def quarantine(self) -> DataFrame:
        return (self.current_versions().filter(F.col("sale_time").isNull())
                .select("line_id", "sales_date", "exported_at",
                        F.when(F.col("sales_date").isNull() | (F.trim("sales_date") == ""), "sales_date missing")
                        .otherwise("sales_date not a valid date").alias("reason")))

    def daily_revenue(self) -> DataFrame:
        return (self.deltas().groupBy("product_id", "sale_day")
                .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").alias("lines"))
                .filter(F.col("lines") > 0))

    def client_activity(self) -> DataFrame:
        return (self.activity().filter(F.col("frequency") > 0)
                .select("client_id", "first_sale", "last_sale", "frequency", "monetary"))


def export_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> ExportStream:
    stream = ExportStream(spark, tables.table_path(tables_dir, "sales_records"))
    stream.run(max_files_per_trigger)
    return stream


def run_sales_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines maintained from the export stream (upsert by line id)."""
    return export_stream(spark, tables_dir).clean_lines().select(
        "line_id", "client_id", "product_id", "product_name", "sale_time", "revenue", "discount",
        "quantity", "branch", "exported_at")


def run_product_revenue_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and line count per product from the export stream."""
    return export_stream(spark, tables_dir).daily_revenue()


def run_client_activity_upsert(spark: SparkSession, tables_dir: str, days_per_batch: int = 600) -> DataFrame:
    """Per-client activity, merged from batches of ``days_per_batch`` export
    days that are applied in the order of their dates."""
    raw = tables.sales_records(spark, tables_dir)
    stream = ExportStream(spark, tables.table_path(tables_dir, "sales_records"),
                          f"|{days_per_batch}|{worktables.input_fingerprint(raw)}")
    day = F.unix_date(F.to_date("exported_at"))
    first, last = raw.agg(F.min(day), F.max(day)).first()
    for number in range(0 if first is None else (last - first) // days_per_batch + 1):
        start = first + number * days_per_batch
        stream.apply_batch(raw.filter((day >= start) & (day < start + days_per_batch)), number)
    return stream.client_activity()


# What the streamed tables equal once the whole export table has arrived:
# the same results computed in one batch over the clean lines.
SALES_INGEST_STREAM_SQL = CLEAN_LINES_SQL + """
SELECT line_id, client_id, product_id, product_name, sale_time, revenue, discount, quantity, branch, exported_at
FROM clean_lines
"""

PRODUCT_REVENUE_DAILY_SQL = CLEAN_LINES_SQL + """
SELECT product_id, CAST(sale_time AS DATE) AS sale_day,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue, count(*) AS lines
FROM clean_lines WHERE product_id IS NOT NULL GROUP BY ALL
"""

CLIENT_ACTIVITY_SQL = CLEAN_LINES_SQL + """
SELECT client_id, min(sale_time) AS first_sale, max(sale_time) AS last_sale, count(*) AS frequency,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS monetary
FROM clean_lines WHERE client_id IS NOT NULL GROUP BY client_id
"""
