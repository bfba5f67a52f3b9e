"""Write-once result tables in the shared work folder.

Jobs that must survive a stop write each result to its own folder and only
read folders that were committed.  A folder is committed when Spark's output
committer has written its ``_SUCCESS`` marker.  A rerun that finds a committed
table reuses it; one that finds an unfinished attempt starts a new attempt next
to it, so nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "salescope.work.dir"
ROWS_TOGETHER = 1_000_000  # of narrow tables, per partition


def work_dir(spark: SparkSession) -> str | None:
    """Shared folder for work tables: ``salescope.work.dir``, else a folder
    under the cluster's checkpoint directory; ``None`` when neither is set."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/salescope-work"
    return None


def shared_folder(spark: SparkSession) -> str:
    """The work folder; a session in one process may do with a temporary one."""
    if folder := work_dir(spark):
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="salescope-")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def committed_attempt(spark: SparkSession, table_path: str) -> str | None:
    """The committed attempt folder of a table, or ``None``."""
    fs, hpath = _fs_path(spark, table_path)
    if not fs.exists(hpath):
        return None
    attempts = sorted(
        str(status.getPath().toString())
        for status in fs.listStatus(hpath)
        if status.isDirectory() and status.getPath().getName().startswith("attempt=")
    )
    for attempt in attempts:
        if path_exists(spark, attempt + "/_SUCCESS"):
            return attempt
    return None


def write_once(df: DataFrame, table_path: str, fmt: str = "parquet",
               partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` unless the table is already committed; return its folder."""
    spark = df.sparkSession
    done = committed_attempt(spark, table_path)
    if done is not None:
        return done
    attempt = f"{table_path.rstrip('/')}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(attempt)
    return attempt


def input_fingerprint(*frames: DataFrame) -> str:
    """A short digest of the files behind DataFrames read from storage, and
    of the package version.

    Names, lengths and modification times count, so new files and files
    replaced under the same name both mean new input and a new set of work
    tables; a new version of the code does not reuse tables written by an
    older one.
    """
    from salescope import __version__

    digest = hashlib.sha1(__version__.encode("utf-8"))
    for frame in frames:
        names = set(frame.inputFiles())
        known = {}
        for folder in sorted({name.rsplit("/", 1)[0] for name in names}):
            fs, path = _fs_path(frame.sparkSession, unquote(folder))
            for status in fs.listStatus(path):  # one call for all files of a folder
                known[status.getPath().toUri().toString()] = status
        for name in names - known.keys():
            fs, path = _fs_path(frame.sparkSession, unquote(name))
            known[name] = fs.getFileStatus(path)
        found = [f"{name}|{known[name].getLen()}|{known[name].getModificationTime()}" for name in names]
        digest.update("\0".join(sorted(found)).encode("utf-8"))
    return digest.hexdigest()[:16]


def model_folder(data: DataFrame, name: str, *settings) -> str | None:
    """Where a model learned from ``data`` with these settings is kept."""
    base = work_dir(data.sparkSession)
    if base is None:
        return None
    return f"{base}/{name}/{input_fingerprint(data)}-{hashlib.sha1(repr(settings).encode()).hexdigest()[:10]}"


def tables_once(spark: SparkSession, folder: str | None, fit) -> list[DataFrame]:
    """The tables that ``fit()`` returns, fitted once per folder.

    They are committed one after the other and fitted again unless all are there.
    """
    if folder is None:
        return [cut_lineage(table) for table in fit()]
    done = committed_attempt(spark, f"{folder}/last")
    if done is None:
        *first, last = fit()
        for number, table in enumerate(first):
            write_once(table, f"{folder}/{number}")
        done = write_once(last, f"{folder}/last")
    folders, number = [], 0
    while path := committed_attempt(spark, f"{folder}/{number}"):
        folders.append(path)
        number += 1
    return [spark.read.parquet(path) for path in [*folders, done]]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a table a job reads several times.

    Uses a reliable checkpoint in the cluster's checkpoint directory, so a
    lost executor re-reads the written table instead of replaying the plan;
    without a checkpoint directory the table is persisted instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def kept_together(df: DataFrame, key: str) -> DataFrame:
    """``df`` held by the executors, all rows of a ``key`` in one partition and in order.

    Sums, windows and joins by ``key`` then need neither a shuffle nor a sort,
    however often they run; a checkpoint forgets how its rows were dealt out.
    Partitions are few and large, since every one of them adds to what sums by
    another key shuffle.  ``df`` is read twice.  The caller releases the table
    with ``unpersist``.
    """
    from pyspark import StorageLevel

    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_TOGETHER)
    kept = df.repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def model_once(spark: SparkSession, folder: str, fit, load):
    """Fit an MLlib model once per folder and load it afterwards.

    ``fit()`` returns a model with ``save``; ``load(path)`` reads it back.
    The attempt is committed by a marker table written after the model.
    """
    fs, hpath = _fs_path(spark, folder)
    if fs.exists(hpath):
        for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
            attempt = str(status.getPath().toString())
            if status.isDirectory() and path_exists(spark, attempt + "/marker/_SUCCESS"):
                return load(attempt + "/model")
    attempt = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"
    model = fit()
    model.save(attempt + "/model")
    spark.createDataFrame([(1,)], "done int").write.parquet(attempt + "/marker")
    return model
