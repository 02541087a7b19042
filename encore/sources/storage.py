"""Table storage: staging and warehouse folders, versioned writes and publication.

Nothing is ever overwritten or deleted.  Each write of a table goes to a new
version folder (``<table>/v=<time>-<id>``) through Spark's commit protocol
and only then is a row naming it appended to the table's ``_versions`` log;
readers take the newest logged version.  A write stopped half-way leaves an
unlogged folder that no reader sees, and a rerun logs a complete new
version, so a restart never shows a partial or doubled table.  A warehouse
build is written to its own folder the same way and becomes visible only
when it is appended to the ``published`` log.  Old versions can be pruned
by whoever operates the storage; the library only adds.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_location

# Session setting naming the warehouse root; when unset, a folder under the
# shared checkpoint folder is used.
WAREHOUSE_CONF = "spark.encore.warehouse.dir"


def fingerprint(*parts: str) -> str:
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Root folder of the staging layer and warehouse builds for ``source_dir``."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return work_location(spark, "warehouse", fingerprint(source_dir))


def new_version_id() -> str:
    """A fresh, time-ordered folder name."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def write_new(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at a path that must not exist yet, and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _log(table_dir: str) -> str:
    return posixpath.join(table_dir, "_versions")


def write_version(df: DataFrame, table_dir: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``table_dir`` and log it."""
    spark = df.sparkSession
    path = posixpath.join(table_dir, f"v={new_version_id()}")
    written = write_new(df, path, partition_by)
    entry = spark.createDataFrame([(path, int(time.time() * 1000))], "path string, written_ms bigint")
    entry.coalesce(1).write.mode("append").parquet(_log(table_dir))
    return written


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The rows at ``path``, or None before the first are written; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def source_files(spark: SparkSession, paths) -> DataFrame:
    """Path, size and modification time of every file behind the tables at ``paths``, from the file listing alone."""
    return spark.read.format("binaryFile").load(list(paths)).select(
        F.col("path").alias("file_path"), F.col("length").alias("file_size"), F.col("modificationTime").alias("file_modification_time"))


def files_identity(files: DataFrame) -> str:
    """A name for a set of files as :func:`source_files` lists them."""
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return fingerprint(str(row[0]), str(row[1]))


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest logged version, or None before the first write."""
    log = read_if_written(spark, _log(table_dir), "path string, written_ms bigint")
    row = log.orderBy(F.col("written_ms").desc(), F.col("path").desc()).limit(1).first() if log else None
    return row["path"] if row else None


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no version of {table_dir} has been written")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    return latest_version(spark, table_dir) is not None


def publish(spark: SparkSession, root: str, build_path: str) -> None:
    """Make ``build_path`` the warehouse readers see by appending to the log."""
    log = posixpath.join(root, "published")
    entry = spark.createDataFrame([(build_path, int(time.time() * 1000))],
                                  "build_path string, published_ms bigint")
    entry.coalesce(1).write.mode("append").parquet(log)


def published_build(spark: SparkSession, root: str) -> str | None:
    """The build folder readers should use, or None before the first publication."""
    log = read_if_written(spark, posixpath.join(root, "published"), "build_path string, published_ms bigint")
    row = log.orderBy(F.col("published_ms").desc()).limit(1).first() if log else None
    return row["build_path"] if row else None
