"""Reading corpus tables and the definitions of words and white space they share."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_location
from ..sources.storage import new_version_id, write_new

# White space is the blank and the five control characters from tab to carriage return.
WORD = r"[^ \t-\r]+"
# Runs that one blank does not already stand for; single blanks are left alone.
LOOSE_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(source_dir, f"{name}.parquet"))


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def single_spaced(text: Column) -> Column:
    """``text`` with every run of white space replaced by one blank."""
    return F.regexp_replace(text, LOOSE_SPACE, " ")


def in_slices(batch: pa.RecordBatch, sizes: pa.Array, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in slices whose ``sizes`` add up to ``most``; a larger row stands alone."""
    start, held = 0, 0
    for i, size in enumerate(sizes.to_pylist()):
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    yield batch.slice(start)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once to the shared work folder and read it back.

    Later jobs then read only the columns they need, and a lost executor costs
    a reread instead of a recomputation.
    """
    return write_new(df, work_location(df.sparkSession, "corpus", name, new_version_id()))


def stored_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`stored`, in buckets of ``key``: later joins on it leave these rows where they are."""
    spark, version = df.sparkSession, new_version_id()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{version.replace('-', '_')}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key)
     .option("path", work_location(spark, "corpus", name, version)).saveAsTable(table))
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name in the catalog; the files stay
    return rows
