"""Exact duplicates: equal texts, white space aside, keep one document.

Copies are combined in three steps, each grouping by the content itself and
not only by its digest, so texts whose digests collide stay apart:

1. every task combines the copies it has read (the map side of the first
   aggregate);
2. what is left of a text is combined within its salt, which spreads a text
   that a large part of the corpus shares over many tasks;
3. the winners of the salts, a few rows for any text, are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table, single_spaced, whole_text


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``.  The smallest
    ``doc_id`` of equal texts stays.  A null text equals the empty text.  Rows
    that repeat a ``doc_id`` count each in ``group_size`` and share its
    decision.  A row without ``doc_id`` stays only where no equal text has
    one.  An empty table gives an empty result.
    """
    content = single_spaced(whole_text())
    # two independent digests stand for the content where rows look up their group
    digests = docs.select("doc_id", content.alias("content")).select(
        "doc_id", "content", F.sha2("content", 256).alias("text_sha256"),
        F.xxhash64("content").alias("second_digest"))
    key = ["text_sha256", "second_digest"]
    groups = (
        digests.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy(*key, "content", "salt").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))
        .groupBy(*key, "content").agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .drop("content"))
    return digests.drop("content").join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table."""
    return exact_duplicates(corpus_table(spark, source_dir, "documents"))
