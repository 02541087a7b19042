"""From raw documents to a training mix: every stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.corpus import corpus_table, single_spaced, stored
from encore.llm.decontaminate import find_leaks
from encore.llm.exact_dedup import exact_duplicates
from encore.llm.mixing import mix_sources
from encore.llm.quality import graded_labels, select_quality, train_quality_model
from encore.llm.simhash import near_duplicates


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, apart from the columns that stages add, which may have any name.

    ``key`` and ``check`` are equal only for rows of equal ``doc_id`` and text; ids may be null or repeat.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"),
                       F.xxhash64("text", "doc_id", F.length("text")).alias("check"))


def _by_key(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed`` as documents under their ``key`` in place of ``doc_id``."""
    return keyed.select(F.col("key").alias("doc_id"), "row.text", *(["row.source"] if "source" in keyed.schema["row"].dataType.names else []))


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop toxic documents and those of low quality, by a model of the rated ones."""
    return select_quality(docs, train_quality_model(docs, graded_labels(corpus_table(spark, source_dir, "labels"))))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the smallest ``doc_id``."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text")).distinct()
    marked = _keyed(docs).withColumn("digest", F.sha2(single_spaced(F.coalesce("row.text", F.lit(""))), 256))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_text"))
    found = marked.join(kept, same, "left_semi").withColumn("id", F.col("row.doc_id"))
    return found.dropDuplicates(["id", "digest"]).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest ``doc_id``."""
    keyed = _keyed(docs)
    groups = near_duplicates(_by_key(keyed), shingle_words=3, max_bits=2).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("id").isNull(), "id", "key")  # a row without doc_id comes last
    first = keyed.select("key", F.col("row.doc_id").alias("id")).join(groups, "key").groupBy("component_id").agg(
        F.min_by("key", order).alias("key"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key", "check"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    keyed = _keyed(docs)
    leaks = find_leaks(_by_key(keyed), corpus_table(spark, source_dir, "benchmark")).select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(leaks, "key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    keyed = _keyed(docs)
    mixed = mix_sources(_by_key(keyed)).withColumnRenamed("doc_id", "key")
    return keyed.select("key", "row.doc_id").distinct().join(mixed, "key").drop("key")


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = corpus_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
