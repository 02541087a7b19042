"""Approximate answers for data too large for exact ones.

Quantiles come from ``percentile_approx`` (mergeable quantile sketches,
rank error 1/accuracy), distinct counts from ``approx_count_distinct``
(HyperLogLog++), so both run as ordinary partial and final aggregates with
no shuffle of the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import SourceTables
from .seller import label_by_edges, seller_cohort

QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)
# Sketch accuracy: rank error at most n / accuracy, well inside one percent.
SKETCH_ACCURACY = 10000
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, col: str, probs=QUANTILE_PROBS,
                     accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """(p, value) with each value a data value of rank within n / accuracy of p * n."""
    sketch = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"))
    return sketch.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        "value")


def approx_invoice_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of invoice totals (one per invoice id) within one percent rank error."""
    return approx_quantiles(SourceTables(spark, source_dir).invoices("total"), "total")


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per calendar month (HyperLogLog++)."""
    inv = SourceTables(spark, source_dir).invoices("customer_id", "invoice_date")
    return inv.groupBy(F.year("invoice_date").cast("int").alias("year"),
                       F.month("invoice_date").cast("int").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers"))


def approx_performance_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Performance classes from sketch-based revenue tertiles (rank error under n / 1000)."""
    cohort = cut_lineage(seller_cohort(spark, source_dir))
    edges = cohort.agg(F.percentile_approx("total_revenue", [1 / 3, 2 / 3], 1000)).first()[0] or []
    return label_by_edges(cohort, "total_revenue", edges).select(
        "employee_id", "total_revenue", "performance_label", "performance_label_encoded")


def approx_top_tracks_by_units(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` best-selling tracks by units over distinct lines.

    Units per track are combined map-side, so each partition ships one row
    per track it saw (the catalogue bounds that), and the top ``n`` is a
    per-partition top-n and a merge; the counts it returns are exact, which
    is within any error bound.
    """
    per_track = SourceTables(spark, source_dir).lines("track_id", "quantity").groupBy("track_id").agg(
        F.sum("quantity").cast("bigint").alias("est_units"))
    order = [F.col("est_units").desc(), F.col("track_id")]
    top = per_track.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "track_id", "est_units")
