"""Profiles of the seller cohort: the numbers behind the analysis charts.

Value counts, class sizes and class means, the correlation heatmap, box
plots, histograms and the pair plot are each returned as a table, so they
can be charted anywhere and compared across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling as P
from ..session import cut_lineage
from .modelling import INPUTS, modelling_frame
from .seller import (COHORT_COLUMNS, labelled_cohort, seller_cohort, standardized_cohort,
                     tenure_features)

PAIR_PLOT_FEATURES = ("employee_age", "total_invoices", "avg_revenue")


def revenue_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many cohort employees share each total revenue value."""
    return P.value_counts(seller_cohort(spark, source_dir), "total_revenue")


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of cohort employees in each performance class."""
    labelled = labelled_cohort(seller_cohort(spark, source_dir))
    return labelled.groupBy("performance_label_encoded", "performance_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def feature_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the seven cohort columns (49 rows)."""
    return P.correlation_matrix(seller_cohort(spark, source_dir), COHORT_COLUMNS)


def revenue_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of total revenue over all employees, before the cohort filter."""
    return P.box_stats(cut_lineage(tenure_features(spark, source_dir)), "total_revenue")


def training_feature_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of the three scaled inputs over the training split."""
    train = modelling_frame(spark, source_dir).where(F.col("split") == "train")
    return P.union_all([P.box_stats(train, c) for c in INPUTS])


def feature_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty equal-width bins per scaled input over the whole cohort (60 rows)."""
    return P.histograms(cut_lineage(standardized_cohort(spark, source_dir)), INPUTS, 20)


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return cut_lineage(labelled_cohort(seller_cohort(spark, source_dir)).withColumn(
        "label", F.col("performance_label_encoded")))


def class_density_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class smoothed densities of age, invoice count and mean revenue (pair-plot diagonal)."""
    return P.class_densities(_labelled(spark, source_dir), PAIR_PLOT_FEATURES, "label", 200)


def pair_plot_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """2-D bin counts per feature pair and class (pair-plot scatter panels)."""
    return P.pair_bins(_labelled(spark, source_dir), PAIR_PLOT_FEATURES, "label", 20)


def performance_class_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and average features of each performance class."""
    labelled = labelled_cohort(seller_cohort(spark, source_dir))
    return labelled.groupBy("performance_label_encoded", "performance_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}")
          for c in ("employee_age", "tenure", "total_invoices", "total_revenue", "avg_revenue",
                    "annual_revenue")],
        F.min("total_revenue").alias("min_total_revenue"),
        F.max("total_revenue").alias("max_total_revenue"))
