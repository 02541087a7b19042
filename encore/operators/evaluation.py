"""Evaluation of class predictions: confusion counts, weighted metrics,
per-class reports and precision-recall curves.

Everything is computed from a prediction table ``(group, label,
prediction[, score])`` with aggregates; the per-class arithmetic runs on
the small confusion table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .ordering import range_cuts, range_index

CLASSES = (0, 1, 2)


def confusion(pred: DataFrame, group: str = "family", classes=CLASSES) -> DataFrame:
    """(group, actual, predicted, n) with every class pair present per group."""
    counts = pred.groupBy(group, F.col("label").alias("actual"),
                          F.col("prediction").alias("predicted")).agg(F.count(F.lit(1)).alias("_n"))
    grid = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                     for a in classes for p in classes])
    cells = pred.select(group).distinct().select(group, F.explode(grid).alias("_c")).select(
        group, "_c.actual", "_c.predicted")
    return (cells.join(counts, [group, "actual", "predicted"], "left")
            .select(group, "actual", "predicted", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n")))


def per_class(conf: DataFrame, group: str = "family") -> DataFrame:
    """(group, class, precision, recall, f1, support, correct) with 0/0 counted as 0."""
    by_actual = conf.groupBy(group, F.col("actual").alias("cls")).agg(F.sum("n").alias("support"))
    by_pred = conf.groupBy(group, F.col("predicted").alias("cls")).agg(F.sum("n").alias("predicted_n"))
    correct = conf.where(F.col("actual") == F.col("predicted")).select(
        group, F.col("actual").alias("cls"), F.col("n").alias("correct"))
    t = by_actual.join(by_pred, [group, "cls"]).join(correct, [group, "cls"])
    p = F.when(F.col("predicted_n") > 0, F.col("correct") / F.col("predicted_n")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(0.0)
    t = t.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(0.0)
    return t.withColumn("f1", f1)


def weighted_metrics(conf: DataFrame, group: str = "family") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group."""
    pc = per_class(conf, group)
    total = F.sum("support")
    return pc.groupBy(group).agg(
        (F.sum("correct") / total).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"))


def classification_report(conf: DataFrame, group: str = "family") -> DataFrame:
    """Per-class rows, then 'accuracy', 'macro avg' and 'weighted avg' per group."""
    pc = per_class(conf, group)
    classes = pc.select(group, F.col("cls").cast("string").alias("row_name"), "precision", "recall",
                        "f1", F.col("support").cast("bigint"), F.col("cls").alias("_o"))
    total = F.sum("support")
    acc = pc.groupBy(group).agg(
        F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), (F.sum("correct") / total).alias("f1"),
        total.cast("bigint").alias("support"), F.lit(100).alias("_o"))
    macro = pc.groupBy(group).agg(
        F.lit("macro avg").alias("row_name"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        total.cast("bigint").alias("support"), F.lit(101).alias("_o"))
    weighted = pc.groupBy(group).agg(
        F.lit("weighted avg").alias("row_name"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
        total.cast("bigint").alias("support"), F.lit(102).alias("_o"))
    return (classes.unionByName(acc).unionByName(macro).unionByName(weighted)
            .orderBy(group, "_o").drop("_o"))


def precision_recall(pred: DataFrame, score: str, positive: int, group: str = "family") -> DataFrame:
    """(group, threshold, precision, recall) of flagging ``score >= t`` at each distinct score,
    plus a NULL-threshold row with precision 1 and recall 0.

    Rows are first counted per distinct score.  Running sums, from the highest
    score down, go over the scores of one range in one task; what the ranges above
    hold is added from one row per range.
    """
    per_score = cut_lineage(pred.groupBy(group, F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("label") == positive).alias("_pos")))
    ranged = per_score.withColumn("_r", range_index(F.col("threshold"), range_cuts(per_score, "threshold")))
    down = Window.partitionBy(group).orderBy(F.col("_r").desc())
    above = ranged.groupBy(group, "_r").agg(F.sum("_n").alias("_n"), F.sum("_pos").alias("_pos")).select(
        group, "_r", (F.sum("_n").over(down) - F.col("_n")).alias("_n_above"),
        (F.sum("_pos").over(down) - F.col("_pos")).alias("_pos_above"),
        F.sum("_pos").over(Window.partitionBy(group)).alias("_positives"))
    within = Window.partitionBy(group, "_r").orderBy(F.col("threshold").desc())
    flagged = F.col("_pos_above") + F.sum("_pos").over(within)
    curve = ranged.join(above, [group, "_r"]).select(
        group, "threshold", (flagged / (F.col("_n_above") + F.sum("_n").over(within))).alias("precision"),
        F.when(F.col("_positives") > 0, flagged / F.col("_positives")).otherwise(0.0).alias("recall"))
    ends = pred.select(group).distinct().select(group, F.lit(None).cast("double").alias("threshold"),
                                                F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return curve.unionByName(ends)
