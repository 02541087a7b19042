"""Sampling, nearest neighbours and evaluation on rows built by the test."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from encore.operators import evaluation as ev
from encore.operators.sampling import stratified_folds, stratified_split


def labelled(spark, sizes=(37, 52, 11)):
    rows = [(i * 7 + 3, c) for c, m in enumerate(sizes) for i in range(sum(sizes[:c]), sum(sizes[:c]) + m)]
    return spark.createDataFrame(rows, "employee_id long, label int")


def test_folds_keep_class_proportions_and_repeat(spark):
    df = labelled(spark)
    a = {r["employee_id"]: r["fold"] for r in stratified_folds(df, "employee_id", "label").collect()}
    b = {r["employee_id"]: r["fold"] for r in stratified_folds(df.repartition(5), "employee_id", "label").collect()}
    assert a == b
    labels = {r["employee_id"]: r["label"] for r in df.collect()}
    for c in (0, 1, 2):
        sizes = Counter(f for i, f in a.items() if labels[i] == c)
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_split_sizes_per_class(spark):
    df = labelled(spark)
    got = stratified_split(df, "employee_id", "label").groupBy("label", "split").count().collect()
    sizes = {(r["label"], r["split"]): r["count"] for r in got}
    for c, m in enumerate((37, 52, 11)):
        held = math.ceil(0.2 * m)
        assert sizes[(c, "train")] == m - held
        assert sizes[(c, "test")] == math.ceil(held / 2)
        assert sizes.get((c, "validation"), 0) == held - math.ceil(held / 2)


def test_confusion_and_metrics(spark):
    rows = [("m", 0, 0), ("m", 0, 1), ("m", 1, 1), ("m", 1, 1), ("m", 2, 1)]
    pred = spark.createDataFrame(rows, "family string, label int, prediction int")
    conf = ev.confusion(pred)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in conf.collect()}
    assert len(cells) == 9 and cells[(2, 2)] == 0 and cells[(2, 1)] == 1
    w = ev.weighted_metrics(conf).first()
    assert math.isclose(w["accuracy"], 3 / 5)
    assert math.isclose(w["recall"], w["accuracy"])
    p = [1.0, 2 / 4, 0.0]
    r = [1 / 2, 1.0, 0.0]
    f = [2 * a * b / (a + b) if a + b else 0.0 for a, b in zip(p, r)]
    support = [2, 2, 1]
    assert math.isclose(w["precision"], sum(x * s for x, s in zip(p, support)) / 5)
    assert math.isclose(w["f1"], sum(x * s for x, s in zip(f, support)) / 5)
    report = {r["row_name"]: r for r in ev.classification_report(conf).collect()}
    assert report["2"]["precision"] == 0.0 and report["2"]["support"] == 1
    assert report["accuracy"]["precision"] is None and math.isclose(report["accuracy"]["f1"], 0.6)
    assert math.isclose(report["macro avg"]["f1"], sum(f) / 3)


def test_precision_recall_curve(spark):
    rows = [("m", 2, 0.9), ("m", 0, 0.8), ("m", 2, 0.8), ("m", 1, 0.1)]
    pred = spark.createDataFrame(rows, "family string, label int, score double")
    got = {r["threshold"]: (r["precision"], r["recall"]) for r in ev.precision_recall(pred, "score", 2).collect()}
    assert got[0.9] == (1.0, 0.5)
    assert got[0.8] == (2 / 3, 1.0)
    assert got[0.1] == (0.5, 1.0)
    assert got[None] == (1.0, 0.0)


def test_position_without_fold(spark):
    from encore.operators.sampling import position_without_fold
    df = spark.createDataFrame([(p,) for p in range(40)], "pos long")
    for f in range(5):
        got = [r[0] for r in df.where(df.pos % 5 != f).orderBy("pos")
               .select(position_without_fold(df.pos, f, 5)).collect()]
        assert got == list(range(len(got)))
