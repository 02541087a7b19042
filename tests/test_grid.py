"""Grid search bookkeeping on a small frame made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.plans import modelling


def frame(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(90):
        c = i % 3
        rows.append((i, c, i // 3 % 5, c + rnd.gauss(0, 0.3), c * 2 + rnd.gauss(0, 0.3), rnd.gauss(0, 1)))
    return spark.createDataFrame(rows, "employee_id long, label int, fold int, z_total_invoices double, "
                                       "z_avg_revenue double, z_annual_revenue double")


def test_grid_scores_keep_grid_order_and_pick_the_first_best(spark):
    grid = [("knn", {"n_neighbors": 3}), ("decision_tree", {"max_depth": 10}), ("knn", {"n_neighbors": 5}),
            ("decision_tree", {"max_depth": 20})]
    df = frame(spark)
    scores = modelling.grid_scores(df, grid, folds=5)
    assert [(s[0], s[1], s[3]) for s in scores] == [
        ("knn", "n_neighbors=3", 0), ("decision_tree", "max_depth=10", 1),
        ("knn", "n_neighbors=5", 2), ("decision_tree", "max_depth=20", 3)]
    assert all(0.8 < s[2] <= 1.0 for s in scores)
    best = modelling.best_of(scores)
    assert best["decision_tree"][3] == 1 or scores[3][2] > scores[1][2]
    # the shared k-NN search gives the same accuracy as a search per k
    held, train = df.where(F.col("fold") == 0), df.where(F.col("fold") != 0)
    shared = dict(modelling.knn_fold_accuracies(train, held, [(0, 3), (2, 5)]))
    for i, k in ((0, 3), (2, 5)):
        pred = modelling._fit_predict("knn", {"n_neighbors": k}, train, held)
        assert abs(shared[i] - modelling._accuracy(pred)) < 1e-12


def test_a_large_cohort_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(modelling, "TASK_ROWS", 20)
    cohort = frame(spark).drop("fold").withColumn("performance_label_encoded", F.col("label"))
    assert modelling.with_folds_and_split(cohort).rdd.getNumPartitions() == 5
