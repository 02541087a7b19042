"""The modelling queries with a short grid, on a small cohort made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from encore.plans import modelling

GRID = [("svm", {"C": 1.0, "kernel": "linear"}), ("logistic_regression", {"C": 1.0}),
        ("decision_tree", {"max_depth": None}), ("random_forest", {"n_estimators": 5}),
        ("knn", {"n_neighbors": 3}), ("knn", {"n_neighbors": 7})]
FRACTIONS = (0.1, 1.0)
SIZES = (30, 24, 18)


@pytest.fixture(scope="module")
def cohort(spark):
    rnd = random.Random(4)
    labels = [c for c, n in enumerate(SIZES) for _ in range(n)]
    rows = [(i, c, i, 1.0, 1.0, 1.5 * c + rnd.gauss(0, 0.6), rnd.gauss(0, 0.3), rnd.gauss(0, 0.3))
            for i, c in enumerate(labels)]
    return modelling.with_folds_and_split(spark.createDataFrame(
        rows, "employee_id long, performance_label_encoded int, total_invoices long, avg_revenue double, "
              "annual_revenue double, z_total_invoices double, z_avg_revenue double, z_annual_revenue double"))


@pytest.fixture()
def short_grid(monkeypatch):
    monkeypatch.setattr(modelling, "GRID", GRID)
    monkeypatch.setattr(modelling, "LEARNING_FRACTIONS", FRACTIONS)


@pytest.fixture()
def on_cohort(monkeypatch, short_grid, cohort):
    monkeypatch.setattr(modelling, "modelling_frame", lambda spark, source_dir: cohort)


def test_one_candidate_per_family_is_refitted(spark, on_cohort, cohort):
    scores = modelling.model_grid_search(spark, "").collect()
    assert [r["family"] for r in scores] == [family for family, _ in GRID]
    best = {r["family"]: r["params"] for r in scores if r["is_best"]}
    assert sum(r["is_best"] for r in scores) == len(best) == 5
    for r in scores:
        assert r["mean_accuracy"] <= max(s["mean_accuracy"] for s in scores if s["params"] == best[r["family"]])

    test_rows = {r["employee_id"]: r["label"] for r in cohort.where("split = 'test'").collect()}
    predicted = modelling.holdout_predictions(spark, "").collect()
    assert len(predicted) == 5 * len(test_rows)
    for r in predicted:
        assert r["params"] == best[r["family"]] and r["label"] == test_rows[r["employee_id"]]
        assert (r["probability"] is None) == (r["family"] == "svm")
    right = Counter(r["family"] for r in predicted if r["prediction"] == r["label"])
    assert min(right[family] for family in best) > max(Counter(test_rows.values()).values())

    importance = modelling.feature_importance(spark, "").collect()
    assert len(importance) == 6
    for family in ("decision_tree", "random_forest"):
        shares = {r["feature"]: r["importance"] for r in importance if r["family"] == family}
        assert abs(sum(shares.values()) - 1) < 1e-9
        assert max(shares, key=shares.get) == "z_total_invoices"  # the only input that tells the classes apart


def nearest_neighbour_accuracy(train, asked, k):
    right = 0
    for q in asked:
        near = sorted(train, key=lambda t: (sum((t[c] - q[c]) ** 2 for c in modelling.INPUTS), t["employee_id"]))[:k]
        votes = Counter(t["label"] for t in near)
        right += q["label"] == min(votes, key=lambda c: (-votes[c], c))
    return right / len(asked)


def test_learning_curve_fits_growing_prefixes_of_the_other_folds(spark, on_cohort, cohort):
    got = {(r["family"], r["train_fraction"]): r for r in modelling.learning_curve(spark, "").collect()}
    assert len(got) == 5 * len(FRACTIONS)
    k = next(int(r["params"].split("=")[1]) for r in modelling.model_grid_search(spark, "").collect()
             if r["family"] == "knn" and r["is_best"])
    rows = sorted(cohort.collect(), key=lambda r: r["class_pos"])
    for fraction in FRACTIONS:
        sizes, on_train, on_held = [], [], []
        for fold in range(5):
            train = []
            for c in range(3):
                others = [r for r in rows if r["label"] == c and r["fold"] != fold]
                train += others[:max(1, int(fraction * len(others)))]
            sizes.append(len(train))
            on_train.append(nearest_neighbour_accuracy(train, train, k))
            on_held.append(nearest_neighbour_accuracy(train, [r for r in rows if r["fold"] == fold], k))
        for family in modelling.FAMILIES:
            assert got[family, fraction]["train_rows"] == sum(sizes) / 5
            assert 0 <= got[family, fraction]["validation_accuracy"] <= 1
        assert abs(got["knn", fraction]["train_accuracy"] - sum(on_train) / 5) < 1e-9
        assert abs(got["knn", fraction]["validation_accuracy"] - sum(on_held) / 5) < 1e-9


def test_whole_job_from_extract_files(spark, short_grid, medium_dir):
    rows = {r["family"]: r for r in modelling.seller_performance_classification(spark, medium_dir).collect()}
    assert set(rows) == set(modelling.FAMILIES)
    for r in rows.values():
        assert 0.4 < r["accuracy"] <= 1 and 0 <= r["f1"] <= 1
        assert abs(r["recall"] - r["accuracy"]) < 1e-9
