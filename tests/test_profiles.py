"""Profiles against NumPy on rows built by the test."""

from __future__ import annotations

import math
import random

import numpy as np

from encore.operators import profiling as P


def test_correlation_matrix_matches_numpy_with_nulls_and_a_constant(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(300):
        a = rnd.gauss(0, 1)
        b = 2 * a + rnd.gauss(0, 0.5)
        c = None if i % 7 == 0 else rnd.gauss(3, 2)
        rows.append((a, b, c, 5.0))
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in P.correlation_matrix(df, ["a", "b", "c", "k"]).collect()}
    assert len(got) == 16
    arr = np.array([[x if x is not None else np.nan for x in r] for r in rows])
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            mask = ~np.isnan(arr[:, i]) & ~np.isnan(arr[:, j])
            want = 1.0 if x == y else np.corrcoef(arr[mask, i], arr[mask, j])[0, 1]
            assert abs(got[(x, y)] - want) < 1e-9
        assert got[(x, "k")] is None and got[("k", x)] is None
    assert got[("k", "k")] is None


def test_box_stats_match_numpy(spark):
    rnd = random.Random(4)
    values = [0.0] * 50 + [rnd.expovariate(0.01) for _ in range(150)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = P.box_stats(df, "v", "total_revenue").first()
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    lw = min(v for v in values if v >= q1 - 1.5 * iqr)
    uw = max(v for v in values if v <= q3 + 1.5 * iqr)
    assert r["n"] == 200
    assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
    assert r["lower_whisker"] == lw and r["upper_whisker"] == uw
    assert r["outliers"] == sum(1 for v in values if v < lw or v > uw)


def test_histograms_keep_empty_bins_and_close_the_last(spark):
    values = [0.0, 1.0, 1.0, 10.0, None]
    df = spark.createDataFrame([(v, 3.0) for v in values], "x double, k double")
    rows = {(r["feature"], r["bin"]): r for r in P.histograms(df, ["x", "k"], 20).collect()}
    assert len(rows) == 40
    counts, edges = np.histogram([0.0, 1.0, 1.0, 10.0], bins=20, range=(0.0, 10.0))
    assert [rows[("x", b)]["n"] for b in range(1, 21)] == counts.tolist()
    assert rows[("x", 20)]["n"] == 1 and rows[("x", 20)]["hi"] == 10.0
    assert rows[("k", 1)]["n"] == 5 and rows[("k", 1)]["lo"] == rows[("k", 1)]["hi"] == 3.0
    assert all(rows[("k", b)]["n"] == 0 for b in range(2, 21))


def test_class_densities_match_direct_sum(spark):
    rnd = random.Random(9)
    rows = [(rnd.gauss(40, 8), c) for c in (0, 1, 2) for _ in range(30 + 10 * c)]
    rows.append((50.0, 3))           # a one-row class is left out
    df = spark.createDataFrame(rows, "age double, label int")
    got = P.class_densities(df, ["age"], "label", 200).collect()
    assert {r["label"] for r in got} == {0, 1, 2}
    lo, hi = min(r[0] for r in rows), max(r[0] for r in rows)
    n_all = len(rows)
    for r in got[:50]:
        xs = [v for v, c in rows if c == r["label"]]
        s = float(np.std(xs, ddof=1))
        h = s * len(xs) ** (-0.2)
        x = lo + r["point"] * (hi - lo) / 199
        want = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in xs) / (math.sqrt(2 * math.pi) * n_all * h)
        assert math.isclose(r["x"], x, rel_tol=1e-9) and math.isclose(r["density"], want, rel_tol=1e-9)


def test_pair_bins_count_every_row_once_per_pair(spark):
    rows = [(float(i % 10), float(i % 7), float(i), i % 3) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label int")
    got = P.pair_bins(df, ["a", "b", "c"], "label", 20).collect()
    per_pair = {}
    for r in got:
        per_pair[(r["feature_x"], r["feature_y"])] = per_pair.get((r["feature_x"], r["feature_y"]), 0) + r["n"]
    assert len(per_pair) == 6 and set(per_pair.values()) == {100}
    assert all(1 <= r["bin_x"] <= 20 and 1 <= r["bin_y"] <= 20 for r in got)
