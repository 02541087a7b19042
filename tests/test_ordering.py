"""Order statistics and dense keys against sorting in Python."""

from __future__ import annotations

import random

from encore.operators.ordering import dense_keys, interpolated_quantiles, order_statistics, store_numbered

import numpy as np


def test_order_statistics_with_a_hot_value(spark):
    rnd = random.Random(3)
    values = [0.0] * 400 + [rnd.uniform(-50, 50) for _ in range(800)] + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    clean = sorted(v for v in values if v is not None)
    positions = [0, 1, 399, 400, 600, 1199]
    got = order_statistics(df, "v", positions, ranges=16)
    assert got == {p: clean[p] for p in positions}


def test_interpolated_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    values = [rnd.randint(0, 30) * 1.5 for _ in range(501)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    n, q = interpolated_quantiles(df, "v", [0.25, 0.5, 0.75, 1 / 3])
    assert n == 501
    for p, v in q.items():
        assert abs(v - float(np.quantile(values, p))) < 1e-9


def test_dense_keys_are_one_to_n_under_any_partitioning(spark):
    ids = random.Random(1).sample(range(10_000_000), 3000)
    base = spark.createDataFrame([(i,) for i in ids], "id long")
    want = {i: k + 1 for k, i in enumerate(sorted(ids))}
    for parts in (1, 5, 13):
        got = {r["id"]: r["key"] for r in dense_keys(base.repartition(parts), "id", "key", ranges=9).collect()}
        assert got == want


def test_stored_rows_are_numbered_in_order_and_only_where_counted(spark, scratch):
    ids = random.Random(2).sample(range(10_000_000), 3000)
    rows = [(i, True if i % 7 else None) for i in ids]
    df = spark.createDataFrame(rows, "id long, counted boolean").repartition(5)
    got = {r["id"]: r["key"] for r in store_numbered(df, "id", "key", "counted", len(rows), scratch + "/n").collect()}
    want = {i: k + 1 for k, i in enumerate(sorted(i for i in ids if i % 7))}
    assert got == {i: want.get(i) for i in ids}
    assert store_numbered(df.limit(0), "id", "key", "counted", 0, scratch + "/empty").count() == 0
