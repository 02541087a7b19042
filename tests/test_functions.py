"""Scalar expressions: ages, truncated means, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from encore.functions.dates import age_years, as_date_literal
from encore.functions.numeric import round_half_even, truncated_mean
from encore.functions.text import normalized_key


def test_age_on_leap_day_birthdays(spark):
    df = spark.createDataFrame([(dt.date(1984, 2, 29),)], "birth date")
    out = df.select(age_years(F.col("birth"), as_date_literal("2025-02-27")).alias("a"),
                    age_years(F.col("birth"), as_date_literal("2025-02-28")).alias("b"),
                    age_years(F.col("birth"), as_date_literal("2024-02-28")).alias("c"),
                    age_years(F.col("birth"), as_date_literal("2024-02-29")).alias("d")).first()
    assert (out["a"], out["b"], out["c"], out["d"]) == (40, 41, 39, 40)


def test_truncated_mean(spark):
    df = spark.createDataFrame(
        [(Decimal("720.16"), 126), (Decimal("2.00"), 3), (None, 0), (Decimal("-1.00"), 3)],
        "total decimal(20,2), n long")
    got = [r[0] for r in df.select(truncated_mean(F.col("total"), F.col("n"))).collect()]
    assert got == [Decimal("5.715555"), Decimal("0.666666"), None, Decimal("-0.333333")]


def test_round_half_even_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = (rng.normal(size=2000) * 1000).round(4).tolist() + [0.125, 0.375, 2.5, -2.5, 1.005]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    want = np.round(np.array(values), 2).tolist()
    assert got == want


def test_values_that_differ_in_white_space_and_case_share_a_key(spark):
    values = ["Canada", " canada\t", "\nCANADA\r\n", "\u00a0Canada\u3000", "\x0bCanada\x1f"]
    keys = spark.createDataFrame([(v,) for v in values], "v string").select(normalized_key(F.col("v"))).distinct().collect()
    assert [r[0] for r in keys] == ["CANADA"]
