"""Conforming results to target tables."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from encore.operators.conform import add_default_column, conform_schema


def test_defaults_fill_only_missing_columns(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id long, state string")
    target = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("state", T.StringType()),
                           T.StructField("discount", T.DoubleType())])
    out = conform_schema(df, target, renames={"key": "id"}, defaults={"state": "NA", "discount": 0.0})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in target]
    assert [tuple(r) for r in out.orderBy("key").collect()] == [(1, None, 0.0), (2, "x", 0.0)]
    with pytest.raises(ValueError):
        conform_schema(df, T.StructType([T.StructField("nope", T.StringType())]))


def test_add_default_column_is_idempotent(spark):
    df = spark.createDataFrame([(1, "M")], "id long, sex string")
    once = add_default_column(df, "sex", "Unknown")
    twice = add_default_column(once, "sex", "Unknown")
    assert once.columns == twice.columns == ["id", "sex"]
    assert twice.first()["sex"] == "Unknown"
