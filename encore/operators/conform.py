"""Shaping a query result to a target table: renames, casts and defaults.

A default fills a column the result does not have; an explicit NULL in a
column it has stays NULL (as a database insert with a column list behaves).
Every column of the target is produced by one ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType, renames: dict | None = None,
                   defaults: dict | None = None) -> DataFrame:
    """Columns of ``schema``, in order, cast to its types.

    ``renames`` maps target names to source columns; ``defaults`` gives the
    value of target columns missing from ``df``.  A target column with
    neither a source nor a default raises ``ValueError``.
    """
    renames = renames or {}
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        source = renames.get(field.name, field.name)
        if source in df.columns:
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"no source or default for column {field.name}")
    return df.select(*cols)


def add_default_column(df: DataFrame, name: str, default) -> DataFrame:
    """Replace or add ``name`` holding ``default`` in every row (rerunning changes nothing)."""
    return df.withColumn(name, F.lit(default))
