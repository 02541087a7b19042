"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_NAMES = ["employee", "sex_list", "shopper", "invoice", "invoice_line", "track",
                "album", "artist", "genre", "media_type", "playlist", "playlist_track"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def normalize(rows, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, ref_rows, places=6):
    a = normalize(spark_rows, places)
    b = normalize(ref_rows, places)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def write_sources(spark, folder: str, rows: dict) -> str:
    """Write a source folder with the given rows per table (empty tables elsewhere)."""
    from encore.sources.schemas import SOURCE_SCHEMAS
    for name, schema in SOURCE_SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
