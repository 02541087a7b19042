"""Exact order statistics and dense ranks without a single-task window.

A window with no ``partitionBy`` (``row_number().over(Window.orderBy(x))``)
pulls every row into one task.  These helpers instead cut the ordering into
value ranges whose bounds come from an approximate quantile sketch, count
each range with an aggregate (only one number per range reaches the
driver), and order rows only inside the ranges that are needed.  The cut
points are frozen as literals once computed, so a recomputed stage after an
executor loss sees exactly the same ranges.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import write_new

RANGE_ROWS = 2_000_000  # rows that one task orders


def range_cuts(df: DataFrame, col: str, ranges: int | None = None, rel_error: float = 0.001) -> list:
    """Sorted distinct cut points splitting ``col`` into about ``ranges`` ranges, by default one per shuffle partition."""
    ranges = ranges or _default_ranges(df)
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.select(F.col(col).cast("double").alias("v")).approxQuantile("v", probs, rel_error)
    return sorted({c for c in cuts if c is not None and not math.isnan(c)})


def range_index(c: Column, cuts: list) -> Column:
    """Index of the range holding ``c``: the number of cut points ``<= c``.

    A balanced tree of ``when`` tests over literal cut points, so it stays in
    generated code and is deterministic.
    """
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c < F.lit(cuts[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))
    return build(0, len(cuts)).cast("int")


def _default_ranges(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def order_statistics(df: DataFrame, col: str, positions, ranges: int | None = None) -> dict:
    """Exact values at 0-based ``positions`` of the ascending non-NULL ``col``.

    Equal values are first collapsed to (value, count) with a map-side
    combined aggregate, so a value held by a third of the rows costs one
    row.  Distinct values are then cut into ranges; per-range counts give
    offsets, and only the ranges that contain a wanted position are ordered.
    Returns ``{position: value}``; positions outside ``[0, n)`` are skipped.
    """
    positions = sorted({int(p) for p in positions})
    counted = (df.where(F.col(col).isNotNull()).groupBy(col).count()
               .withColumnRenamed("count", "_n"))
    cuts = range_cuts(counted, col, ranges)
    ranged = counted.withColumn("_r", range_index(F.col(col).cast("double"), cuts))
    sizes = dict(ranged.groupBy("_r").agg(F.sum("_n").alias("n")).collect())
    offsets, total = {}, 0
    for r in sorted(sizes):
        offsets[r] = total
        total += sizes[r]
    starts = sorted(offsets)
    wanted: dict[int, list[int]] = {}
    for p in positions:
        if 0 <= p < total:
            i = bisect.bisect_right([offsets[r] for r in starts], p) - 1
            wanted.setdefault(starts[i], []).append(p)
    if not wanted:
        return {}
    w = Window.partitionBy("_r").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    local = (ranged.where(F.col("_r").isin(list(wanted)))
             .withColumn("_hi", F.sum("_n").over(w))
             .withColumn("_lo", F.col("_hi") - F.col("_n")))
    conds = None
    for r, ps in wanted.items():
        for p in ps:
            rel = p - offsets[r]
            cond = (F.col("_r") == r) & (F.col("_lo") <= rel) & (F.col("_hi") > rel)
            conds = cond if conds is None else conds | cond
    rows = local.where(conds).select("_r", "_lo", "_hi", col).collect()
    out = {}
    for row in rows:
        for p in wanted[row["_r"]]:
            rel = p - offsets[row["_r"]]
            if row["_lo"] <= rel < row["_hi"]:
                out[p] = row[col]
    return out


def row_count(df: DataFrame, col: str) -> int:
    return df.where(F.col(col).isNotNull()).count()


def interpolated_quantiles(df: DataFrame, col: str, probs) -> tuple[int, dict]:
    """Linearly interpolated quantiles at position ``(n - 1) * p`` (NumPy's default).

    Returns ``(n, {p: value})`` with float values; empty input gives ``(0, {})``.
    """
    n = row_count(df, col)
    if n == 0:
        return 0, {}
    needed = set()
    for p in probs:
        pos = (n - 1) * p
        needed.update({math.floor(pos), math.ceil(pos)})
    stats = order_statistics(df, col, needed)
    out = {}
    for p in probs:
        pos = (n - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = float(stats[lo]), float(stats[hi])
        out[p] = a + (pos - lo) * (b - a)
    return n, out


def dense_keys(df: DataFrame, order_col: str, name: str, ranges: int | None = None,
               cuts_from: DataFrame | None = None, tiebreak=()) -> DataFrame:
    """Add ``name`` = 1..n in ascending ``order_col`` (non-NULL), then ``tiebreak``; for dimensions.

    ``order_col`` with ``tiebreak`` must order the rows uniquely; equal
    ``order_col`` values always fall in the same range.

    The rows are cut into value ranges (frozen literal cut points), each
    range is counted, and a key is the range's offset plus the row's number
    within its range.  Every shuffle is by range, and ranges are cut anew where
    they would hold over ``RANGE_ROWS`` rows, so no task grows with the table.
    Reruns give the same keys whatever the input partitioning.  ``cuts_from`` may name a cheaper table with the
    same value distribution (a superset of the ids) to draw cut points from.
    The input is read three times (cut points, range counts, keys), so an
    expensive input should be checkpointed first.
    """
    def cut(n: int) -> tuple[list, DataFrame, dict]:
        cuts = range_cuts(df if cuts_from is None else cuts_from, order_col, n, min(0.001, 0.2 / n))
        ranged = df.withColumn("_r", range_index(F.col(order_col).cast("double"), cuts))
        return cuts, ranged, dict(ranged.groupBy("_r").count().collect())

    ranges = ranges or _default_ranges(df)
    cuts, ranged, sizes = cut(ranges)
    needed = math.ceil(sum(sizes.values()) / RANGE_ROWS)
    if needed > ranges:
        cuts, ranged, sizes = cut(needed)
    offsets, total = [], 0
    for r in range(len(cuts) + 1):
        offsets.append(total)
        total += sizes.get(r, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"),
                          F.col("_r") + 1)
    w = Window.partitionBy("_r").orderBy(order_col, *tiebreak)
    return (ranged.withColumn(name, offset + F.row_number().over(w).cast("bigint"))
            .drop("_r"))


def grow_keys(known: DataFrame, last: int):
    """A numbering like :func:`dense_keys` that keeps the keys in ``known`` (natural id, key).

    Rows with other ids get keys from ``last + 1`` on, in order of their ids.
    """
    def number(df: DataFrame, order_col: str, name: str) -> DataFrame:
        fresh = dense_keys(df.join(known, order_col, "left_anti"), order_col, name)
        return df.join(known, order_col).unionByName(fresh.withColumn(name, F.col(name) + F.lit(last).cast("bigint")))
    return number


def store_numbered(df: DataFrame, order_col: str, name: str, counted: str, rows: int, path: str) -> DataFrame:
    """Write ``df`` to ``path`` once and read it back with ``name`` = 1..n in order of ``order_col``.

    For tables too large to be read several times before they are numbered.
    Only rows where the column ``counted`` is true get a number, the others
    NULL.  ``rows``, about how many rows there are, sets how many ranges are
    sorted, each by one task; one count per range reaches the driver.
    """
    place_bits = 33  # monotonically_increasing_id: the partition, then the place in it
    ranges = max(_default_ranges(df), math.ceil(rows / RANGE_ROWS))
    placed = write_new(df.repartitionByRange(ranges, order_col)
                       .sortWithinPartitions(F.col(counted).desc_nulls_last(), order_col)
                       .withColumn("_at", F.monotonically_increasing_id()), path)
    part = F.shiftright("_at", place_bits).cast("int")
    sizes = np.zeros(ranges + 1, dtype=np.int64)
    for at, n in placed.where(counted).groupBy(part).count().collect():
        sizes[at + 1] = n
    before = F.get(F.lit(np.cumsum(sizes)), part)
    place = F.col("_at").bitwiseAND(F.lit((1 << place_bits) - 1))
    return placed.withColumn(name, F.when(F.col(counted), before + place + 1)).drop("_at")
