"""Column profiles: value counts, correlations, box-plot figures, histograms,
class densities and 2-D bin counts.

Each profile is an aggregate whose per-row work runs in the executors; only
summaries (a few numbers per column) reach the driver, and quantiles come
from the exact order-statistic helper rather than a one-buffer percentile.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import interpolated_quantiles


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, n) for each non-NULL value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over pairwise complete rows.

    One aggregate computes, per unordered pair, the population covariance and
    the two deviations over the rows where both values are present.  r is
    NULL with fewer than two such rows or a constant column; the diagonal is
    exactly 1 for non-constant columns.
    """
    cols = list(cols)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{cols.index(b)}"
            aggs += [F.count_if(both).alias(f"n_{tag}"), F.covar_pop(xa, xb).alias(f"c_{tag}"),
                     F.stddev_pop(xa).alias(f"sa_{tag}"), F.stddev_pop(xb).alias(f"sb_{tag}")]
            pairs.append((a, b, tag))
    stats = df.agg(*aggs)
    rows = []
    for a, b, tag in pairs:
        n, c, sa, sb = (F.col(f"{p}_{tag}") for p in ("n", "c", "sa", "sb"))
        valid = (n >= 2) & (sa > 0) & (sb > 0)
        r = F.when(valid, F.lit(1.0) if a == b else F.least(F.lit(1.0), F.greatest(
            F.lit(-1.0), c / (sa * sb))))
        rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), r.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), r.alias("r")))
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def box_stats(df: DataFrame, col: str, feature: str | None = None) -> DataFrame:
    """Box-plot figures of one column: quartiles interpolated at (n - 1) p,
    whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    spark = df.sparkSession
    schema = ("feature string, n bigint, q1 double, median double, q3 double, "
              "lower_whisker double, upper_whisker double, outliers bigint")
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    n, q = interpolated_quantiles(values, "v", [0.25, 0.5, 0.75])
    if n == 0:
        return spark.createDataFrame([(feature or col, 0, None, None, None, None, None, 0)], schema)
    q1, med, q3 = q[0.25], q[0.5], q[0.75]
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col("v")
    whiskers = values.agg(F.min(F.when(v >= lo_fence, v)).alias("lw"),
                          F.max(F.when(v <= hi_fence, v)).alias("uw")).first()
    lw, uw = whiskers["lw"], whiskers["uw"]
    outliers = values.where((v < lw) | (v > uw)).count()
    return spark.createDataFrame([(feature or col, n, q1, med, q3, lw, uw, outliers)], schema)


def union_all(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _ranges(df: DataFrame, cols) -> dict:
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def equal_width_bin(x, lo: float, hi: float, bins: int):
    """Bin 1..bins of ``x`` on equal widths of [lo, hi]; the last bin is closed.

    The bin is first estimated by division and then corrected against the
    same edge formula ``lo + i * width`` that reports the bin, so a value on
    an edge always lands in the bin whose lower edge it equals.
    """
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(1))
    width = (hi - lo) / bins
    guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    lower = F.lit(lo) + (guess - 1) * F.lit(width)
    upper = F.lit(lo) + guess * F.lit(width)
    fixed = (F.when((x < lower) & (guess > 1), guess - 1)
             .when((x >= upper) & (guess < bins), guess + 1).otherwise(guess))
    return F.when(x.isNotNull(), F.least(fixed, F.lit(bins)))


def histograms(df: DataFrame, cols, bins: int = 20) -> DataFrame:
    """(feature, bin, lo, hi, n) with every bin present, empty ones with n = 0."""
    spark = df.sparkSession
    ranges = _ranges(df, cols)
    frames = []
    for c in cols:
        lo, hi = ranges[c]
        counts = (df.select(equal_width_bin(F.col(c).cast("double"), lo, hi, bins).alias("bin"))
                  .where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("_n")))
        edges = []
        for b in range(1, bins + 1):
            if lo is None:
                edges.append((c, b, None, None))
            elif hi == lo:
                edges.append((c, b, float(lo), float(lo)))
            else:
                w = (hi - lo) / bins
                edges.append((c, b, float(lo + (b - 1) * w), float(lo + b * w)))
        grid = spark.createDataFrame(edges, "feature string, bin int, lo double, hi double")
        frames.append(F.broadcast(grid).join(counts, "bin", "left").select(
            "feature", "bin", "lo", "hi", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n")))
    return union_all(frames)


def class_densities(df: DataFrame, cols, label: str, points: int = 200) -> DataFrame:
    """Per-class Gaussian kernel density on a grid over each column's range.

    Bandwidth h = s_c * n_c^(-1/5) (Scott's rule on the class's sample
    deviation), weighted by class share so that the class curves add up to
    the whole density: density(x) = sum phi((x - x_j) / h) / (N h).  Equal
    values are collapsed to (value, count) first, then each distinct value
    is spread over the grid points in one aggregate.
    """
    spark = df.sparkSession
    total = df.count()
    frames = []
    ranges = _ranges(df, cols)
    for c in cols:
        lo, hi = ranges[c]
        if lo is None:
            continue
        stats = (df.where(F.col(c).isNotNull()).groupBy(label)
                 .agg(F.count(F.lit(1)).alias("n_c"), F.stddev_samp(F.col(c).cast("double")).alias("s_c"))
                 .collect())
        usable = {r[label]: r["s_c"] * r["n_c"] ** (-0.2)
                  for r in stats if r["n_c"] >= 2 and r["s_c"] is not None and r["s_c"] > 0}
        if not usable:
            continue
        bw = F.create_map(*[x for k, h in usable.items() for x in (F.lit(k), F.lit(float(h)))])
        step = (float(hi) - float(lo)) / (points - 1)
        grid = F.sequence(F.lit(0), F.lit(points - 1))
        values = (df.where(F.col(c).isNotNull() & F.col(label).isin(list(usable)))
                  .groupBy(label, F.col(c).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("w")))
        h = bw[F.col(label)]
        spread = values.select(label, "v", "w", h.alias("h"), F.explode(grid).alias("point")) \
            .withColumn("x", F.lit(float(lo)) + F.col("point") * F.lit(step))
        z = (F.col("x") - F.col("v")) / F.col("h")
        phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
        dens = spread.groupBy(label, "point", "x", "h").agg(F.sum(F.col("w") * phi).alias("s"))
        frames.append(dens.select(F.lit(c).alias("feature"), F.col(label).cast("int").alias("label"),
                                  F.col("point").cast("int"), "x",
                                  (F.col("s") / (F.lit(float(total)) * F.col("h"))).alias("density")))
    if not frames:
        return spark.createDataFrame([], "feature string, label int, point int, x double, density double")
    return union_all(frames)


def pair_bins(df: DataFrame, cols, label: str, bins: int = 20) -> DataFrame:
    """2-D bin counts per ordered pair of different columns and class; empty cells left out."""
    ranges = _ranges(df, cols)
    binned = df.select(label, *[equal_width_bin(F.col(c).cast("double"), *ranges[c], bins).alias(f"b_{c}")
                                for c in cols])
    pairs = F.array(*[F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"),
                               F.col(f"b_{a}").alias("bin_x"), F.col(f"b_{b}").alias("bin_y"))
                      for a in cols for b in cols if a != b])
    return (binned.select(label, F.explode(pairs).alias("p"))
            .where(F.col("p.bin_x").isNotNull() & F.col("p.bin_y").isNotNull())
            .groupBy("p.feature_x", "p.feature_y", F.col(label).cast("int").alias("label"),
                     "p.bin_x", "p.bin_y")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .select("feature_x", "feature_y", "label", F.col("bin_x").cast("int"),
                    F.col("bin_y").cast("int"), "n"))
