"""Seeded stratified folds and splits.

Rows are put in a pseudo-random order inside each class by a seeded hash of
their id, so the same seed always gives the same assignment, whatever the
partitioning.  A row's position inside its class is its global rank in
(class, hash, id) order less the sizes of the lower classes; the global rank
comes from the range-cut ranking helper, so no task ever holds a whole
class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import dense_keys

HASH_SPAN = 1 << 40  # hash values are folded into [0, 2^40) under each class


def class_positions(df: DataFrame, id_col: str, label_col: str, seed: int = 42,
                    name: str = "_pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its class in seeded order,
    and ``_class_size``: the number of rows of the class.

    The input is read four times (class sizes, cut points, range counts,
    positions); pass a checkpointed or cheap input.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(HASH_SPAN))
    keyed = df.withColumn("_h", h).withColumn(
        "_order", F.col(label_col).cast("double") * F.lit(float(HASH_SPAN)) + F.col("_h").cast("double"))
    sizes = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    offsets, total = {}, 0
    for label in sorted(k for k in sizes if k is not None):
        offsets[label] = total
        total += sizes[label]
    ranked = dense_keys(keyed, "_order", "_rank", tiebreak=[id_col])
    offset = F.create_map(*[x for k, o in offsets.items() for x in (F.lit(k), F.lit(o))])
    size = F.create_map(*[x for k, n in sizes.items() if k is not None for x in (F.lit(k), F.lit(n))])
    return (ranked.withColumn(name, (F.col("_rank") - 1 - offset[F.col(label_col)]).cast("bigint"))
            .withColumn("_class_size", size[F.col(label_col)].cast("bigint"))
            .drop("_h", "_order", "_rank"))


def stratified_folds(df: DataFrame, id_col: str, label_col: str, k: int = 5,
                     seed: int = 42, keep_position: bool = False) -> DataFrame:
    """Add ``fold`` in 0..k-1: position inside the class modulo k, so each class's
    fold sizes differ by at most one.  With ``keep_position`` the position
    itself is kept as ``class_pos``."""
    out = (class_positions(df, id_col, label_col, seed)
           .withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_class_size"))
    if keep_position:
        return out.withColumnRenamed("_pos", "class_pos")
    return out.drop("_pos")


def position_without_fold(pos, fold: int, k: int = 5):
    """Position among the rows outside ``fold``, for a row at class position ``pos``.

    Folds cycle through class positions (fold = position mod k), so the rows
    of ``fold`` before ``pos`` number (pos - fold + k - 1) div k.
    """
    return pos - F.floor((pos - F.lit(fold) + F.lit(k - 1)) / F.lit(k))


def split_by_position(pos, class_size, holdout: float = 0.2):
    """'train', 'test' or 'validation' for a row at ``pos`` of a class of ``class_size`` rows.

    ceil(holdout * m) rows are held out, ceil(half) of them 'test' and the
    rest 'validation'; the first m - held positions are 'train'.
    """
    held = F.ceil(class_size * F.lit(holdout) - F.lit(1e-9))
    train_n = class_size - held
    test_n = F.ceil(held / 2)
    return (F.when(pos < train_n, "train")
            .when(pos < train_n + test_n, "test").otherwise("validation"))


def stratified_split(df: DataFrame, id_col: str, label_col: str, holdout: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` (see :func:`split_by_position`) in seeded order inside each class."""
    pos = class_positions(df, id_col, label_col, seed)
    split = split_by_position(F.col("_pos"), F.col("_class_size"), holdout)
    return pos.withColumn("split", split).drop("_pos", "_class_size")

