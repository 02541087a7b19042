"""The trie of conversation beginnings: what conversations share, and what sharing saves.

A node stands for a distinct sequence of first turns.  Nodes are told apart by 128-bit
digests of their turns, and named by the smallest ``conv_id`` below them and their
depth.  Figures of a node come straight from the conversations that begin with it.  Figures
of a whole subtree are rolled up in bands of fixed height:

* every node adds its own figures to its ancestors within its band, at most ``band`` of them;
* the topmost nodes of the bands then form a smaller tree, a ``band``-th as high, which is
  rolled up in the same way;
* their completed totals are at last added to their ancestors in the band above.

So a node unfolds to at most ``2 * band`` rows, and the number of rounds grows with
the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .corpus import WORD, stored, whole_text

KEY = ("key_1", "key_2")
PARENT = ("parent_1", "parent_2")
JOINED_IDS = 1000  # ids that stand in one row while they are put in order


def _turn_digests(*parts: Column | str) -> list[Column]:
    return [F.xxhash64(F.lit(i), *parts).alias(name) for i, name in enumerate(KEY)]


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning of every conversation, the empty one included.

    Returns ``conv_id, depth, key_1, key_2, parent_1, parent_2, words, ends``: ``words`` counts those of the
    last turn, ``ends`` marks the whole conversation.  A key combines the digests of all turns up to
    there, each taken with its place.
    """
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *_turn_digests(whole_text("role"), whole_text()),
        F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), *KEY)
    placed = slim.withColumn("depth", F.row_number().over(order)).withColumn("ends", F.lead("depth").over(order).isNull())
    placed = placed.select("conv_id", "depth", "words", "ends", *_turn_digests("depth", *KEY))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    found = placed.select("conv_id", "depth", "words", "ends", *[F.bit_xor(k).over(so_far).alias(k) for k in KEY],
                          *[F.col(k).alias(f"own_{k}") for k in KEY])
    found = found.select("conv_id", "depth", *KEY, *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(p) for k, p in zip(KEY, PARENT)],
                         "words", "ends")

    def empty(of: DataFrame, ends: bool) -> DataFrame:
        zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
        return of.select("conv_id", F.lit(0).alias("depth"), *[zero.alias(k) for k in KEY], *[none.alias(p) for p in PARENT],
                         zero.alias("words"), F.lit(ends).alias("ends"))

    every = found.unionByName(empty(found.where("depth = 1"), False))
    if conversations is None:
        return every
    silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(
        slim.select("conv_id"), "conv_id", "left_anti")
    return every.unionByName(empty(silent, True))


def _sums(rows: DataFrame) -> DataFrame:
    """Figures added up by node; its own row is among them, so the smallest ``conv_id`` names it."""
    return rows.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                  F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def subtree_totals(nodes: DataFrame, paths: DataFrame, band: int = 16) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node's whole subtree, rolled up in bands of ``band`` nodes.

    ``nodes`` has ``conv_id, depth, n_leaves, saved_tokens`` of the nodes alone, ``paths`` the keys of
    all beginnings.  Returns ``key_1, key_2, conv_id, depth`` and both totals.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0

    def add_up(values: DataFrame, step: int, above: int) -> DataFrame:
        """Add ``values`` to their ancestors at every ``step``-th depth, in their own band or ``above`` it."""
        height = step * band
        ancestors = paths.where(F.col("depth") % step == 0).select(
            F.col("conv_id").alias("below"), F.floor(F.col("depth") / height).alias("band"), F.col("depth").alias("up"), *KEY)
        given = values.select(F.col("conv_id").alias("below"), (F.floor(F.col("depth") / height) - above).alias("band"),
                              F.col("depth").alias("at"), "conv_id", "n_leaves", "saved_tokens")
        return _sums(given.join(ancestors, ["below", "band"]).where("up <= at").withColumnRenamed("up", "depth"))

    step, within = 1, [add_up(nodes, 1, 0)]
    while deepest >= step * band:
        step *= band
        within[-1] = stored(within[-1], "band_totals")
        within.append(add_up(within[-1].where(F.col("depth") % step == 0), step, 0))
    totals = within.pop()
    while within:
        step //= band
        totals = _sums(within.pop().unionByName(add_up(totals.where("depth > 0"), step, 1)))
    return totals


def joined_id_digests(rows: DataFrame, keys: tuple[str, ...] = KEY, name: str = "sha256") -> DataFrame:
    """SHA-256 of the comma-joined ``conv_id``, in ascending order, of each group of ``keys`` (whole numbers).

    A digest has to read a group's ids one after another.  So that no task has to sort
    or hold a large group, ids are sorted in ranges over all groups and joined by
    ``JOINED_IDS`` first; the task that digests a group reads those texts as a stream.
    """
    n = len(keys)

    def rows_of(batches):
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def written(rows, columns):
        while some := list(islice(rows, 10000 // n)):
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*some)], columns)

    def join_ids(batches):
        def texts():
            for key, group in groupby(rows_of(batches), lambda row: row[:n]):
                while ids := [row[n] for row in islice(group, JOINED_IDS)]:
                    yield *key, ids[0], ",".join(map(str, ids))
        yield from written(texts(), [*keys, "conv_id", "ids"])

    def digest(batches):
        def digests():
            for key, group in groupby(rows_of(batches), lambda row: row[:n]):
                state = hashlib.sha256(next(group)[n + 1].encode())
                for row in group:
                    state.update(b"," + row[n + 1].encode())
                yield *key, state.hexdigest()
        yield from written(digests(), [*keys, name])

    columns = ", ".join(f"{key} long" for key in keys)
    ranged = rows.select(*keys, "conv_id").repartitionByRange(*keys, "conv_id").sortWithinPartitions(*keys, "conv_id")
    texts = ranged.mapInArrow(join_ids, f"{columns}, conv_id long, ids string")
    return texts.repartition(*keys).sortWithinPartitions(*keys, "conv_id").mapInArrow(digest, f"{columns}, {name} string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = 16) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns stand in order of ``turn``,
    null first; ties stand in a fixed order of their digests, and repeated rows are repeated turns.  A null role or text is empty.
    Rows without ``conv_id`` belong to no conversation and are left out.  ``conversations`` may name further
    ``conv_id``, which count as conversations without turns.

    Returns ``conv_id`` (the smallest that begins so; its first ``depth`` turns are the node's), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, and for the whole subtree ``n_leaves`` and ``saved_tokens``, the words that need not be
    repeated where conversations share their beginnings; ``ends_sha256`` digests the ids of the
    conversations that end there.  The root has depth 0; without conversations the result is empty.
    """
    paths = stored(beginnings(turns, conversations), "beginnings")
    found = stored(paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        *[F.min(p).alias(p) for p in PARENT], F.min("words").alias("words")), "trie_nodes")
    children = found.where("depth > 0").groupBy(*[F.col(p).alias(k) for k, p in zip(KEY, PARENT)]).agg(F.count("*").alias("n_children"))
    nodes = found.join(children, list(KEY), "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(own, paths, band).drop("conv_id", "depth")
    parents = found.select(*[F.col(k).alias(p) for k, p in zip(KEY, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    ends = joined_id_digests(paths.where("ends"), KEY, "ends_sha256")
    return (nodes.join(totals, list(KEY)).join(ends, list(KEY), "left").join(parents, list(PARENT), "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
