"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles.  Fingerprints at most ``max_bits`` apart are found by
deletion variants: the 64 bits are cut into ``max_bits // 2 + 1`` segments, so
few that two linked fingerprints differ by at most one bit in one of them.
Each segment is indexed once for every bit, with that bit deleted; linked
fingerprints then share a variant.  Holders of equal variants are brought
together and a bit count verifies them.

Variants that many fingerprints share would give all pairs of their holders.
Their holders are linked through meeting points instead: two fingerprints are
at most ``max_bits`` apart exactly if some 64-bit value lies within half that
distance of each.  Everything that meets at a value is linked to one holder
near it, which joins the same documents with one link each.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components
from .corpus import corpus_table, stored, whole_text

HASH_SEED = 42
CHUNK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased.  Fewer words than a shingle holds form one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        part = hashes[at:at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the fingerprint, as a signed 64-bit number, of every row."""
    def per_batch(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(whole_text(), "UTF-8").alias("text"))
    return texts.mapInArrow(per_batch, "doc_id long, fp long")


def _segment_variants(max_bits: int) -> Column:
    """All one-bit-deleted variants of all segments, each a segment value with its place."""
    segments = max_bits // 2 + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    variants = []
    for low, high in zip(bounds, bounds[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            signed = mask - (1 << 64) if mask >> 63 else mask
            variants.append(F.struct(F.lit(bit).alias("bit"), F.col("fp").bitwiseAND(F.lit(signed)).alias("value")))
    return F.array(*variants)


def _meeting_points(distance: int) -> Column:
    """All 64-bit values exactly ``distance`` (0, 1 or 2) bits from the fingerprint."""
    single = [1 << i for i in range(64)]
    flips = {0: [0], 1: single, 2: [a | b for i, a in enumerate(single) for b in single[:i]]}[distance]
    signed = F.array(*[F.lit(x - (1 << 64) if x >> 63 else x) for x in flips])
    return F.transform(signed, lambda flip: flip.bitwiseXOR(F.col("fp")))


def _linked_by_meeting(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all of ``fps`` within ``max_bits`` of each other, few for any crowd."""
    near, far = max_bits // 2, (max_bits + 1) // 2
    points = [fps.select("fp", F.explode(_meeting_points(d)).alias("point"), F.lit(d <= near).alias("near"))
              for d in range(far + 1)]
    at = points[0]
    for more in points[1:]:
        at = at.unionByName(more)
    hosts = at.groupBy("point").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("a"), F.count("*").alias("n"))
    return at.join(hosts.where("n > 1 and a is not null"), "point").select("a", F.col("fp").alias("b")) \
        .where("a <> b").distinct()


def _compare_holders(bit: np.ndarray, value: np.ndarray, fp: np.ndarray, max_bits: int,
                     crowd: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between holders of equal variants, and the holders that are too many to compare.

    Variants at either end may have more holders in the neighbouring part, so
    theirs count as too many.
    """
    order = np.lexsort((fp, value, bit))
    bit, value, fp = bit[order], value[order], fp[order]
    starts = np.concatenate([[True], (bit[1:] != bit[:-1]) | (value[1:] != value[:-1])])
    run = np.cumsum(starts) - 1
    holders = np.bincount(run)
    many = holders > crowd
    many[[0, -1]] = True
    few = ~many[run] & (holders[run] > 1)
    run, held = run[few], fp[few]
    left, right = [], []
    for apart in range(1, int(holders[~many].max(initial=1))):
        near = (run[apart:] == run[:-apart]) & (np.bitwise_count((held[apart:] ^ held[:-apart]).view(np.uint64)) <= max_bits)
        left.append(held[:-apart][near])
        right.append(held[apart:][near])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right]), np.unique(fp[many[np.cumsum(starts) - 1]])


def close_fingerprints(fps: DataFrame, max_bits: int, crowd: int = 50) -> DataFrame:
    """Links ``(a, b)`` that connect every two distinct ``fp`` at most ``max_bits`` apart.

    Every returned pair is that close.  Variants are dealt out in ranges that
    may cut through the holders of one of them.  Pairs are compared one by one
    only among the holders of a variant that at most ``crowd`` fingerprints share.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    parts = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = fps.repartition(parts).select("fp", F.explode(_segment_variants(max_bits)).alias("v"))
    dealt = variants.select("v.bit", "v.value", "fp").repartitionByRange(parts, "bit", "value", "fp")

    def compare(batches):
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if columns:
            a, b, rest = _compare_holders(*[np.concatenate(c) for c in zip(*columns)], max_bits, crowd)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            yield pa.RecordBatch.from_arrays([pa.array(rest), pa.nulls(len(rest), pa.int64())], ["a", "b"])

    found = cut_lineage(dealt.mapInArrow(compare, "a long, b long").distinct())
    crowded = found.where("b is null").select(F.col("a").alias("fp"))
    return found.where("b is not null").unionByName(_linked_by_meeting(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and its group of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, fingerprint, component_id``: 16 hex digits, and the smallest
    ``doc_id`` that links of at most ``max_bits`` differing bits lead to.  A
    null text is empty; texts without words have fingerprint zero and are
    linked like any other.  Rows that repeat a ``doc_id`` are linked by each of
    their texts.  An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(distinct.select("fp"), max_bits))
    joined = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(smallest, "component").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates over the whole ``documents`` table: 3-word shingles, at most 2 bits."""
    return near_duplicates(corpus_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
