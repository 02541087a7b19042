"""Benchmark decontamination by question templates.

A question stays the same when its numbers, names or units are swapped.  Texts
are therefore compared as templates, with typed placeholders in the place of
such words.  Windows of template words are hash-joined between documents and
benchmark items.  What filled the placeholders is then checked: within one
passage every value of the item must be replaced in the same way wherever it
occurs, as it is in a question that was given new parameters.  Where an item
repeats a window, only the best aligned match of each place is compared.

Any two tables of figures have windows of placeholders alone in common.  Such a
window is therefore looked up by its values.  With other values it only
counts beside windows with words that match at the same distance, and no more often than they do.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .corpus import corpus_table, whole_text

UNITS = ("mm|cm|m|km|inch|inches|ft|foot|feet|yards?|miles?|mg|g|kg|t|lbs?|oz|pounds?|grams?|ml|l|lit(?:re|er)s?|"
         "gallons?|s|sec|seconds?|minutes?|min|h|hours?|days?|weeks?|months?|years?|cents?|dollars?|euros?|percent|"
         "kmh|mph|degrees?")
NUMBER = re.compile(rb"[0-9][0-9.,:/]*(?<=[0-9])%?")
UNIT = re.compile(rb"(<n> ?)(" + UNITS.encode() + rb")\b ?")
NAME = re.compile(rb" (?<=[a-z,;>] )([A-Z][a-z]+)")  # capitalised inside a sentence
PLACEHOLDERS = (b"<n>", b"<u>", b"<name>")
PUNCTUATION = b".,;:!?\"'()[]"
FILTER_WORD_BITS = 18  # the filter holds 64 bits for each of 2**18 words, whatever the benchmark's size


def _single_spaced(text: bytes) -> bytes:
    return b" ".join(text.split())


def template_words(text: bytes) -> list[bytes]:
    """The words of ``text`` with numbers, units after numbers, and names as placeholders."""
    text = UNIT.sub(rb"\1 <u> ", _single_spaced(NUMBER.sub(b" <n> ", text)))
    return NAME.sub(b" <name>", text).lower().translate(None, PUNCTUATION).split()


def placeholder_values(text: bytes) -> list[str]:
    """What stands in the place of each placeholder of :func:`template_words`, in order."""
    found: list[list[str]] = [[], [], []]

    def note(kind, group, instead):
        def replace(match):
            found[kind].append(match[group].decode("utf-8", "replace").lower())
            return match.expand(instead)
        return replace

    text = UNIT.sub(note(1, 2, rb"\1 <u> "), _single_spaced(NUMBER.sub(note(0, 0, b" <n> "), text)))
    words = NAME.sub(note(2, 1, b" <name>"), text).lower().translate(None, PUNCTUATION).split()
    values = [iter(v) for v in found]
    # text that itself spells a placeholder has no value behind it
    return [next(values[PLACEHOLDERS.index(w)], "") for w in words if w in PLACEHOLDERS]


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    value = np.zeros(count, np.uint64)
    for i in range(length):
        value = (value ^ single[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


def slots_before(words: list[bytes]) -> np.ndarray:
    """How many placeholders stand before each word, and in all."""
    is_slot = np.fromiter((w in PLACEHOLDERS for w in words), dtype=bool, count=len(words))
    return np.concatenate([[0], np.cumsum(is_slot)])


def _windows(texts: DataFrame, key: str, length: int, wanted: np.ndarray | None = None) -> DataFrame:
    """The template windows of ``texts(<key>, text)``: place, hash and placeholder values of each.

    A window of placeholders alone has the hash of its values.

    With ``wanted``, only windows whose hash passes that filter.
    """
    def per_batch(batches):
        for batch in batches:
            rows = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                words = template_words(text)
                hashes = window_hashes(words, length)
                places, values = np.arange(len(hashes)), None
                if sum(map(words.count, PLACEHOLDERS)) >= length:
                    before = slots_before(words)
                    bare = before[length:] - before[:-length] == length
                    if bare.any():
                        values = placeholder_values(text)
                        hashes[bare] = window_hashes([v.encode() for v in values], length)[before[:-length][bare]]
                if wanted is not None:
                    word = wanted[hashes >> np.uint64(64 - FILTER_WORD_BITS)]
                    bit = (hashes >> np.uint64(58 - FILTER_WORD_BITS)) & np.uint64(63)
                    places = np.flatnonzero((word >> bit) & np.uint64(1))
                if not len(places):
                    continue
                before = slots_before(words)
                if values is None:
                    values = placeholder_values(text) if before[-1] else []
                for at, value in zip(places.tolist(), hashes[places].view(np.int64).tolist()):
                    rows.append((name, at, value, values[before[at]:before[at + length]]))
            ids, at, value, slots = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(at, pa.int32()), pa.array(value, pa.int64()),
                 pa.array(slots, pa.list_(pa.string()))], [key, "place", "window", "slots"])

    return texts.mapInArrow(per_batch, f"{key} long, place int, window long, slots array<string>")


def _window_filter(items: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds the hash of every item window."""
    word = F.shiftrightunsigned("window", 64 - FILTER_WORD_BITS)
    bit = F.shiftrightunsigned("window", 58 - FILTER_WORD_BITS).bitwiseAND(F.lit(63)).cast("int")
    rows = items.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    bitmap = np.zeros(1 << FILTER_WORD_BITS, np.int64)
    for at, bits in rows.toLocalIterator():
        bitmap[at] = bits
    return bitmap.view(np.uint64)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other parameters.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id, item_id, share``
    for each item of which a passage holds at least ``similarity`` of the
    windows with consistent placeholders.  Rows of numbers with hardly any words match only
    where their numbers are equal.  Null texts hold nothing.  Items of
    fewer than ``window_words`` words are too short to tell and match nothing.
    Repeated rows count once.
    """
    text = F.encode(whole_text(), "UTF-8").alias("text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text).where("item_id is not null")
    # inside a sentence, an item's first word may read as a name
    inside = items.select("item_id", F.concat(F.encode(F.lit("a "), "UTF-8"), "text").alias("text"))
    asked = cut_lineage(_windows(items, "item_id", window_words).unionByName(
        _windows(inside, "item_id", window_words).where("place > 0").withColumn("place", F.col("place") - 1)).distinct())
    lengths = asked.groupBy("item_id").agg((F.max("place") + 1).alias("windows"))
    wanted = _window_filter(asked)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).where("doc_id is not null")
    found = _windows(texts, "doc_id", window_words, wanted)
    item_side = asked.join(lengths, "item_id").select(
        "item_id", "windows", "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    shift = F.col("place") - F.col("item_place")
    met = found.join(item_side, "window").select(
        "doc_id", "item_id", "windows", "item_place", "item_slots", "slots", shift.alias("shift")).distinct()
    bare_items = item_side.where(F.size("item_slots") == window_words).select("item_id", "item_place", "item_slots")
    if not bare_items.isEmpty():
        met = cut_lineage(met)
        anchored = met.where(F.size("item_slots") < window_words).select("doc_id", "item_id", "windows", "shift").distinct()
        beside = anchored.join(bare_items, "item_id").withColumn("place", F.col("item_place") + F.col("shift"))
        again = _windows(texts.join(beside, "doc_id", "left_semi"), "doc_id", window_words).where(F.size("slots") == window_words)
        met = met.unionByName(beside.join(again.select("doc_id", "place", "slots"), ["doc_id", "place"]).select(met.columns)).distinct()
    met = met.withColumn("bare", (F.size("item_slots") == window_words) & (F.col("item_slots") != F.col("slots")))
    # an unbroken run of matches is better aligned than a chance match of a window that the item repeats
    line = Window.partitionBy("doc_id", "item_id", "shift")
    met = met.withColumn("run", F.col("item_place") - F.dense_rank().over(line.orderBy("item_place")))
    met = met.withColumn("length", F.count("*").over(Window.partitionBy("doc_id", "item_id", "shift", "run")))
    met = cut_lineage(met.withColumn("swap", F.arrays_zip("item_slots", "slots")))
    share = F.col("held") / F.col("windows")

    def held_of(worded, bare):
        return (worded + F.least(worded, bare)).alias("held")

    consistent = F.size(F.array_distinct(F.col("swaps.item_slots"))) == F.size("swaps")
    swaps = F.array_distinct(F.flatten(F.collect_set("swap"))).alias("swaps")
    unbroken = met.groupBy("doc_id", "item_id", "windows", "shift").agg(
        held_of(F.count_distinct(F.when(~F.col("bare"), F.col("item_place"))),
                F.count_distinct(F.when(F.col("bare"), F.col("item_place")))), swaps)
    # where words were put in or left out, matches of one passage still lie within an item's length
    # of each other: in one of two overlapping cells
    offset = F.col("shift") / (2 * F.col("windows"))
    best = met.withColumn("cell", F.explode(F.array(F.floor(offset) * 2, F.floor(offset + 0.5) * 2 + 1))).groupBy(
        "doc_id", "item_id", "windows", "cell", "item_place").agg(
        F.max_by("swap", F.struct("length", "shift")).alias("swap"), F.max_by("bare", F.struct("length", "shift")).alias("bare"),
        F.max((F.col("item_slots") == F.col("slots")).cast("int")).alias("same"))
    passages = best.groupBy("doc_id", "item_id", "windows", "cell").agg(
        held_of(F.count_if(~F.col("bare")), F.count_if("bare")), F.sum("same").alias("same"), swaps)
    held = [unbroken.where(consistent), passages.where(consistent),
            passages.select("doc_id", "item_id", "windows", F.col("same").alias("held"))]  # word for word
    columns = ["doc_id", "item_id", share.alias("share")]
    return held[0].select(*columns).unionByName(held[1].select(*columns)).unionByName(held[2].select(*columns)).where(
        F.col("share") >= similarity).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def find_document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table in the whole ``documents`` table."""
    return find_leaks(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "benchmark"))
