"""Fill-in-the-middle: cut texts in three and move the middle to the end.

A model trained on such texts learns to write what is missing between a prefix
and a suffix.  A text is cut between units: runs of ASCII letters, and single
other characters.  The output is one of

* ``plain``: the text as it is;
* ``psm``: ``<P>prefix<S>suffix<M>middle``;
* ``spm``: ``<S>suffix<P>prefix<M>middle``.

Texts that hold a mark themselves stay plain, so every output leads back to its text.
Each document's cuts and form follow from a digest of its ``doc_id`` alone.

The cutting is a pipeline of Arrow functions over whole batches: texts become
lists of units, the flattened units get their place in their text, are chosen by
the part they belong to and are put together again as lists, which are then joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table, in_slices, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"
# One unit in UTF-8: letters, another ASCII character, or a longer character's bytes.
UNIT = r"([A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]+)"
GAP = b"\xff"  # occurs in no UTF-8 text


def _remainder(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix.

    The cuts stand after ``first`` and ``second`` modulo one more than the number of units, the smaller one first.
    """
    spaced = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=UNIT, replacement=rb"\1" + GAP)
    units = pc.split_pattern(spaced, pattern=GAP)  # and an empty one at the end
    count = pc.subtract(pc.list_value_length(units), 1).cast(pa.int64())
    cuts = [_remainder(drawn, pc.add(count, 1)) for drawn in (first, second)]
    begin, end = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    place = pc.subtract(pa.array(np.arange(len(flat))), units.offsets.cast(pa.int64()).take(parent))
    after_begin = pc.greater_equal(place, begin.take(parent))
    after_end = pc.greater_equal(place, end.take(parent))
    parts = []
    for role, length in ((pc.invert(after_begin), begin), (pc.and_not(after_begin, after_end), pc.subtract(end, begin)),
                         (after_end, pc.add(pc.subtract(count, end), 1))):
        offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(length)]).cast(pa.int32())
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, flat.filter(role)), b"").cast(pa.string()))
    return count, parts


def _arranged(batch: pa.RecordBatch, plain_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    doc_id, text, *drawn = batch.columns
    count, (prefix, middle, suffix) = cut_texts(text, drawn[0], drawn[1])
    percent = pa.scalar(100, pa.int64())
    plain = pc.or_(pc.or_(pc.equal(text, ""), pc.match_substring_regex(text, MARK)),
                   pc.greater_equal(_remainder(drawn[2], percent), 100 - plain_percent))
    suffix_first = pc.less(_remainder(drawn[3], percent), suffix_first_percent)
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    output = pc.if_else(plain, text, pc.if_else(
        suffix_first, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")))
    chars = [pc.if_else(plain, None, pc.utf8_length(part)).cast(pa.int64()) for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays([doc_id, count, form, *chars, output],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Every row's text for training: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``n`` counts
    units; the lengths in characters are null for plain texts.  ``plain_percent`` of the
    texts stay plain, and ``suffix_first_percent`` of the others become ``spm``.
    A null text is empty.  Rows that repeat a ``doc_id`` draw the same numbers;
    rows without one share those of an empty id.  An empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", whole_text().alias("text"), digest.alias("digest")).select(
        "doc_id", "text", *[F.conv(F.substring("digest", at, 8), 16, 10).cast("long").alias(f"drawn_{at}") for at in (1, 9, 17, 25)])

    def per_batch(batches):
        for batch in batches:
            for part in in_slices(batch, pc.binary_length(batch.column(1))):
                yield _arranged(part, plain_percent, suffix_first_percent)

    return rows.mapInArrow(per_batch, f"doc_id {rows.schema[0].dataType.simpleString()}, n long, form string, "
                                      "prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    part = F.split(output, MARK, -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def arrange_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-the-middle texts of all documents: how each was cut, and digests of its output and of the text restored from it."""
    done = fill_in_middle(corpus_table(spark, source_dir, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
