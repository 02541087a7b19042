"""Removing passages that stand earlier in the corpus, by sorting suffixes.

A byte goes when some string of ``length`` bytes around it also begins earlier:
in a document with a smaller ``doc_id``, or further up in the same one.

Sorting every suffix would move each byte many times over, so suffixes stand
for stretches.  Every window of ``length`` bytes is known by its anchor, the
string of ``gram`` bytes in it with the smallest hash; equal windows have equal
anchors in the same place, and neighbouring windows mostly share theirs.  The
suffixes at the anchors are sorted by their leading tokens: the anchor string,
then all that its stretch of windows covers.

* Sampled splitters cut the order into buckets of about equal size; a string
  that very many documents share is cut as well.
* Each bucket is sorted by multikey quicksort.
* A stretch equal to the one before it in the order begins earlier too and goes.
  One whose anchor string stands elsewhere in other surroundings, or reaches a
  bucket's border, stays open.

Open stretches are few.  They go through the same steps with longer anchor strings, until
a string is a whole window; runs that reach a border are then compared across it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table, stored, stored_by_key, whole_text

LENGTH = 100
GRAMS = (24, 72, 100)
PIECE = 1 << 19  # windows of a text looked at together; positions take 20 bits
KEYS = ["anchor", "stretch", "doc_id", "start"]
STRETCHES = "anchor long, stretch long, doc_id long, start long, windows int"
U = np.uint64
FACTORS = [U(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _joined(left: np.ndarray, right: np.ndarray, factor: int) -> np.ndarray:
    """Hashes of two strings side by side, from the hashes of each."""
    value = (left * FACTORS[factor % 4]) ^ (right + U(0x632BE59BD9B4E019 + factor))
    value *= FACTORS[(factor + 1) % 4]
    value ^= value >> U(29)
    return value


def string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the hashes of all strings of that many bytes in ``data``."""
    level, size, found = (data.astype(U) + U(1)) * FACTORS[0], 1, {}
    while True:
        for length in lengths:
            if size <= length < 2 * size:  # two overlapping strings of the power of two below it
                count = len(data) - length + 1
                found[length] = _joined(level[:count], level[length - size:length - size + count], 7 + length)
        if 2 * size > max(lengths):
            return [found[length] for length in lengths]
        level, size = _joined(level[:-size], level[size:], size.bit_length()), 2 * size


def stretches(data: np.ndarray, gram: int, wanted: np.ndarray | None = None, length: int = LENGTH):
    """Runs of neighbouring windows with the same anchor: anchor hash, content hash, start, windows.

    With ``wanted``, a flag for each window, only runs of flagged windows.
    """
    grams, windows = string_hashes(data, (gram, length))
    count, reach = len(windows), length - gram + 1
    # the place in the low bits makes the first of equal strings the smallest
    least = (grams & ~U((1 << 20) - 1)) | np.arange(len(grams), dtype=U)
    span = 1
    while span * 2 <= reach:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    anchor = np.minimum(least[:count], least[reach - span:reach - span + count]) & U((1 << 20) - 1)
    changes = anchor[1:] != anchor[:-1]
    if wanted is not None:
        changes |= wanted[1:] != wanted[:-1]
    first = np.concatenate([[0], np.flatnonzero(changes) + 1])
    last = np.concatenate([first[1:], [count]]) - 1
    if wanted is not None:
        first, last = first[wanted[first]], last[wanted[first]]
    at = anchor[first].astype(np.int64)
    shape = ((last - first).astype(U) << U(32)) | (at - first).astype(U)
    content = _joined(_joined(windows[first], windows[last], 1), shape, 2)
    return grams[at].view(np.int64), content.view(np.int64), first, last - first + 1


def _document_stretches(doc_id: int, text: bytes, gram: int, open_runs=None) -> list[np.ndarray]:
    data = np.frombuffer(text, dtype=np.uint8)
    total = len(data) - LENGTH + 1
    wanted = None
    if open_runs is not None:
        edges = np.zeros(total + 1, dtype=np.int32)
        starts, counts = open_runs
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + counts, -1)
        wanted = np.cumsum(edges[:-1]) > 0
    found = []
    for at in range(0, total, PIECE):
        flags = None if wanted is None else wanted[at:at + PIECE]
        if flags is None or flags.any():
            anchor, content, start, windows = stretches(data[at:at + PIECE + LENGTH - 1], gram, flags)
            found.append((anchor, content, np.full(len(start), doc_id), start + at, windows))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def all_stretches(texts: DataFrame, gram: int, splitters: list[tuple] | None = None) -> DataFrame:
    """The stretches of ``texts(doc_id, packed[, starts, counts])``, and the bucket of each."""
    listed = "starts" in texts.columns
    leading = np.array([s[0] for s in splitters or []], dtype=np.int64)

    def bucket_of(columns):
        low = np.searchsorted(leading, columns[0], side="left")
        high = np.searchsorted(leading, columns[0], side="right")
        for i in np.flatnonzero(low != high):  # the anchor string itself is a splitter: look further
            high[i] = bisect_right(splitters, tuple(int(c[i]) for c in columns[:4]))
        return high.astype(np.int32)

    def per_batch(batches):
        for batch in batches:
            found = []
            for i, (doc_id, packed) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                runs = [batch.column(c)[i].values.to_numpy() for c in (2, 3)] if listed else None
                found.append(_document_stretches(doc_id, zlib.decompress(packed.as_py()), gram, runs))
                if sum(len(f[0]) for f in found) > 100_000:
                    yield from emitted(found)
                    found = []
            yield from emitted(found)

    def emitted(found):
        if found:
            columns = [np.concatenate(c) for c in zip(*found)]
            columns[4] = columns[4].astype(np.int32)
            yield _batch([*columns, bucket_of(columns)], [*KEYS, "windows", "bucket"])

    return texts.mapInArrow(per_batch, STRETCHES + ", bucket int")


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts by the first key, within its ties by the second, and so on."""
    order = np.argsort(keys[0], kind="quicksort")
    tied = np.zeros(len(order), dtype=np.int64)  # number of the run of equal leading keys
    for before, key in zip(keys, keys[1:]):
        value = before[order]
        tied[1:] = np.cumsum((value[1:] != value[:-1]) | (tied[1:] != tied[:-1]))
        sizes = np.bincount(tied) if len(tied) else tied
        places = np.flatnonzero(sizes[tied] > 1) if len(tied) else tied
        part = order[places]
        part = part[np.argsort(key[part], kind="quicksort")]
        run = np.empty(len(order), dtype=np.int64)
        run[order] = tied
        order[places] = part[np.argsort(run[part], kind="stable")]
    return order


REPEATED, OPEN, BORDER, LAST = range(4)
COMPARED = "doc_id long, start long, windows int, state int, anchor long, bucket int"


def compare_bucket(columns: list[np.ndarray], whole: bool) -> list[np.ndarray]:
    """Sort one bucket's stretches and tell what begins earlier, and what stays open.

    ``whole`` says that anchors are whole windows, so equal ones are repeats and nothing
    stays open but the run at the bucket's lower border.
    """
    order = multikey_order(columns[:4])
    anchor, stretch, doc_id, start, windows, bucket = (c[order] for c in columns)
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new_stretch = new_anchor | np.concatenate([[True], stretch[1:] != stretch[:-1]])
    first = np.flatnonzero(new_stretch)[np.cumsum(new_stretch) - 1]
    # a repeated row of the table is the same place, not an earlier one
    state = np.where((doc_id == doc_id[first]) & (start == start[first]), -1, REPEATED)
    run = np.cumsum(new_anchor) - 1
    if whole:
        state[(state == -1) & (run == 0)] = BORDER
    else:
        several = np.bincount(run, new_stretch) > 1
        several[[0, -1]] = True  # more of these anchors may stand in the next bucket
        state[(state == -1) & several[run]] = OPEN
    told = state >= 0
    found = [c[told] for c in (doc_id, start, windows, state, np.where(state == BORDER, anchor, 0), bucket)]
    if whole:
        last = [doc_id[-1], start[-1], 0, LAST, anchor[-1], bucket[-1]]
        found = [np.append(c, x) for c, x in zip(found, last)]
    return found


def compare_stretches(texts: DataFrame, gram: int) -> DataFrame:
    """One round over ``texts``: the stretches that begin earlier, and those that stay open."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, 2000 / max(1, texts.count()))
    sample = all_stretches(texts.sample(share, seed=1), gram).select(*KEYS)
    sample = sorted(tuple(r) for r in sample.orderBy(F.xxhash64(*KEYS)).limit(20 * buckets).collect())
    splitters = sorted({sample[len(sample) * i // buckets] for i in range(1, buckets)}) if sample else []

    def compare(batches):
        parts = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if sum(len(p[0]) for p in parts):
            found = compare_bucket([np.concatenate(c) for c in zip(*parts)], gram == LENGTH)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
            for at in range(0, len(found[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 100_000], t) for c, t in zip(found, types)], [
                    "doc_id", "start", "windows", "state", "anchor", "bucket"])

    dealt = all_stretches(texts, gram, splitters).repartitionById(len(splitters) + 1, F.col("bucket"))
    return stored(dealt.mapInArrow(compare, COMPARED), "stretches")


def across_borders(compared: DataFrame) -> DataFrame:
    """The first runs of buckets whose string the end of an earlier bucket holds too."""
    ends = compared.where(F.col("state") == LAST).groupBy("anchor").agg(F.min("bucket").alias("earlier"))
    return compared.where(F.col("state") == BORDER).join(ends, "anchor").where("earlier < bucket")


def pack_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed UTF-8 text, dealt out by ``doc_id`` once for all rounds."""
    def per_batch(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([zlib.compress(t.as_py(), 1) for t in batch.column(1)], pa.binary())],
                ["doc_id", "packed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(whole_text(), "UTF-8").alias("text"))
    return stored_by_key(texts.mapInArrow(per_batch, "doc_id long, packed binary"), "doc_id", "packed_texts")


def _runs_by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs")).select(
        "doc_id", F.col("runs.start").alias("starts"), F.col("runs.windows").alias("counts"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the passages that stand earlier.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept``: the UTF-8 length, the removed
    bytes, in how many runs, and the bytes left, which may begin or end inside a
    character.  A null text is empty.  Texts shorter than the shortest passage stay whole.
    Rows that repeat a ``doc_id`` are one document, not copies of each other.
    """
    packed = pack_texts(docs)
    texts, repeats = packed, None
    for gram in GRAMS:
        compared = compare_stretches(texts, gram)
        found = compared.where(F.col("state") == REPEATED).select("doc_id", "start", "windows")
        repeats = found if repeats is None else repeats.unionByName(found)
        texts = packed.join(_runs_by_document(compared.where(F.col("state") == OPEN)), "doc_id")
    repeats = repeats.unionByName(across_borders(compared).select("doc_id", "start", "windows"))

    def per_batch(batches):
        for batch in batches:
            rows = []
            for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                text = zlib.decompress(text.as_py())
                gone = np.zeros(len(text) + 1, dtype=np.int32)
                if batch.column(2)[i].is_valid:
                    starts, counts = (batch.column(c)[i].values.to_numpy() for c in (2, 3))
                    np.add.at(gone, np.minimum(starts, len(text)), 1)
                    np.add.at(gone, np.minimum(starts + counts + LENGTH - 1, len(text)), -1)
                gone = np.cumsum(gone[:-1]) > 0
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                rows.append((doc_id, len(text), len(text) - len(kept), spans, kept))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return packed.join(_runs_by_document(repeats), "doc_id", "left").mapInArrow(
        per_batch, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table, with a digest of what each text keeps."""
    left = remove_repeats(corpus_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
