"""Quality by ordinal regression on graded ratings.

A cumulative-link model gives every document one score from hashed text
features and cuts the scores at ordered thresholds, one between each two
neighbouring grades: ``P(grade > k) = sigmoid(score - threshold[k])``.  All
grades share the weights, so the rarer ones profit from the others.  The
expected grade ranks documents; the probability of the top grade selects them.

Features are the byte 3-grams and 6-grams that occur in a text, lower-cased,
hashed to a table of fixed size and scaled to unit length.  They need no
tokenizer, hold for any language, and see markup debris as well as words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table, whole_text

FEATURE_BITS = 20
GRAM_SIZES = (3, 6)
PIECE = 1 << 20  # bytes of a text that are hashed at a time


def _hashed_grams(data: np.ndarray, size: int) -> np.ndarray:
    """Table positions of all ``size``-byte strings of ``data``."""
    count = len(data) - size + 1
    value = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        value = value * np.uint64(0x100000001B3) + data[i:i + count]
    value *= np.uint64(0x9E3779B97F4A7C15)
    return (value >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def text_features(text: bytes) -> np.ndarray:
    """Sorted table positions of the byte strings that occur in ``text``."""
    text = text.lower()
    words = text.split()
    echoes = sum(map(eq, words, words[1:])) * 64 // max(1, len(words))
    data = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    seen = np.zeros(1 << FEATURE_BITS, dtype=bool) if len(data) > PIECE // 8 else None
    found = [np.arange(echoes.bit_length(), dtype=np.int32)]  # one more for each doubling of the share
    for size in GRAM_SIZES:
        for at in range(0, max(0, len(data) - size + 1), PIECE):
            grams = _hashed_grams(data[at:at + PIECE + size - 1], size)
            if seen is None:
                found.append(grams)
            else:
                seen[grams] = True
    if seen is not None:
        seen[found[0]] = True
        return np.flatnonzero(seen).astype(np.int32)
    return np.unique(np.concatenate(found))


def telling_features(features: list[np.ndarray], grades: np.ndarray, n_grades: int,
                     ratio: float = 6.0, least: float = 20.0) -> np.ndarray:
    """Table positions that mark a grade.

    Their strings are ``ratio`` times as frequent on one side of some cut
    between the grades as on the other, by more than chance gives (a
    chi-squared statistic over ``least``).  Strings that any long text holds are left
    out, so a text's length stays out of its score.
    """
    counts = np.zeros((n_grades, 1 << FEATURE_BITS))
    for feature, grade in zip(features, grades):
        counts[grade, feature] += 1
    sizes = np.bincount(grades, minlength=n_grades)
    telling = np.zeros(1 << FEATURE_BITS, dtype=bool)
    for cut in range(1, n_grades):
        n_low, n_high = sizes[:cut].sum(), sizes[cut:].sum()
        if not n_low or not n_high:
            continue
        low, high = counts[:cut].sum(axis=0), counts[cut:].sum(axis=0)
        rate = (low + high) / (n_low + n_high)
        spread = rate * (1 - rate) * (1 / n_low + 1 / n_high)
        rates = (low + 0.5) / (n_low + 1), (high + 0.5) / (n_high + 1)
        telling |= ((low / n_low - high / n_high) ** 2 > least * spread) & (
            np.maximum(*rates) > ratio * np.minimum(*rates))
    return telling


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int, importance: np.ndarray,
                steps: int = 200, rate: float = 0.1, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that minimise the cumulative-link loss (Adam, full batch).

    ``importance`` weighs each row's loss.
    """
    telling = telling_features(features, grades, n_grades)
    features = [f[telling[f]] for f in features]
    lengths = np.array([len(f) for f in features])
    known, columns = np.unique(np.concatenate(features), return_inverse=True)
    rows = np.repeat(np.arange(len(features)), lengths)
    above = grades[:, None] > np.arange(n_grades - 1)[None, :]
    # the first threshold, and the logarithms of the steps to the next ones
    state = np.zeros(len(known) + n_grades - 1)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, cuts = state[:len(known)], _thresholds(state[len(known):])
        score = np.bincount(rows, weights[columns], minlength=len(features))
        error = (_sigmoid(score[:, None] - cuts[None, :]) - above) * (importance / importance.sum())[:, None]
        slope = np.bincount(columns, error.sum(axis=1)[rows], minlength=len(known)) + penalty * weights
        by_cut = -error.sum(axis=0)
        raw = [by_cut[i:].sum() * (np.exp(state[len(known) + i]) if i else 1.0) for i in range(n_grades - 1)]
        gradient = np.concatenate([slope, raw])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        state -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    table = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    table[known] = state[:len(known)]
    return table, _thresholds(state[len(known):])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def _thresholds(raw: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the table positions that have one, and the thresholds between the grades."""

    positions: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """For each text, the probability that its grade exceeds 0, 1, ..."""
        table = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        table[self.positions] = self.weights
        for text in texts:
            yield _sigmoid(float(table[text_features(text)].sum(dtype=np.float64)) - self.thresholds)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings as grades: 0 toxic, 1 of low quality, 2 good.  Unrated rows are left out."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).cast("int")
                         .alias("grade")).where("doc_id is not null and grade is not null").distinct()


def train_quality_model(docs: DataFrame, graded: DataFrame, n_grades: int = 3, per_grade: int = 3000) -> QualityModel:
    """Fit the model on a bounded sample: at most ``per_grade`` documents of each grade.

    The sample takes the smallest hashes of ``doc_id``, so reruns agree.  Rows
    count by how many rated documents they stand for, so grades keep their
    natural shares.  With fewer than two grades there is nothing to learn and
    the model has no thresholds.
    """
    sizes = {r["grade"]: r["count"] for r in graded.groupBy("grade").count().collect()}
    picked = None
    for grade in range(n_grades):
        part = graded.where(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_grade)
        picked = part if picked is None else picked.unionByName(part)
    # at most n_grades * per_grade ids
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("grade", F.encode(whole_text(), "UTF-8").alias("text"))

    def featurize(batches):
        for batch in batches:
            found = [text_features(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             ["grade", "features"])

    def fit(batches):
        features, grades = [], []
        for batch in batches:
            grades.extend(batch.column(0).to_pylist())
            features.extend(f.values.to_numpy() for f in batch.column(1))
        grades = np.array(grades, dtype=np.int64)
        taken = np.bincount(grades, minlength=n_grades)
        if np.count_nonzero(taken) < 2:
            return
        importance = np.array([sizes.get(g, 0) / max(1, taken[g]) for g in range(n_grades)])[grades]
        table, cuts = fit_ordinal(features, grades, n_grades, importance)
        known = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array([known], pa.list_(pa.int32())), pa.array([table[known]], pa.list_(pa.float32())),
             pa.array([cuts], pa.list_(pa.float64()))], ["positions", "weights", "thresholds"])

    sample = texts.mapInArrow(featurize, "grade int, features array<int>")
    row = sample.repartition(1).mapInArrow(  # the bounded sample
        fit, "positions array<int>, weights array<float>, thresholds array<double>").first()
    if row is None:
        return QualityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(0))
    return QualityModel(np.array(row[0], np.int32), np.array(row[1], np.float32), np.array(row[2]))


def judge_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Expected grade and top-grade probability of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, expected_grade, top_probability, kept`` for each row; ``kept``
    where the top grade's probability is at least ``least``.  A null text is
    judged as the empty text.  A model without thresholds keeps everything at
    probability 1.
    """
    def judge(batches):
        for batch in batches:
            tails = list(model.tail_probabilities(t.as_py() for t in batch.column(1)))
            top = [float(t[-1]) if len(t) else 1.0 for t in tails]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(t.sum()) for t in tails], pa.float64()), pa.array(top, pa.float64()),
                 pa.array([p >= least for p in top], pa.bool_())],
                ["doc_id", "expected_grade", "top_probability", "kept"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(whole_text(), "UTF-8").alias("text"))
    return texts.mapInArrow(judge, "doc_id long, expected_grade double, top_probability double, kept boolean")


def select_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`judge_quality` keeps, without a shuffle."""
    at = docs.columns.index("text")

    def select(batches):
        for batch in batches:
            texts = ((t.as_py() or "").encode() for t in batch.column(at))
            keep = [not len(t) or t[-1] >= least for t in model.tail_probabilities(texts)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(select, docs.schema)


def judge_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table by a model of the ``labels`` table."""
    docs = corpus_table(spark, source_dir, "documents")
    model = train_quality_model(docs, graded_labels(corpus_table(spark, source_dir, "labels")))
    return judge_quality(docs, model)
