"""Encoding texts as the pieces of a SentencePiece merge model, and decoding them.

Such a model joins neighbouring characters and pieces, best score first and
leftmost among equals, until no two neighbours form a piece.  This module finds
the same pieces by backtracking instead of simulating every join:

* a scan for all pieces at once (Aho-Corasick) gives the longest one that starts at each character;
* pieces are taken from left to right, the longest first.  A piece may follow
  another only if joining the characters of both ends in exactly these two.  A
  sequence whose neighbours all pass this test is the model's own: the first
  join across two pieces would also happen between these two alone;
* where no piece fits, the one before gives way to its next shorter form.  A bit
  marks the position as failed, so it is never tried again.

Where no piece of the vocabulary has a blank after another character, or a line
feed, nothing joins across the start of a word.  Words are then encoded on their own, and frequent ones once.
"""

from __future__ import annotations

import codecs
import math
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as piece_model

from .corpus import corpus_table, in_slices, whole_text

BLANK = "▁"  # stands for a blank inside pieces
KNOWN_WORDS, KNOWN_PAIRS = 1 << 19, 1 << 18  # results that a worker keeps
NEVER = math.inf
LONG_WORD = 64  # characters; longer words are not kept


class Vocabulary:
    """The pieces of a serialized merge model: numbers, order of joining and bytes."""

    def __init__(self, model: bytes):
        spec = piece_model.ModelProto.FromString(model)
        kinds = piece_model.ModelProto.SentencePiece
        if (spec.trainer_spec.model_type != piece_model.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback
                or spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces
                or spec.trainer_spec.treat_whitespace_as_suffix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces)):
            raise ValueError("only merge models with byte pieces and unchanged texts can be used")
        self.leading_blank = spec.normalizer_spec.add_dummy_prefix
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.ranks = {p.piece: -p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.end_id = next(i for i, p in enumerate(spec.pieces) if p.piece == (spec.trainer_spec.eos_piece or "</s>"))
        spelled = {i: piece.replace(BLANK, " ").encode() for piece, i in self.ids.items()}
        spelled |= {i: bytes([byte]) for byte, i in self.byte_ids.items()}
        unknown = spec.trainer_spec.unk_surface.encode()
        spelled |= {i: unknown for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN}
        self.spelled = [spelled.get(i, b"") for i in range(len(spec.pieces))]


class _Known(dict):
    """Results of ``work`` for short keys; starts anew when it is full."""

    def __init__(self, work: Callable[[str], bytes]):
        self.work = work

    def __missing__(self, key: str) -> bytes:
        result = self.work(key)
        if len(key) <= LONG_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[key] = result
        return result


class Encoder:
    """Encodes texts with the pieces of a :class:`Vocabulary`."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, pieces = vocabulary, vocabulary.ids
        self.matcher = ahocorasick.Automaton()
        self.shorter = {}  # the longest piece, or else the character, that a piece begins with
        for piece in pieces:
            if len(piece) > 1:
                self.matcher.add_word(piece, (len(piece) - 1, piece))
                self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in pieces), piece[0])
        self.matcher.make_automaton()
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in pieces):
            self.words = re.compile("(?s).+")
        else:
            self.words = re.compile(rf"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")
        self.joins_of = lru_cache(None)(self.joins)  # pieces and single characters only
        self.stay_apart = lru_cache(KNOWN_PAIRS)(self._stay_apart)
        self.known = _Known(self._packed_ids)

    def joins(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Every join that makes ``piece`` of its characters: its rank, and the first and last part after it.

        None where the characters join in another way.
        """
        parts, rank, steps = list(piece), self.vocabulary.ranks, []
        ranks = [rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    ranks[i] = rank.get(parts[i] + parts[i + 1], NEVER)
            steps.append((best, parts[0], parts[-1]))
        return [*steps, (NEVER, piece, piece)] if parts == [piece] else None

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the characters of both join in exactly these two: join them anew, in order, and watch where they meet."""
        left_joins, right_joins = self.joins_of(left) if left else [], self.joins_of(right)
        if left_joins is None or right_joins is None:
            return False
        if not left:
            return True
        rank, i, j = self.vocabulary.ranks, 0, 0
        last, first = left[-1], right[0]
        while True:
            across, in_left, in_right = rank.get(last + first, NEVER), left_joins[i][0], right_joins[j][0]
            if across < in_left and across <= in_right:  # of equal ranks the leftmost goes first
                return False
            if in_left == in_right == NEVER:
                return True
            if in_left <= in_right:
                last = left_joins[i][2]
                i += 1
            else:
                first = right_joins[j][1]
                j += 1

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text``, whose blanks are written as ``BLANK``."""
        if not text:
            return []
        longest, shorter, stay_apart = list(text), self.shorter, self.stay_apart
        for last, (back, piece) in self.matcher.iter(text):  # of the pieces that start at one place, the longest comes last
            longest[last - back] = piece
        before, left, at, failed = [], "", 0, 0  # the pieces taken are before and left; a bit of failed stands for a position
        piece = longest[0]
        while True:
            end = at + len(piece)
            if not failed >> end & 1 and stay_apart(left, piece):
                before.append(left)
                left, at = piece, end
                if at == len(text):
                    return [*before[1:], left]
                piece = longest[at]
                continue
            while piece not in shorter:  # nothing fits here
                failed |= 1 << at
                piece, left = left, before.pop()
                at -= len(piece)
            piece = shorter[piece]

    def _packed_ids(self, text: str) -> bytes:
        ids, bytes_of = self.vocabulary.ids, self.vocabulary.byte_ids
        found = []
        for piece in self.pieces(text):
            if piece in ids:
                found.append(ids[piece])
            else:
                found.extend(bytes_of[byte] for byte in piece.encode())
        return array("i", found).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The numbers of the text's pieces."""
        if text and self.vocabulary.leading_blank:
            text = " " + text
        words = self.words.findall(text.replace(" ", BLANK))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32)


def _replace_bytes(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("replace_bytes", _replace_bytes)  # every byte that belongs to no character


@lru_cache(1)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


@lru_cache(1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(_vocabulary(model))


def read_model(path: str) -> bytes:
    """A model file of at most some megabytes, read where the job is started and sent to its tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, end: bool = True) -> DataFrame:
    """The piece numbers of every row's text: ``doc_id, ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``end`` adds the number
    that ends a text.  A null text is empty.  Repeated and missing ``doc_id``
    are kept, row by row; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches):
        encoder = _encoder(sent.value)
        ending = [np.array([encoder.vocabulary.end_id], dtype=np.int32)] if end else []
        for batch in batches:
            for part in in_slices(batch, pc.binary_length(batch.column(1))):
                found, ends = [np.zeros(0, dtype=np.int32)], [0]
                for text in part.column(1):
                    encoded = [encoder.encode(text.as_py()), *ending]
                    found += encoded
                    ends.append(ends[-1] + sum(map(len, encoded)))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(per_batch, f"doc_id {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """The text that every row's ``ids`` stand for: ``doc_id, ids, text``.

    Bytes that form no character are replaced; null ``ids`` give an empty text.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches):
        vocabulary = _vocabulary(sent.value)
        spelled = pa.array(vocabulary.spelled, pa.binary())
        first_blank = {i for piece, i in vocabulary.ids.items() if piece[0] == BLANK and vocabulary.leading_blank}
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column(1)), 0)
            for part in in_slices(batch, lengths, 1 << 20):
                ids = pc.fill_null(part.column(1), pa.scalar([], part.column(1).type))
                shown = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), spelled.take(ids.flatten()))
                texts = []
                for text, numbers in zip(pc.binary_join(shown, b""), ids):
                    text = text.as_py()
                    if text[:1] == b" " and next(n.as_py() for n in numbers if vocabulary.spelled[n.as_py()]) in first_blank:
                        text = text[1:]
                    texts.append(text.decode(errors="replace_bytes"))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(per_batch, f"doc_id {rows.schema[0].dataType.simpleString()}, ids array<int>, text string")


def encode_documents(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every whole document and decode it again: lengths and digests of both results.

    ``model_file`` is by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    model = read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    both = decode_texts(encode_texts(corpus_table(spark, source_dir, "documents"), model), model)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
