"""Piece encoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from encore.llm.pieces import Encoder, Vocabulary, decode_texts, encode_texts, read_model

# made up for the test: text that looks like markup, control strings and broken characters
BITS = [" ", "  ", "a", "the", "tion", "\n", "\t", "é", "中", "😀", "=" * 18, "-", "0", "\x00", "▁", "<s>", "</s>", "<0x41>", "aa", "�", "́", "'"]


@pytest.fixture(scope="module")
def model_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(model_file):
    encoder, library = Encoder(Vocabulary(read_model(model_file))), sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng, pieces = random.Random(1), list(encoder.vocabulary.ids)
    texts = ["", "a" * 70000, " " * 3001, "中文字" * 9000, "x=" * 20000]
    texts += ["".join(rng.choice(BITS) for _ in range(rng.randint(1, 40))) for _ in range(4000)]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 9))) for _ in range(4000)]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text), text[:80]


def test_texts_return_from_their_ids(spark, model_file):
    library, model = sentencepiece.SentencePieceProcessor(model_file=model_file), read_model(model_file)
    rows = [(1, None, 1), (2, "", 2), (None, "no id", 3), (4, " two  blanks ", 4), (4, "again\n", 5), (5, "▁a � b", 6), (6, "w " * 50000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")  # a clashing name
    encoded = encode_texts(docs, model)
    got = {(r.doc_id, tuple(r.ids), r.text) for r in decode_texts(encoded, model).collect()}
    expected = set()
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_eos=True)
        expected.add((doc_id, tuple(ids), library.decode(ids)))
    assert got == expected
    assert decode_texts(encode_texts(docs.limit(0), model), model).count() == 0


def test_any_ids_are_decoded_like_the_library(spark, model_file):
    library, model, rng = sentencepiece.SentencePieceProcessor(model_file=model_file), read_model(model_file), random.Random(2)
    byte_ids = list(Vocabulary(model).byte_ids.values())
    rows = [(i, [rng.choice(byte_ids) if rng.random() < 0.5 else rng.randrange(library.vocab_size()) for _ in range(9)]) for i in range(300)]
    decoded = decode_texts(spark.createDataFrame([*rows, (300, None)], "doc_id long, ids array<int>"), model)
    texts = {r.doc_id: r.text for r in decoded.collect()}
    assert texts.pop(300) == ""
    assert texts == {i: library.decode(ids) for i, ids in rows}
