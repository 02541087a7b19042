"""Removing repeated passages against a byte-by-byte search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from encore.llm.repeated_text import LENGTH, compare_bucket, multikey_order, remove_repeats


def plain_removal(rows: list[tuple[int, str | None]]) -> dict:
    seen, left = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            part = data[at:at + LENGTH]
            if part in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(part)
        runs = sum(1 for a, b in zip(b"\0" + gone, gone) if b and not a)
        left[doc_id] = (len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g))
    return left


def test_matches_plain_search(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    shared = [prose(n) for n in (15, 25, 60, 200)]
    rows = [(1, None), (2, ""), (3, "x" * 99), (4, "x" * 100), (5, "x" * 350), (6, "ab" * 200), (7, "cab" + "ab" * 90)]
    for doc_id in range(10, 90):
        parts = [prose(rng.randint(0, 60)), rng.choice(shared), prose(rng.randint(0, 60))]
        if rng.random() < 0.3:
            parts.append(rng.choice(shared)[rng.randrange(40):])
        rows.append((doc_id, " ".join(parts)))
    rows += [(doc_id + 100, text) for doc_id, text in rows[10:25]]  # copies
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, starts int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == plain_removal(rows)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_row_is_not_its_own_copy(spark):
    text = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0), (1, 0), (2, len(text))]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_multikey_order_sorts_by_all_keys(size):
    rng = np.random.default_rng(size)
    keys = [rng.integers(-3, 3, size) for _ in range(3)]
    order = multikey_order(keys)
    rows = list(zip(*keys))
    assert [rows[i] for i in order] == sorted(rows)


def test_runs_at_a_border_stay_open():
    one = [np.array([7, 7]), np.array([1, 1]), np.array([3, 4]), np.array([0, 0]), np.array([5, 5]), np.array([0, 0])]
    assert compare_bucket(one, whole=False)[3].tolist() == [1, 0]
