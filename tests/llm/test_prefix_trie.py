"""The trie of conversation beginnings against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from encore.llm.prefix_trie import joined_id_digests, prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    leaves, saved, children = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(members[node]) - 1) * words
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node)))).encode()).hexdigest())
            for node, ids in members.items()}


@pytest.mark.parametrize("band", [2, 3, 16])
def test_trie_matches_plain_python(spark, band):
    rng = random.Random(band)
    said = [("user", "hello there"), ("user", ""), ("", "hello there"), ("assistant", "a b  c"), ("assistant", "ab c")]  # made up
    conversations = {c: [rng.choice(said[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 9))] for c in range(0, 600, 3)}
    conversations[1000] = [said[0]] * 70  # far longer than the others
    conversations[1001] = [said[0]] * 45 + [said[1]] * 30
    conversations |= {c: [said[3]] * 4 for c in range(2000, 2300)}  # many copies
    rows = [(c, i if i else None, role or None, text or None, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    conversations |= {7: [], 5000: []}
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nowhere", 5)], "conv_id long, turn int, role string, text string, depth int")
    silent = spark.createDataFrame([(7,), (5000,), (3,), (None,), (7,)], "conv_id long")
    got = list(map(tuple, prefix_trie(turns, silent, band).collect()))
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_ties_repeats_and_empty_tables(spark):
    rows = [(1, 1, "user", "b"), (1, 1, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(turns).collect()}
    assert got[1, 2] == 2 and got[3, 2] == 1 and got[1, 0] == 3  # equal ties make equal conversations
    assert prefix_trie(turns.limit(0)).count() == 0


def test_digests_of_large_groups(spark):
    rows = spark.range(30001).selectExpr("id % 2 AS side", "30000 - id AS conv_id")
    got = {r.side: r.sha256 for r in joined_id_digests(rows, ("side",)).collect()}
    for side in (0, 1):
        ids = sorted(30000 - i for i in range(30001) if i % 2 == side)
        assert got[side] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
