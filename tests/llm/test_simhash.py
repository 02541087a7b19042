"""SimHash: fingerprints and groups against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from encore.llm.simhash import close_fingerprints, fingerprint, near_duplicates
from encore.llm.components import connected_components


def plain_fingerprint(text: str, n: int = 3) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: dict, max_bits: int) -> dict:
    """The smallest key each key reaches over links of at most ``max_bits`` bits."""
    group = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a, x in values.items():
            for b, y in values.items():
                if (x ^ y).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one TWO", "A b c", "É É É x", "a b c a b c a b c", "w " * 300])
def test_fingerprint_matches_bit_by_bit_majority(text):
    assert fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [1, 50])
@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_exactly_the_close_fingerprints(spark, max_bits, crowd):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    values = set(centres)
    for centre in centres:  # chains of few flipped bits
        for _ in range(12):
            centre ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))})
            values.add(centre)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits, crowd)
    assert all(((a ^ b) % (1 << 64)).bit_count() <= max_bits for a, b in links.collect())
    found = dict(map(tuple, connected_components(links).collect()))
    expected = plain_groups({v: v % (1 << 64) for v in signed}, max_bits)
    assert {v: found.get(v, v) for v in signed} == expected


def test_odd_rows(spark):
    long = " ".join(f"w{i % 97}x{i % 89}" for i in range(30000))
    rows = [(5, None, 1), (3, "", 2), (9, "same words here now", 3), (7, "SAME  words\there now", 4), (7, "Same words here now", 4),
            (1, long, 5), (2, long + " end", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")  # a clashing name
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got[5] == got[3] == ("0" * 16, 3)
    assert got[9][1] == got[7][1] == 7
    assert got[1][0] == f"{plain_fingerprint(long):016x}" and got[2][1] == 1
    assert near_duplicates(docs.limit(0)).count() == 0
