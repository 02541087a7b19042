"""Reporting chains and team revenue against a direct walk (rows made up for the test)."""

from __future__ import annotations

import random

from encore.operators.hierarchy import ancestor_pairs, management_chain


def walk(parents, node):
    seen, steps = [node], 0
    while True:
        p = parents.get(node)
        if p is None or p not in parents:
            return node, steps
        if p in seen:
            return None, None
        seen.append(p)
        node, steps = p, steps + 1


def reach(parents, node):
    out = {node}
    while True:
        p = parents.get(node)
        if p is None or p not in parents or p in out:
            return out
        out.add(p)
        node = p


def sample_tree(seed=3):
    rnd = random.Random(seed)
    parents = {1: None, 2: 1, 3: 1}
    for i in range(4, 120):
        parents[i] = rnd.choice(list(parents))
    parents[120] = 999            # unknown manager ends the chain
    parents.update({200: 201, 201: 202, 202: 200, 203: 201})   # a cycle and a node leading into it
    parents[204] = 204            # reports to itself
    return parents


def test_management_chain_matches_walk(spark):
    parents = sample_tree()
    df = spark.createDataFrame(list(parents.items()), "employee_id long, reports_to long")
    got = {r["employee_id"]: (r["top_manager_id"], r["depth"]) for r in management_chain(df).collect()}
    assert got == {n: walk(parents, n) for n in parents}


def test_ancestor_pairs_match_walk(spark):
    parents = sample_tree()
    df = spark.createDataFrame(list(parents.items()), "employee_id long, reports_to long")
    got = {}
    for r in ancestor_pairs(df).collect():
        got.setdefault(r["member"], set()).add(r["leader"])
    assert got == {n: reach(parents, n) for n in parents}


def test_long_chains_are_followed_to_the_top(spark):
    df = spark.createDataFrame([(i, i - 1) for i in range(1, 1201)], "employee_id long, reports_to long")
    assert ancestor_pairs(df).count() == 1200 * 1201 // 2
    assert management_chain(df).where("top_manager_id = 1 and depth = employee_id - 1").count() == 1200
