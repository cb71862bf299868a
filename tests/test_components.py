"""Connected components against union-find, and rounds on long chains."""

from __future__ import annotations

import random

from leadflow.operators import components


def _brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(7, 7), (900, 900), (5, 6), (6, 5), (5, 6)]
    df = spark.createDataFrame(edges + [(None, 1), (2, None)], "a long, b long")
    rows = components.connected_components(df).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == _brute(edges)


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: rounds.append(1) or step(e))
    chain = spark.range(999).selectExpr("id AS a", "id + 1 AS b")
    got = components.connected_components(chain)
    assert got.count() == 1000 and got.filter("component != 0").isEmpty()
    assert len(rounds) <= 12
