"""Connected components against a union-find, on small graphs built by the test."""

from __future__ import annotations

import random

import pytest

from lexicart.operators.network import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


chain = [(i, i + 1) for i in range(300)]
star = [(500, i) for i in range(501, 800)]
loops = [(900, 900), (901, 902), (902, 901), (901, 902)]
scattered = [(random.Random(i).randrange(2000, 2400), random.Random(-i).randrange(2000, 2400)) for i in range(1, 180)]


@pytest.mark.parametrize("task_edges", [40, 500_000])
@pytest.mark.parametrize("edges", [[], chain, chain + star + loops + scattered], ids=["empty", "chain", "mixed"])
def test_components_equal_union_find(spark, edges, task_edges):
    rows = connected_components(spark, spark.createDataFrame(edges, "a long, b long"), task_edges=task_edges).collect()
    assert {r["node"]: r["component"] for r in rows} == union_find(edges)
    assert len(rows) == len({r["node"] for r in rows})
