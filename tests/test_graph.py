"""Connected components against a union-find over small made-up graphs."""

from __future__ import annotations

import random

from trailspark.operators.graph import connected_components


def union_find(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in list(root)}


def components(spark, edges):
    return {r.node: r.component for r in
            connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}


def test_random_graph_with_odd_edges(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(7, 7), (None, 4), (1, None), edges[0], edges[0][::-1]]
    assert components(spark, edges) == union_find(edges)


def test_long_chain_ends_in_one_component(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert set(components(spark, edges).values()) == {0}


def test_no_edges(spark):
    assert components(spark, []) == {}
