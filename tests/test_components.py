"""Connected components and card-sharing groups against a union-find on small graphs."""

from __future__ import annotations

import random

from tillstar.operators.components import connected_components


def union_find_labels(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_of_a_long_chain_and_random_graph(spark):
    rng = random.Random(11)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    extra = [(f"m{rng.randint(0, 60):03d}", f"m{rng.randint(0, 60):03d}") for _ in range(50)]
    edges = chain + extra
    nodes = sorted({n for e in edges for n in e} | {"lonely"})
    df = spark.createDataFrame(edges, "src string, dst string")
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.component for r in connected_components(df, node_df).collect()}
    assert got == union_find_labels(nodes, edges)
