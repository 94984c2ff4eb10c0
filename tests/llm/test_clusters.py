"""Clustering with pivot bounds against a plain comparison of all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from tillstar.llm.clusters import PivotBounds, cluster_vectors, nearest, squared_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string, point string"


def by_hand(rows, clusters=8, rounds=10):
    kept = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) and abs(x) < 1000 for x in v)
    ]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in first[:clusters]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(closest(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(axis) // len(vs) for axis in zip(*vs)]
    return sorted(((i, closest(v)[1], closest(v)[0]) for i, v in kept), key=str), centroids


def found(spark, rows):
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(3)
    assigned, centroids = cluster_vectors(table)
    return sorted(map(tuple, assigned.collect()), key=str), centroids.tolist()


def _random_rows(n, seed):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(5, 64))
    # Halves are exact in single precision, so both sides see the same numbers.
    return [(i, (np.round((middles[i % 5] + rng.normal(size=64) / 4) * 64) / 64).tolist()) for i in range(n)]


def test_clusters_equal_a_full_comparison(spark):
    rows = _random_rows(120, 1)
    rows += [(900, rows[0][1]), (901, rows[0][1]), (3, rows[3][1]), (None, rows[4][1])]
    rows += [(902, None), (903, [1.0] * 63), (904, [1.0] * 63 + [None]), (905, [float("nan")] * 64), (906, [float("inf")] * 64)]
    rows += [(907, [1e30] * 64), (908, [0.0] * 64)]
    want, centroids = by_hand(rows)
    assert found(spark, rows) == (want, centroids)


def test_equal_vectors_and_few_vectors(spark):
    same = [(i, [0.5] * 64) for i in range(20)]
    assert found(spark, same)[0] == sorted([(i, 0, 0) for i in range(20)], key=str)
    assert found(spark, same[:2])[0] == [(0, 0, 0), (1, 0, 0)]
    assert found(spark, []) == ([], [])


def test_bounds_never_exceed_distances_and_save_work():
    rng = np.random.default_rng(2)
    middles = rng.integers(-2000, 2000, (8, 64))
    points = middles[rng.integers(0, 8, 2000)] + rng.integers(-200, 200, (2000, 64))
    bounds = PivotBounds(points[:8])
    cached = bounds.to_pivots(points)
    lowest = bounds.squared(cached, middles)
    exact = np.stack([squared_distances(points, m) for m in middles], axis=1)
    assert (lowest <= exact).all()
    cluster, distance, calculated = nearest(points, cached, middles, bounds)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert calculated < exact.size / 2
