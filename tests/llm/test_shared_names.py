"""What many hosts or benchmark items have in common must not tie them together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.test_operators import frame, prose
from tillstar.llm import decontamination, url_trust


def test_strangers_under_one_public_suffix_are_not_tied(spark):
    hosts = ["bad.co.uk", "www.good.co.uk", "10.0.0.1", "10.9.0.1", "shop.bad.co.uk", "x.y.com.au", "co.uk", "www.example.de"]
    pages = spark.createDataFrame([(h, None) for h in hosts], "host string, html string")
    found = {(r.src, r.dst) for r in url_trust.host_edges(pages).collect()}
    ties = {("shop.bad.co.uk", "bad.co.uk"), ("www.good.co.uk", "good.co.uk"), ("x.y.com.au", "y.com.au"), ("www.example.de", "example.de")}
    assert found == ties | {(b, a) for a, b in ties}


def test_host_trust_equals_a_dense_pagerank(spark):
    rng = np.random.default_rng(4)
    weights = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    np.fill_diagonal(weights, 0)
    edges = [("k", f"h{i}", f"h{j}", float(w)) for (i, j), w in np.ndenumerate(weights) if w]
    seeds = np.zeros(12)
    seeds[[0, 5]] = 3, 1
    total = weights.sum(axis=1, keepdims=True)
    step = 0.7 * np.divide(weights, total, out=np.zeros((12, 12)), where=total > 0)
    expected = np.linalg.solve(np.eye(12) - step.T, 0.3 * seeds)
    rows = url_trust.spread(
        spark.createDataFrame(edges, "kind string, src string, dst string, weight double"),
        spark.createDataFrame([("k", f"h{i}", float(s)) for i, s in enumerate(seeds) if s], "kind string, host string, score double"),
        tolerance=1e-6,
    ).collect()
    found = {r.host: r.score for r in rows}
    assert np.allclose([found.get(f"h{i}", 0) for i in range(12)], expected, rtol=1e-4)


def test_a_phrase_of_many_items_is_no_reason_to_compare_them(spark):
    opening = "which of the following statements about the text above is true "
    items = [opening + prose(i, 30) for i in range(300)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = benchmark.select("item_id", F.split("text", " ").alias("words"))
    shared = decontamination.item_sketches(words).groupBy("h").count().agg(F.max("count")).first()[0]
    assert shared == 1
    docs = frame(spark, [opening + prose(900 + i, 50) for i in range(50)] + [prose(2000, 80) + " " + items[3]])
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(50, 3)]
    repeated = decontamination.find_leaks(docs.unionByName(docs), benchmark.unionByName(benchmark)).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in repeated] == [(50, 3, 1.0)]
