"""Product pairs and recommendations against brute force and withheld purchases."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstar.plans import affinity
from tillstar.plans.cleaning import clean_products, order_columns
from tillstar.sources import raw


def random_purchases(customers=150, products=40, seed=1):
    rng = random.Random(seed)
    rows = [(f"u{u}", f"p{int(rng.paretovariate(0.8)) % products:02d}") for u in range(customers) for _ in range(rng.randint(1, 8))]
    # One customer buys everything, and some rows lack a customer or a product.
    return rows + [("all", f"p{p:02d}") for p in range(products)] + [("u1", None), (None, "p01"), ("u2", "p01"), ("u2", "p01")]


@pytest.mark.parametrize("tile", [7, 2048])
def test_pairs_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(affinity, "TILE", tile)
    monkeypatch.setattr(affinity, "BASKETS", 11)
    rows = random_purchases()
    orders = spark.createDataFrame(rows, "user_uuid string, product_code string")
    baskets = {}
    for user, product in rows:
        if user and product:
            baskets.setdefault(user, set()).add(product)
    bought = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    for percent in (3, 10):
        got = {(r.product_a, r.product_b): r for r in affinity.products_bought_together(orders, percent).collect()}
        assert {k: r.customers_both for k, r in got.items()} == {k: n for k, n in pairs.items() if 100 * n >= percent * len(baskets)}
        for (a, b), r in got.items():
            assert (r.customers_a, r.customers_b) == (bought[a], bought[b])
            assert r.lift == pytest.approx(pairs[a, b] * len(baskets) / (bought[a] * bought[b]))


def test_no_orders_give_no_pairs_and_no_recommendations(spark):
    orders = spark.createDataFrame([(None, "p1")], "user_uuid string, product_code string")
    products = spark.createDataFrame([("p1", "Still_available")], "product_code string, removed string")
    assert affinity.products_bought_together(orders).collect() == []
    assert affinity.product_recommendations(orders, products).collect() == []


def test_recommendations_are_new_available_and_as_many_as_possible(spark):
    rows = random_purchases()
    orders = spark.createDataFrame(rows, "user_uuid string, product_code string")
    stock = [(f"p{p:02d}", "Removed" if p % 5 == 0 else "Still_available") for p in range(45)]
    lists = {}
    for r in affinity.product_recommendations(orders, spark.createDataFrame(stock, "product_code string, removed string")).collect():
        lists.setdefault(r.user_uuid, {})[r.recommendation_rank] = r.product_code
    available = {p for p, removed in stock if removed != "Removed"}
    for user in {u for u, p in rows if u and p}:
        own = {p for u, p in rows if u == user}
        ranked = lists.get(user, {})
        assert sorted(ranked) == list(range(1, min(10, len(available - own)) + 1))
        assert len(set(ranked.values())) == len(ranked) and set(ranked.values()) <= available - own


def test_related_products_come_first(spark):
    # Made-up customers: buyers of a tent also buy pegs, all others buy tea and cups.
    rows = [(f"c{i}", p) for i in range(300) for p in (("tent", "pegs") if i < 100 else ("tea", "cups"))] + [("new", "tent")]
    orders = spark.createDataFrame(rows, "user_uuid string, product_code string")
    products = spark.createDataFrame([(p, "Still_available") for p in ("tent", "pegs", "tea", "cups")], "product_code string, removed string")
    first = affinity.product_recommendations(orders, products, prior=20).filter("user_uuid = 'new' AND recommendation_rank = 1")
    assert first.first().product_code == "pegs"


def test_withheld_purchases_are_found_at_least_as_often_as_by_best_sellers(spark):
    source = data_dir("sf0.1")
    orders = raw.read_raw(spark, source, raw.ORDERS)
    clean = order_columns(orders)
    sales = orders.select("level_0", *[clean[c].alias(c) for c in ("user_uuid", "product_code")]).dropna()
    last = sales.groupBy("user_uuid").agg(F.max("level_0").alias("level_0"))
    withheld = dict(sales.join(last, ["user_uuid", "level_0"]).select("user_uuid", "product_code").collect())
    rest = sales.join(last, ["user_uuid", "level_0"], "left_anti").select("user_uuid", "product_code")
    products = clean_products(raw.read_raw(spark, source, raw.PRODUCTS))
    available = {r[0] for r in products.filter("removed = 'Still_available'").select("product_code").collect()}
    own, sold = {}, Counter()
    for user, product in rest.distinct().collect():
        own.setdefault(user, set()).add(product)
        sold[product] += 1
    best = [p for p, _ in sorted(sold.items(), key=lambda x: (-x[1], x[0])) if p in available]
    asked = {u: p for u, p in withheld.items() if u in own and p in available - own[u]}
    assert len(own) > 5000
    by_sales = sum(p in [b for b in best if b not in own[u]][:10] for u, p in asked.items())
    found = {(r.user_uuid, r.product_code) for r in affinity.product_recommendations(rest, products).collect()}
    assert len(found & set(asked.items())) >= 0.95 * by_sales
