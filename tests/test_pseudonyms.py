"""Pseudonyms: the standard keyed hash, joins that still work, and nothing personal in what is written."""

from __future__ import annotations

import hashlib
import hmac
import os
import tempfile

import pytest

from tillstar.plans.pseudonyms import keyed, pseudonymize
from tillstar.plans.tables import RetailTables

# A secret made up for the test.
SECRET = b"made up for this test"


def test_keys_are_hmac_and_hidden_from_plans(spark):
    values = spark.createDataFrame([("4111",), ("",), ("é",), (None,)], "v string")
    out = values.select("v", keyed(spark, SECRET)("v").alias("k"))
    assert "made up" not in out._jdf.queryExecution().toString() and SECRET.hex() not in out._jdf.queryExecution().toString()
    for r in out.collect():
        assert r.k == (None if r.v is None else hmac.new(SECRET, r.v.encode(), hashlib.sha256).hexdigest())
    for wrong in (b"", b"x" * 65):
        with pytest.raises(ValueError):
            keyed(spark, wrong)


def test_copies_join_like_the_originals_and_hold_nothing_personal(spark, small_dir, scratch):
    t, target = RetailTables(spark, small_dir), tempfile.mkdtemp(dir=scratch)
    orders = pseudonymize(t.users, t.cards, t.orders, SECRET, target)
    assert orders.columns == ["date_uuid", "user_key", "card_key", "store_code", "product_code", "product_quantity"]
    users, cards = (spark.read.parquet(f"{target}/{name}") for name in ("dim_users", "dim_card_details"))
    assert orders.count() == t.orders.count() and users.count() == t.users.count() and cards.count() == t.cards.count()
    assert orders.join(users, "user_key").count() == t.orders.join(t.users, "user_uuid").count() > 0
    assert orders.join(cards, "card_key").count() == t.orders.join(t.cards, "card_number").count() > 0
    assert set(users.columns) == {"date_of_birth", "country", "country_code", "join_date", "user_key"}
    assert dict(users.dtypes)["date_of_birth"] == "int"
    assert sorted(n for n in os.listdir(target) if not n.startswith(".")) == ["dim_card_details", "dim_users", "orders_table"]
