"""Repurchase forecasts against the last year of sales, withheld."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstar.plans.repurchase import repurchase_forecast
from tillstar.plans.tables import RetailTables


def share_ahead(scores):
    """How often a buyer scores above a customer who did not buy; ties count half."""
    others = sorted(score for score, bought in scores if not bought)
    ahead = [(bisect.bisect_left(others, s) + bisect.bisect_right(others, s)) / 2 for s, bought in scores if bought]
    return sum(ahead) / (len(ahead) * len(others))


def test_forecast_ranks_and_matches_withheld_buyers(spark):
    t = RetailTables(spark, data_dir("sf0.1"))
    dates = t.dates.persist()
    sales = t.orders.filter("user_uuid IS NOT NULL").join(dates.select("date_uuid", "sale_date"), "date_uuid").filter("sale_date IS NOT NULL")
    sales = sales.select("user_uuid", "sale_date").persist()
    cut = F.date_sub(F.lit(sales.agg(F.max("sale_date")).first()[0]), 365)
    later = {r[0] for r in sales.filter(F.col("sale_date") > cut).select("user_uuid").distinct().collect()}
    earlier = dict(sales.filter(F.col("sale_date") <= cut).groupBy("user_uuid").count().collect())
    forecast = dict(repurchase_forecast(t.orders, dates.filter(F.col("sale_date") <= cut)).collect())
    assert forecast.keys() == earlier.keys() and len(forecast) > 5000
    assert all(0 <= p <= 1 for p in forecast.values())
    ours = share_ahead([(p, u in later) for u, p in forecast.items()])
    by_sales = share_ahead([(n, u in later) for u, n in earlier.items()])
    assert ours >= by_sales - 0.01
    bought = len(later & earlier.keys()) / len(earlier)
    assert sum(forecast.values()) / len(forecast) == pytest.approx(bought, rel=0.1)


def test_short_records_give_even_chances(spark):
    orders = spark.createDataFrame([("d1", "u1"), ("d2", "u2"), ("d1", None)], "date_uuid string, user_uuid string")
    columns = "date_uuid string, year string, month string, day string, timestamp string"
    dates = spark.createDataFrame([("d1", "2020", "1", "2", "10:00:00"), ("d2", "2020", "2", "2", None)], columns)
    assert {(r[0], r[1]) for r in repurchase_forecast(orders, dates).collect()} == {("u1", 0.5), ("u2", 0.5)}
    assert repurchase_forecast(orders.limit(0), dates).collect() == []


def test_sales_are_read_once_for_one_row_per_customer(spark, capsys):
    orders = spark.createDataFrame([("d1", "u1"), ("d2", "u1"), ("d2", "u2")], "date_uuid string, user_uuid string")
    columns = "date_uuid string, year string, month string, day string, timestamp string"
    dates = spark.createDataFrame([("d1", "2018", "1", "2", "10:00:00"), ("d2", "2020", "2", "2", None)], columns)
    forecast = repurchase_forecast(orders, dates)
    forecast.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan
    assert {r[0] for r in forecast.collect()} == {"u1", "u2"}


@pytest.mark.parametrize(("returning", "chance"), [([], 0), (["u1", "u2"], 1)])
def test_forecast_in_a_session_that_observed_a_query(spark, returning, chance):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    sales = [("d1", "u1"), ("d1", "u2"), ("d2", "u3"), *[("d2", user) for user in returning]]
    orders = spark.createDataFrame(sales, "date_uuid string, user_uuid string")
    columns = "date_uuid string, year string, month string, day string, timestamp string"
    dates = spark.createDataFrame([("d1", "2018", "1", "2", "10:00:00"), ("d2", "2020", "2", "2", None)], columns)
    forecast = dict(repurchase_forecast(orders, dates).collect())
    assert forecast.keys() == {"u1", "u2", "u3"}
    assert forecast["u1"] == pytest.approx(chance)
