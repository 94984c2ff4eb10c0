"""Reports on cohorts, card expiry, price bands and contradicting fields, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tests.compare import normalise
from tillstar.plans import jobs, quality, reports
from tillstar.plans.tables import WarehouseTables

JAN, FEB, MAR, APR = (dt.date(2020, m, 1) for m in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def dates(spark):
    days = {"d1": dt.date(2020, 1, 31), "d2": dt.date(2020, 2, 1), "d3": dt.date(2020, 4, 30), "d4": None}
    rows = [(key, None, day, day and day.year, day and day.month) for key, day in days.items()]
    return spark.createDataFrame(
        rows, "date_uuid string, sale_time timestamp_ntz, sale_date date, year_number int, month_number int"
    )


def test_cohorts_list_every_later_month(spark, dates):
    users = spark.createDataFrame(
        [("a", dt.date(2020, 1, 15)), ("a", dt.date(2020, 3, 1)), ("b", dt.date(2020, 1, 31)), ("c", MAR), ("d", None), ("e", APR)],
        "user_uuid string, join_date date",
    )
    orders = spark.createDataFrame(
        [("a", "d1"), ("a", "d2"), ("a", "d2"), ("b", "d3"), (None, "d3"), ("c", "d4"), ("d", "d3"), ("c", None)],
        "user_uuid string, date_uuid string",
    )
    assert sorted(reports.customer_cohort_retention(users, orders, dates).collect()) == [
        (JAN, FEB, 2, 1, 0.5), (JAN, MAR, 2, 0, 0.0), (JAN, APR, 2, 1, 0.5), (MAR, APR, 1, 0, 0.0)
    ]
    assert reports.customer_cohort_retention(users, orders.limit(0), dates).collect() == []


def test_cards_are_valid_to_the_end_of_their_month(spark, dates):
    cards = spark.createDataFrame(
        [("1", "Maestro", JAN), ("2", "Maestro", APR), ("3", "Discover", APR), ("4", "Discover", None)],
        "card_number string, card_provider string, expiry_date date",
    )
    orders = spark.createDataFrame(
        [("1", "d1"), ("1", "d2"), ("2", "d3"), ("3", "d3"), ("4", "d3"), (None, "d1"), ("1", "d4")],
        "card_number string, date_uuid string",
    )
    assert sorted(reports.card_expiry_exposure(orders, cards, dates).collect()) == [("Discover", 1, 0), ("Maestro", 3, 1)]


def test_price_bands_include_their_lower_edge(spark):
    products = spark.createDataFrame(
        [("a", "pets", Decimal("4.99")), ("b", "pets", Decimal("5.00")), ("b", None, Decimal("250")), ("c", "diy", None)],
        "product_code string, category string, product_price decimal(12,2)",
    )
    orders = spark.createDataFrame(
        [("b", 2), ("b", 1), ("b", None), ("c", 9), (None, 4)], "product_code string, product_quantity bigint"
    )
    got = {r.category: tuple(r)[1:] for r in reports.product_price_bands(orders, products).filter("price_from is not null").collect()}
    assert got == {
        "pets": (Decimal("5.00"), Decimal("10.00"), Decimal("15.00"), 3), None: (Decimal("100.00"), None, Decimal("750.00"), 3)
    }
    cheap = reports.product_price_bands(orders, products).filter("price_from is null").collect()
    assert [tuple(r) for r in cheap] == [("pets", None, Decimal("5.00"), Decimal("0.00"), 0)]


def test_contradicting_fields_are_kept_for_review(spark, scratch):
    users = spark.createDataFrame([("Germany", "DE"), ("Germany", "US"), ("Germany", None)], "country string, country_code string")
    stores = spark.createDataFrame([("US", "America"), ("GB", "America")], "country_code string, continent string")
    times = [("09:00:00", "Morning")] * 2 + [("09:30:00", "Evening"), ("20:00:00", "Evening"), ("20:00:01", "Late_Hours")]
    dates = spark.createDataFrame(times, "timestamp string, time_period string")
    review = f"{tempfile.mkdtemp(dir=scratch)}/review"
    got = {tuple(r)[1:3]: (r.row_count, r.agrees) for r in quality.cross_field_agreement(users, stores, dates, review).collect()}
    assert got == {
        ("Germany", "DE"): (1, True), ("Germany", "US"): (1, False),
        ("US", "America"): (1, True), ("GB", "America"): (1, False),
        ("09", "Morning"): (2, True), ("09", "Evening"): (1, False),
        ("20", "Evening"): (1, True), ("20", "Late_Hours"): (1, True),
    }
    assert spark.read.parquet(review).count() == 3


def test_shares_are_rounded_once_with_halves_away_from_zero(spark):
    stores = spark.createDataFrame([("s", "Local"), ("t", "Outlet")], "store_code string, store_type string")
    products = spark.createDataFrame([("p", Decimal("0.01"))], "product_code string, product_price decimal(12,2)")
    # The last share is 0.0049999999 %, which must not reach 0.01 by being rounded twice.
    for part, whole, share in ((1, 20_000, "0.01"), (49_999_999, 1_000_000_000_000, "0.00")):
        orders = spark.createDataFrame(
            [("s", "p", part), ("t", "p", whole - part)], "store_code string, product_code string, product_quantity bigint"
        )
        got = {r.store_type: r.percentage for r in reports.sales_share_by_store_type(orders, products, stores).collect()}
        assert got["Local"] == Decimal(share)


def test_reports_from_a_loaded_warehouse_equal_those_from_the_sources(spark, small_dir, scratch):
    target = tempfile.mkdtemp(dir=scratch)
    jobs.refresh_warehouse(spark, small_dir, target)
    loaded = WarehouseTables(spark, target)
    for report in (jobs.best_month_per_year, jobs.sales_share_by_store_type, jobs.customer_cohort_retention, jobs.shared_card_user_groups):
        assert normalise(report(spark, loaded).collect()) == normalise(report(spark, small_dir).collect())
    values = jobs.warehouse_reports(spark, small_dir, target)
    months = values.filter("report = 'sales_by_month'")
    assert sorted(r.value for r in months.collect()) == sorted(
        float(v) for v in (r.total_sales for r in jobs.sales_by_month(spark, small_dir).collect())
    )
    assert values.select("report").distinct().count() == 12
