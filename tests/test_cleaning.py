"""Whole-row cleaning cases built by the tests, with odd rows on purpose."""

from __future__ import annotations

from decimal import Decimal

from tillstar.plans import cleaning, reports, sequence

UUID_A = "aaaaaaaa-0000-4000-a000-000000000001"
UUID_B = "bbbbbbbb-0000-4000-a000-000000000002"
UUID_C = "cccccccc-0000-4000-a000-000000000003"

USER_SCHEMA = (
    "index long, first_name string, last_name string, date_of_birth string, company string, email_address string, "
    "address string, country string, country_code string, phone_number string, join_date string, user_uuid string"
)


def user(index, email, uuid, country_code="GB", first="Ann"):
    return (index, first, "Lee", "1990-1-2", "Co", email, "1 Road", "United Kingdom", country_code, "0123", "2001-02-03", uuid)


def test_users_first_row_per_email_then_uuid_check(spark):
    rows = [
        user(0, "x@example.test", "NOT-A-UUID"),
        user(1, "x@example.test", UUID_A),
        user(2, None, UUID_B),
        user(3, None, UUID_C),
        user(4, "y@example.test", UUID_C, country_code="GGB", first="NULL"),
    ]
    got = cleaning.clean_users(spark.createDataFrame(rows, USER_SCHEMA)).collect()
    assert sorted((r.user_uuid, r.email_address, r.country_code, r.first_name) for r in got) == [
        (UUID_B, None, "GB", "Ann"), (UUID_C, "y@example.test", "GB", None)
    ]


def test_cards_keep_lengths_that_do_not_suit_the_provider(spark):
    lines = [
        ("f.csv", 1, "title"),
        ("f.csv", 2, ",card_number,expiry_date,card_provider,date_payment_confirmed"),
        ("f.csv", 3, "0,4000000000001,09/26,VISA 16 digit,2020-01-05"),
        ("f.csv", 4, "1,4000000000001,09/26,VISA 16 digit,2020-01-05"),
        ("f.csv", 5, "2,4000000000002,09/26,Unknown Card,2020-01-05"),
        ("f.csv", 6, "3,40000000001,09/26,Maestro,2020-01-05"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = cleaning.clean_cards(df).collect()
    assert [(r.card_number, r.card_provider) for r in got] == [("4000000000001", "VISA 16 digit")]


STORE_SCHEMA = "store_number long, status_code int, body string, fetched_at timestamp_ntz"


def store_body(code, staff="5", country="GB", store_type="Local"):
    import json

    return json.dumps({"index": 0, "address": "1 High St", "longitude": "1.26", "lat": None, "locality": "Town",
                       "store_code": code, "staff_numbers": staff, "opening_date": "2001-02-03",
                       "store_type": store_type, "latitude": "-0.25", "country_code": country, "continent": "eeEurope"})


def test_stores_drop_bad_staff_and_null_bad_country(spark):
    import datetime as dt

    t = dt.datetime(2023, 3, 1)
    rows = [
        (0, 200, store_body("ST-0000000A", staff="4x2"), t),
        (1, 200, store_body("ST-0000000B", country="GGB"), t),
        (1, 200, store_body("ST-0000000B", country="GGB"), t),
        (2, 500, '{"message": "retry"}', t),
    ]
    got = cleaning.clean_stores(spark.createDataFrame(rows, STORE_SCHEMA)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.store_code, r.country_code, r.continent, r.staff_numbers, r.longitude, r.latitude) == (
        "ST-0000000B", None, "Europe", 5, 1.3, -0.2
    )


PRODUCT_SCHEMA = (
    "unnamed_0 long, product_name string, product_price string, weight string, category string, ean string, "
    "date_added string, uuid string, removed string, product_code string"
)


def test_products_misspelled_availability_is_the_valid_one(spark):
    rows = [
        (0, "A", "£1.50", "500g", "diy", "1234567890123", "2020-01-01", UUID_A, "Still_available", "A1-1234567a"),
        (1, "B", "£2.00", "1kg", "diy", "1234567890123", "2020-01-01", UUID_A, "Still_avaliable", "A1-1234568a"),
        (2, "B", "£2.00", "1kg", "diy", "1234567890123", "2020-01-01", UUID_A, "Still_avaliable", "A1-1234568a"),
        (3, "C", "£2.00", "1kg", "diy", "1234567890123", "2020-01-01", UUID_A, "Removed", "A1-12345a"),
    ]
    got = cleaning.clean_products(spark.createDataFrame(rows, PRODUCT_SCHEMA)).orderBy("product_code").collect()
    assert [(r.product_code, r.removed, r.weight) for r in got] == [
        ("A1-1234567a", None, 0.5), ("A1-1234568a", "Still_available", 1.0)
    ]


ORDER_SCHEMA = (
    "level_0 long, index long, date_uuid string, first_name string, last_name string, user_uuid string, "
    "card_number string, store_code string, product_code string, col_1 double, product_quantity string"
)


def order(level, index, store="ST-0000000A", product="A1-123456a", qty="2", date=UUID_A, card="4000000000000001"):
    return (level, index, date, "Ann", "Lee", UUID_B, card, store, product, None, qty)


def test_orders_that_differ_only_in_row_numbers_count_once(spark):
    rows = [order(0, 0), order(1, 7), order(2, 2, qty="3x"), order(3, 3, qty="2.9")]
    got = cleaning.clean_orders(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()
    assert sorted((r.product_quantity is None, r.product_quantity or 0) for r in got) == [(False, 2), (True, 0)]


def star_tables(spark, orders, products=None, stores=None, dates=None):
    import datetime as dt

    orders_df = cleaning.clean_orders(spark.createDataFrame(orders, ORDER_SCHEMA))
    prod_rows = products or [(0, "P", "£1.25", "1kg", "diy", "1234567890123", "2020-01-01", UUID_A, "Removed", "A1-123456a")]
    products_df = cleaning.clean_products(spark.createDataFrame(prod_rows, PRODUCT_SCHEMA))
    store_rows = stores or [(0, 200, store_body("ST-0000000A", country="DE"), dt.datetime(2023, 1, 1))]
    stores_df = cleaning.clean_stores(spark.createDataFrame(store_rows, STORE_SCHEMA))
    date_rows = dates or [("00:00:00", "2", "2021", "1", "Morning", UUID_A)]
    dates_df = cleaning.clean_dates(spark.createDataFrame(
        date_rows, "timestamp string, month string, year string, day string, time_period string, date_uuid string"))
    return orders_df, products_df, stores_df, dates_df


def test_unknown_store_counts_only_in_volume(spark):
    o, p, s, d = star_tables(spark, [order(0, 0), order(1, 1, store="ST-0000000Z")])
    assert [tuple(r) for r in reports.orders_by_channel(o, s).collect()] == [(1, "Offline")]
    assert sorted(tuple(r) for r in reports.volume_by_channel(o).collect()) == [("Offline", 4, 2)]


def test_half_totals_round_to_even_in_month_report_and_up_in_country_report(spark):
    o, p, s, d = star_tables(spark, [order(0, 0, qty="2")])
    assert reports.sales_by_month(o, d, p).collect()[0].total_sales == 2
    assert reports.country_sales_by_store_type(o, p, s).collect()[0].total_sales == 3


def test_best_month_is_not_matched_across_years(spark):
    year_month = spark.createDataFrame(
        [(100, "2020", "1"), (50, "2020", "2"), (50, "2021", "3"), (40, "2021", "4"), (None, None, "5")],
        "total_sales long, year string, month string",
    )
    got = sorted(tuple(r) for r in reports.best_month_per_year(year_month).collect())
    assert got == [(50, "2021", "3"), (100, "2020", "1")]


def test_gap_order_chronological_versus_text(spark):
    dates = [("00:00:00", "2", "2021", "1", "Morning", UUID_A), ("00:00:00", "10", "2021", "1", "Morning", UUID_C)]
    o, p, s, d = star_tables(spark, [order(0, 0, date=UUID_A), order(1, 1, date=UUID_C)], dates=dates)
    chrono = sequence.avg_sale_gap_by_year(o, d).collect()
    text = sequence.avg_sale_gap_by_year_text_order(o, d).collect()
    assert [(r.year, r.avg_gap_seconds) for r in chrono] == [("2021", 242 * 86400.0)]
    assert [(r.year, r.avg_gap_seconds) for r in text] == [("2021", -242 * 86400.0)]


def test_sales_of_one_instant_are_ordered_by_year_text(spark):
    dates = [
        ("00:00:00", "2", "2001", "1", "Morning", UUID_C),
        ("00:00:00", "2", "2001.0", "1", "Morning", UUID_A),
        ("00:00:00", "2", "2002", "1", "Morning", UUID_B),
    ]
    o, p, s, d = star_tables(spark, [order(i, i, date=u) for i, u in enumerate((UUID_A, UUID_B, UUID_C))], dates=dates)
    gaps = {r.year: r.avg_gap_seconds for r in sequence.avg_sale_gap_by_year(o, d).collect()}
    assert gaps == {"2001": 0.0, "2001.0": 365 * 86400.0}


def test_amount_is_exact_decimal(spark):
    o, p, s, d = star_tables(spark, [order(0, 0, qty="3")])
    assert reports.sales_by_category(o, p).collect()[0].total_sales == Decimal("3.75")
