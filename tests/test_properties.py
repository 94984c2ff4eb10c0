"""Properties: cleaning never fails on arbitrary text, and results do not depend on partitioning."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import normalise
from tillstar.plans import cleaning, reports, sequence
from tillstar.plans.tables import RetailTables

# Text that mixes the shapes the rules look for with arbitrary characters.
fragments = st.sampled_from(
    ["", " ", "NULL", "nan", "1e400", "-0", "1.", ".5", "12x100g", "2 x 1kg", "g", "kg", "oz", "ml", "£", ",",
     "\"", "\n", "٣", "𝟘", "07", "2020-02-30", "9999-99-99", "24:00:00", "7:5:3", "WEB-", "ST-0000000A", "x", "-"]
)
texts = st.one_of(st.none(), st.text(max_size=12), st.lists(fragments, max_size=4).map("".join))

settings_ = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings_
@given(rows=st.lists(st.lists(texts, min_size=11, max_size=11), min_size=1, max_size=40))
def test_cleaners_accept_any_text(spark, rows):
    users = spark.createDataFrame(
        [(i, *r[:11]) for i, r in enumerate(rows)],
        "index long, first_name string, last_name string, date_of_birth string, company string, email_address string, "
        "address string, country string, country_code string, phone_number string, join_date string, user_uuid string",
    )
    orders = spark.createDataFrame(
        [(i, i, r[0], r[1], r[2], r[3], r[4], r[5], r[6], None, r[7]) for i, r in enumerate(rows)],
        "level_0 long, index long, date_uuid string, first_name string, last_name string, user_uuid string, "
        "card_number string, store_code string, product_code string, col_1 double, product_quantity string",
    )
    products = spark.createDataFrame(
        [(i, *r[:9]) for i, r in enumerate(rows)],
        "unnamed_0 long, product_name string, product_price string, weight string, category string, ean string, "
        "date_added string, uuid string, removed string, product_code string",
    )
    dates = spark.createDataFrame(
        [tuple(r[:6]) for r in rows],
        "timestamp string, month string, year string, day string, time_period string, date_uuid string",
    )
    lines = spark.createDataFrame(
        [("f.csv", i + 1, ",".join(x or "" for x in r[:6])) for i, r in enumerate(rows)],
        "file_name string, line_no long, line string",
    )
    bodies = spark.createDataFrame(
        [(i, 200, json.dumps(dict(zip(["address", "staff_numbers", "store_code", "store_type", "longitude"], r[:5]))))
         for i, r in enumerate(rows)],
        "store_number long, status_code int, body string",
    )
    for df in (
        cleaning.clean_users(users), cleaning.clean_orders(orders), cleaning.clean_products(products),
        cleaning.timed_dates(dates), cleaning.clean_cards(lines), cleaning.clean_stores(bodies),
    ):
        df.collect()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    t = RetailTables(spark, small_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([
                normalise(reports.sales_by_year_month(t.orders, t.dates, t.products).collect()),
                normalise(sequence.sale_gaps(t.orders, t.dates).collect()),
                normalise(reports.revenue_by_user(t.orders, t.products).collect()),
            ])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_shuffled_input_gives_the_same_cleaned_tables(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/orders_table.parquet")
    shuffled = raw.orderBy((raw.level_0 * 7919) % 1009)
    assert normalise(cleaning.clean_orders(raw).collect()) == normalise(cleaning.clean_orders(shuffled.repartition(5)).collect())
