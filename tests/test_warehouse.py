"""Load jobs, the refresh and its resume, the quarantine and the typed star."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, normalise
from tillstar.plans import jobs, star, warehouse
from tillstar.plans.tables import RetailTables

TABLES = ["dim_users", "dim_card_details", "dim_store_details", "dim_products", "orders_table", "dim_date_times"]


def table_rows(spark, target, table):
    return normalise(warehouse.read_table(spark, target, table).collect())


def all_rows(spark, target):
    return {table: table_rows(spark, target, table) for table in TABLES}


def test_refresh_counts_rows_in_and_out(spark, small_dir, scratch):
    target = tempfile.mkdtemp(dir=scratch)
    counts = {r.table_name: r for r in warehouse.refresh_warehouse(spark, small_dir, target).collect()}
    assert sorted(counts) == sorted(TABLES)
    cleaned = RetailTables(spark, small_dir).cleaned()
    for table in TABLES:
        written = warehouse.read_table(spark, target, table)
        assert counts[table].rows_out == written.count() == cleaned[table].count()
        r = counts[table]
        assert r.lost_percent == pytest.approx(100.0 * (r.rows_in - r.rows_out) / r.rows_in)
    _, raw_users = duckdb_rows(small_dir, "SELECT count(*) FROM legacy_users")
    _, ok_stores = duckdb_rows(small_dir, "SELECT count(*) FROM store_responses WHERE status_code = 200")
    assert counts["dim_users"].rows_in == raw_users[0][0]
    assert counts["dim_store_details"].rows_in == ok_stores[0][0]


def test_resume_after_stop_equals_one_uninterrupted_refresh(spark, small_dir, scratch):
    whole = tempfile.mkdtemp(dir=scratch)
    expected_counts = normalise(warehouse.refresh_warehouse(spark, small_dir, whole).collect())

    stopped = tempfile.mkdtemp(dir=scratch)
    warehouse.refresh_warehouse(spark, small_dir, stopped, jobs=["load_users", "load_card_details", "load_store_details"])
    # Made up for the test: products left half-written by the stopped run.
    spark.createDataFrame([("partial",)], "product_name string").write.parquet(f"{stopped}/dim_products/partial")
    with pytest.raises(ValueError, match="no table"):
        warehouse.read_table(spark, stopped, "dim_users")
    resumed_counts = normalise(warehouse.refresh_warehouse(spark, small_dir, stopped, resume=True).collect())

    assert resumed_counts == expected_counts
    assert all_rows(spark, stopped) == all_rows(spark, whole)


def test_notes_of_an_earlier_refresh_do_not_vouch_for_a_stopped_one(spark, small_dir, scratch, monkeypatch):
    target = tempfile.mkdtemp(dir=scratch)
    warehouse.refresh_warehouse(spark, small_dir, target)
    whole = all_rows(spark, target)
    write = warehouse.write_counted

    def stop_at_orders(records, job, path):
        if job == "load_orders":
            # Made up for the test: the write leaves part of a table and stops.
            spark.range(5).write.parquet(path)
            raise RuntimeError("stopped")
        return write(records, job, path)

    monkeypatch.setattr(warehouse, "write_counted", stop_at_orders)
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.refresh_warehouse(spark, small_dir, target)
    assert all_rows(spark, target) == whole
    monkeypatch.setattr(warehouse, "write_counted", write)
    counts = {r.table_name: r.rows_out for r in warehouse.refresh_warehouse(spark, small_dir, target, resume=True).collect()}
    assert all_rows(spark, target) == whole
    assert counts == {table: sum(whole[table].values()) for table in TABLES}


def test_resume_does_not_load_finished_tables_again(spark, small_dir, scratch, monkeypatch):
    target = tempfile.mkdtemp(dir=scratch)
    warehouse.refresh_warehouse(spark, small_dir, target, jobs=["load_users"])
    written, write = [], warehouse.write_counted
    monkeypatch.setattr(warehouse, "write_counted", lambda records, job, path: written.append(job) or write(records, job, path))
    warehouse.refresh_warehouse(spark, small_dir, target, resume=True)
    assert sorted(written) == sorted(set(warehouse.LOAD_JOBS) - {"load_users"})


def test_quarantine_accounts_for_every_record(spark, small_dir, scratch):
    target = tempfile.mkdtemp(dir=scratch)
    counts = {(r.table_name, r.reason): r.row_count for r in jobs.rejected_rows(spark, small_dir, target).collect()}
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.count() == sum(counts.values())
    refresh = {r.table_name: r.rows_out for r in jobs.refresh_warehouse(spark, small_dir, tempfile.mkdtemp(dir=scratch)).collect()}
    read = {
        "dim_users": "SELECT count(*) FROM legacy_users",
        "dim_card_details": "SELECT count(*) FROM card_details_lines WHERE line_no > 2",
        "dim_store_details": "SELECT count(*) FROM store_responses",
        "dim_products": "SELECT count(*) FROM product_catalog",
        "orders_table": "SELECT count(*) FROM orders_table",
        "dim_date_times": "SELECT count(*) FROM date_details",
    }
    for table, sql in read.items():
        removed = sum(n for (t, _), n in counts.items() if t == table)
        assert refresh[table] + removed == duckdb_rows(small_dir, sql)[1][0][0], table


def test_star_types_and_guards(spark, small_dir, scratch):
    target = tempfile.mkdtemp(dir=scratch)
    violations = jobs.build_star_schema(spark, small_dir, target)
    assert set(violations.columns) == {"check", "table_name", "column_name", "key_value", "row_count"}
    types = dict(spark.read.parquet(f"{target}/orders_table").dtypes)
    assert types["product_quantity"] == "smallint" and types["location"] == "string"
    products = dict(spark.read.parquet(f"{target}/dim_products").dtypes)
    assert products["still_available"] == "boolean" and "removed" not in products
    cards = spark.read.parquet(f"{target}/dim_card_details").select("expiry_date").dropna().first()
    assert cards is None or cards.expiry_date.endswith("-01")


def test_star_fails_on_over_long_text(spark, small_dir, scratch):
    cleaned = RetailTables(spark, small_dir).cleaned()
    cleaned["dim_store_details"] = cleaned["dim_store_details"].withColumn("country_code", F.lit("GBR"))
    with pytest.raises(PySparkException):
        star.build_star(cleaned, tempfile.mkdtemp(dir=scratch))


def test_star_can_fail_on_key_violations(spark, odd_dir, scratch):
    with pytest.raises(star.SchemaViolation):
        jobs.build_star_schema(spark, odd_dir, tempfile.mkdtemp(dir=scratch), fail_on_violation=True)


def test_null_profile_counts_zeros_and_known_columns(spark, small_dir):
    profile = {(r.table_name, r.column_name): r.nulled_count for r in jobs.cleaning_null_profile(spark, small_dir).collect()}
    assert len(profile) == 11 + 4 + 10 + 9 + 6 + 6
    assert profile[("dim_users", "company")] == 0
    sql = """
        WITH u AS (SELECT *, CASE WHEN first_name = 'NULL' THEN NULL ELSE first_name END AS fn FROM legacy_users)
        SELECT count(*) FROM u
        WHERE "index" IN (SELECT min("index") FROM u GROUP BY CASE WHEN email_address = 'NULL' THEN NULL ELSE email_address END)
          AND regexp_full_match(user_uuid, '[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}')
          AND first_name IS NOT NULL AND (first_name = 'NULL' OR regexp_matches(first_name, '[^a-zA-Z-]'))
    """
    assert profile[("dim_users", "first_name")] == duckdb_rows(small_dir, sql)[1][0][0]


def test_reports_over_the_written_warehouse_equal_reports_from_sources(spark, small_dir, scratch):
    from tillstar.plans import reports, sequence
    from tillstar.plans.tables import WarehouseTables

    target = tempfile.mkdtemp(dir=scratch)
    warehouse.refresh_warehouse(spark, small_dir, target)
    t_a, t_b = RetailTables(spark, small_dir), WarehouseTables(spark, target)
    pairs = [
        (reports.sales_by_month(t_a.orders, t_a.dates, t_a.products), reports.sales_by_month(t_b.orders, t_b.dates, t_b.products)),
        (reports.daily_sales(t_a.orders, t_a.dates, t_a.products), reports.daily_sales(t_b.orders, t_b.dates, t_b.products)),
        (sequence.avg_sale_gap_by_year(t_a.orders, t_a.dates), sequence.avg_sale_gap_by_year(t_b.orders, t_b.dates)),
        (reports.cross_border_sales(t_a.orders, t_a.users, t_a.stores), reports.cross_border_sales(t_b.orders, t_b.users, t_b.stores)),
    ]
    for a, b in pairs:
        assert normalise(a.collect()) == normalise(b.collect())
