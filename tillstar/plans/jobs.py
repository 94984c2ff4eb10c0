"""Runnable jobs: each takes a session and the folder of the raw source tables.

These are the entry points a scheduler calls. Each reads the raw sources,
cleans them lazily and returns the job's result as a DataFrame. Reports also
take ``WarehouseTables`` in place of the folder and then read what a refresh
wrote, without cleaning anything again. Jobs that write tables put them under the session's warehouse root (see
``tillstar.session.job_target``) unless a target is given.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import (
    affinity,
    analytics,
    card_travel,
    people,
    pseudonyms,
    quality,
    reports,
    repurchase,
    returned_goods,
    sequence,
    star,
    store_sales,
    warehouse,
)
from tillstar.plans.cleaning import clean_users
from tillstar.plans.tables import RetailTables, WarehouseTables
from tillstar.session import PSEUDONYM_SECRET_CONF, job_target
from tillstar.sources import raw
from tillstar.sources.sinks import sink_table
from tillstar.streaming import orders as orders_stream


# Raw source tables by their folder, or tables at hand such as ``WarehouseTables``.
Source = str | RetailTables


def _tables(spark: SparkSession, source: Source) -> RetailTables:
    return source if isinstance(source, RetailTables) else RetailTables(spark, source)


# ---------------------------------------------------------------- store and customer counts


def stores_by_country(spark: SparkSession, source: Source) -> DataFrame:
    return reports.stores_by_country(_tables(spark, source).stores)


def stores_by_locality(spark: SparkSession, source: Source) -> DataFrame:
    return reports.stores_by_locality(_tables(spark, source).stores)


def staff_by_country(spark: SparkSession, source: Source) -> DataFrame:
    return reports.staff_by_country(_tables(spark, source).stores)


def store_openings_by_year(spark: SparkSession, source: Source) -> DataFrame:
    return reports.store_openings_by_year(_tables(spark, source).stores)


def users_by_country(spark: SparkSession, source: Source) -> DataFrame:
    return reports.users_by_country(_tables(spark, source).users)


def product_availability_summary(spark: SparkSession, source: Source) -> DataFrame:
    return reports.product_availability_summary(_tables(spark, source).products)


# ---------------------------------------------------------------- revenue by time


def sales_by_month(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.sales_by_month(t.orders, t.dates, t.products)


def sales_by_year_month(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.sales_by_year_month(t.orders, t.dates, t.products)


def best_month_per_year(spark: SparkSession, source: Source) -> DataFrame:
    return reports.best_month_per_year(sales_by_year_month(spark, source))


def month_over_month_sales(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.month_over_month_sales(t.orders, t.dates, t.products)


def running_sales_by_year(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.running_sales_by_year(t.orders, t.dates, t.products)


def daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.daily_sales(t.orders, t.dates, t.products)


def sales_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.sales_by_weekday(t.orders, t.dates, t.products)


def sales_by_time_period(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.sales_by_time_period(t.orders, t.dates, t.products)


def hourly_sales_profile(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.hourly_sales_profile(t.orders, t.dates, t.products)


# ---------------------------------------------------------------- channels


def orders_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.orders_by_channel(t.orders, t.stores)


def volume_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    return reports.volume_by_channel(_tables(spark, source).orders)


def web_share_by_month(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.web_share_by_month(t.orders, t.dates)


# ---------------------------------------------------------------- store types and countries


def sales_share_by_store_type(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.sales_share_by_store_type(t.orders, t.products, t.stores)


def country_sales_by_store_type(spark: SparkSession, source: Source, country: str = "DE") -> DataFrame:
    t = _tables(spark, source)
    return reports.country_sales_by_store_type(t.orders, t.products, t.stores, country)


def country_orders_by_store_type(spark: SparkSession, source: Source, country: str = "DE") -> DataFrame:
    t = _tables(spark, source)
    return reports.country_orders_by_store_type(t.orders, t.products, t.stores, country)


def country_sales_by_year(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.country_sales_by_year(t.orders, t.products, t.stores, t.dates)


def revenue_by_store(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.revenue_by_store(t.orders, t.products, t.stores)


def store_revenue_per_staff(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.store_revenue_per_staff(t.orders, t.products, t.stores)


def store_revenue_rank_in_country(spark: SparkSession, source: Source) -> DataFrame:
    return reports.store_revenue_rank_in_country(revenue_by_store(spark, source))


def cross_border_sales(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.cross_border_sales(t.orders, t.users, t.stores)


# ---------------------------------------------------------------- products, customers, cards


def sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.sales_by_category(t.orders, t.products)


def sales_by_weight_class(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.sales_by_weight_class(t.orders, t.products)


def revenue_by_user(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.revenue_by_user(t.orders, t.products)


def top_products_by_revenue(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    t = _tables(spark, source)
    return reports.top_products_by_revenue(t.orders, t.products, k)


def quantity_histogram(spark: SparkSession, source: Source) -> DataFrame:
    return reports.quantity_histogram(_tables(spark, source).orders)


def card_provider_usage(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.card_provider_usage(t.orders, t.cards)


def monthly_active_users(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.monthly_active_users(t.orders, t.dates)


def user_purchase_span(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.user_purchase_span(t.orders, t.dates)


def avg_purchase_gap_by_user(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.avg_purchase_gap_by_user(t.orders, t.dates)


def sales_fact_wide(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Writes the denormalised sales fact and returns the written table."""
    t = _tables(spark, source_dir)
    path = f"{target or job_target(spark, source_dir, 'sales_fact_wide')}/sales_fact_wide"
    sink_table(reports.sales_fact_wide(t.order_rows, t.products, t.stores, t.dates_by_uuid, t.cards, t.users), path)
    return spark.read.parquet(path)


def card_length_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.card_length_profile(raw.read_raw(spark, source_dir, raw.ORDERS))


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.customer_cohort_retention(t.users, t.order_rows, t.dates)


def card_expiry_exposure(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.card_expiry_exposure(t.orders, t.cards, t.dates)


def product_price_bands(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return reports.product_price_bands(t.orders, t.products)


# ---------------------------------------------------------------- order in time


def avg_sale_gap_by_year(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return sequence.avg_sale_gap_by_year(t.orders, t.dates)


def avg_sale_gap_by_year_text_order(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return sequence.avg_sale_gap_by_year_text_order(t.orders, t.dates)


def sale_gaps(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return sequence.sale_gaps(t.dated_orders, t.dates)


def users_with_row_index(spark: SparkSession, source_dir: str) -> DataFrame:
    users = clean_users(raw.read_raw(spark, source_dir, raw.USERS), keep_index=True)
    return sequence.users_with_row_index(users)


def stream_late_sales(spark: SparkSession, source_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    t = _tables(spark, source_dir)
    return sequence.late_sales(t.raw(raw.ORDERS), t.dates, threshold_seconds)


# ---------------------------------------------------------------- loads and the warehouse


def _load(
    spark: SparkSession, source_dir: str, job: str, target: str | None, records: DataFrame | None = None
) -> DataFrame:
    return warehouse.load_table(spark, source_dir, job, target or job_target(spark, source_dir, job), records=records)


def load_users(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _load(spark, source_dir, "load_users", target)


def load_card_details(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _load(spark, source_dir, "load_card_details", target)


def load_store_details(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _load(spark, source_dir, "load_store_details", target)


def load_products(
    spark: SparkSession, source_dir: str, target: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Loads the catalogue; ``records`` is one read from CSV files with ``scan_csv``."""
    return _load(spark, source_dir, "load_products", target, records)


def load_orders(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _load(spark, source_dir, "load_orders", target)


def load_date_times(
    spark: SparkSession, source_dir: str, target: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Loads the sale instants; ``records`` are those read from JSON files with ``scan_json_records``."""
    return _load(spark, source_dir, "load_date_times", target, records)


def refresh_warehouse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = target or job_target(spark, source_dir, "refresh_warehouse")
    return warehouse.refresh_warehouse(spark, source_dir, target)


def resume_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = target or job_target(spark, source_dir, "refresh_warehouse")
    return warehouse.refresh_warehouse(spark, source_dir, target, resume=True)


def warehouse_reports(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Twelve business reports in one table, read from a loaded warehouse only.

    ``target`` is a warehouse that a refresh has written. Without it, a
    warehouse is loaded from the sources first.
    """
    if target is None:
        target = job_target(spark, source_dir, "warehouse_reports")
        warehouse.refresh_warehouse(spark, source_dir, target)
    loaded = WarehouseTables(spark, target)
    chosen = [
        stores_by_country,
        stores_by_locality,
        sales_by_month,
        orders_by_channel,
        volume_by_channel,
        sales_share_by_store_type,
        sales_by_year_month,
        best_month_per_year,
        staff_by_country,
        country_sales_by_store_type,
        country_orders_by_store_type,
        avg_sale_gap_by_year,
    ]
    return reports.report_values({report.__name__: report(spark, loaded) for report in chosen})


def capture_store_records(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = target or job_target(spark, source_dir, "capture_store_records")
    responses = raw.read_raw(spark, source_dir, raw.STORE_RESPONSES)
    return warehouse.capture_store_records(responses, f"{target}/store_details_csv")


def load_stores_from_api(
    spark: SparkSession, source_dir: str, target: str | None = None, reuse_cache: bool = False
) -> DataFrame:
    """Caches the answers of the store API as CSV and loads the store dimension from the cache."""
    target = target or job_target(spark, source_dir, "load_stores_from_api")
    responses = raw.read_raw(spark, source_dir, raw.STORE_RESPONSES)
    return warehouse.load_stores_from_api(spark, source_dir, responses, target, reuse_cache)


def build_star_schema(
    spark: SparkSession, source_dir: str, target: str | None = None, fail_on_violation: bool = False
) -> DataFrame:
    target = target or job_target(spark, source_dir, "build_star_schema")
    return star.build_star(_tables(spark, source_dir).cleaned(), target, fail_on_violation)


def primary_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    return star.primary_key_report(_tables(spark, source).cleaned())


def orphan_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    return star.orphan_key_report(_tables(spark, source).cleaned())


# ---------------------------------------------------------------- data quality


def rejected_rows(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = target or job_target(spark, source_dir, "rejected_rows")
    return quality.rejected_rows(spark, source_dir, f"{target}/quarantine")


def cleaning_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cleaning_null_profile(spark, source_dir)


def cross_field_agreement(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = target or job_target(spark, source_dir, "cross_field_agreement")
    t = _tables(spark, source_dir)
    return quality.cross_field_agreement(t.users, t.stores, t.dates, f"{target}/contradictions")


def repeated_email_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_email_report(raw.read_raw(spark, source_dir, raw.USERS))


def card_length_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    return quality.card_length_mismatches(_tables(spark, source).cards)


def weight_conversion_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.weight_conversion_audit(raw.read_raw(spark, source_dir, raw.PRODUCTS))


# ---------------------------------------------------------------- estimates, trends and groupings


def approx_distinct_users_by_month(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return analytics.approx_distinct_users_by_month(t.order_rows, t.dates)


def approx_distinct_customers_by_store(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.approx_distinct_customers_by_store(_tables(spark, source).order_rows)


def approx_amount_quantiles_by_store_type(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return analytics.approx_amount_quantiles_by_store_type(t.orders, t.products, t.stores)


def approx_top_products(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.approx_top_products(_tables(spark, source).orders)


def monthly_sales_trend_by_store_type(spark: SparkSession, source: Source) -> DataFrame:
    t = _tables(spark, source)
    return analytics.monthly_sales_trend_by_store_type(t.orders, t.products, t.stores, t.dates)


def product_demand_forecast(spark: SparkSession, source: Source, horizon: int = 3) -> DataFrame:
    t = _tables(spark, source)
    return analytics.product_demand_forecast(t.orders, t.products, t.dates, horizon)


def customer_segments(spark: SparkSession, source: Source, k: int = 4) -> DataFrame:
    t = _tables(spark, source)
    return analytics.customer_segments(t.orders, t.products, t.dates, k)


def shared_card_user_groups(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.shared_card_user_groups(_tables(spark, source).order_rows)


def products_bought_together(spark: SparkSession, source: Source, min_percent: float = 1.0) -> DataFrame:
    return affinity.products_bought_together(_tables(spark, source).order_rows, min_percent)


def product_recommendations(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    t = _tables(spark, source)
    return affinity.product_recommendations(t.order_rows, t.products, k)


def merge_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    users, signups = (raw.read_raw(spark, source_dir, name) for name in (raw.USERS, raw.SIGNUPS))
    return people.merge_customer_records(users, signups)


def repurchase_forecast(spark: SparkSession, source: Source, horizon: int = 365) -> DataFrame:
    t = _tables(spark, source)
    return repurchase.repurchase_forecast(t.dated_orders, t.dates, horizon)


def cards_used_far_apart(spark: SparkSession, source: Source, max_speed: float = 900.0) -> DataFrame:
    t = _tables(spark, source)
    return card_travel.cards_used_far_apart(t.order_rows, t.dates, t.stores, max_speed)


def pseudonymize_warehouse(
    spark: SparkSession, source: Source, secret: bytes | None = None, target: str | None = None
) -> DataFrame:
    """Writes copies of customers, cards and orders under pseudonyms and returns the orders.

    The secret comes from the session setting ``spark.tillstar.pseudonym.secret``
    if not given. Without either, one is drawn for this run only, and its keys
    match no other run's.
    """
    configured = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    secret = secret or (configured.encode() if configured else secrets.token_bytes(32))
    t = _tables(spark, source)
    target = target or job_target(spark, t.source_dir, "pseudonymize_warehouse")
    return pseudonyms.pseudonymize(t.users, t.cards, t.orders, secret, target)


def net_sales_after_returns(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Net revenue per product; returns that match no sale are written for review."""
    t = _tables(spark, source_dir)
    target = target or job_target(spark, source_dir, "net_sales_after_returns")
    return returned_goods.net_sales_after_returns(t.orders, t.products, t.raw(raw.RETURNS), f"{target}/unmatched_returns")


# ---------------------------------------------------------------- stores over time


def sales_with_store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return store_sales.sales_with_store_history(t.orders, t.dates, t.raw(raw.STORE_HISTORY))


def unusual_sales_days(spark: SparkSession, source: Source, threshold: float = 3.0) -> DataFrame:
    t = _tables(spark, source)
    return store_sales.unusual_sales_days(t.orders, t.dates, threshold)


# ---------------------------------------------------------------- streams over arriving orders


# A backlog is read in batches of this size, however many files it comes in.
STREAM_BATCH = 1 << 30


def _order_stream(spark: SparkSession, source_dir: str):
    return orders_stream.read_order_stream(
        spark, raw.table_path(source_dir, raw.ORDERS), bytes_per_batch=STREAM_BATCH
    )


def _stream_target(spark: SparkSession, source_dir: str, job: str, target: str | None) -> str:
    """The stream's output and checkpoint folder.

    Pass the same ``target`` again to resume a stream where it stopped; without
    one, each call starts a new run folder and reads the whole source.
    """
    return target or f"{job_target(spark, source_dir, job)}/run-{uuid.uuid4().hex[:12]}"


def _written(dimension: DataFrame, target: str, name: str) -> DataFrame:
    """The dimension as a table of its own, so that no batch of a stream has to clean it again."""
    path = f"{target}/_dimensions/{uuid.uuid4().hex}/{name}"
    sink_table(dimension, path)
    return dimension.sparkSession.read.parquet(path)


def stream_clean_orders(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = _stream_target(spark, source_dir, "stream_clean_orders", target)
    fact = f"{target}/orders_table"
    orders_stream.stream_clean_orders(_order_stream(spark, source_dir), fact, f"{target}/_checkpoint")
    return spark.read.parquet(fact)


def stream_channel_volume(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = _stream_target(spark, source_dir, "stream_channel_volume", target)
    out = f"{target}/channel_volume"
    orders_stream.stream_channel_volume(_order_stream(spark, source_dir), out, f"{target}/_checkpoint")
    return orders_stream.latest_snapshot(spark, out)


def stream_revenue_by_hour(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = _stream_target(spark, source_dir, "stream_revenue_by_hour", target)
    t = _tables(spark, source_dir)
    products, dates = _written(t.products, target, "products"), _written(t.dates, target, "dates")
    out = f"{target}/hourly_updates"
    orders_stream.stream_revenue_by_hour(
        _order_stream(spark, source_dir), products, dates, out, f"{target}/_checkpoint"
    )
    return orders_stream.hourly_revenue(spark, out)


def stream_daily_sales_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = _stream_target(spark, source_dir, "stream_daily_sales_upsert", target)
    t = _tables(spark, source_dir)
    products, dates = _written(t.products, target, "products"), _written(t.dates, target, "dates")
    table = f"{target}/daily_sales"
    orders_stream.stream_daily_sales_upsert(
        _order_stream(spark, source_dir), products, dates, table, f"{target}/_checkpoint"
    )
    return orders_stream.daily_table(spark, table)
