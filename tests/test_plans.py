"""Physical-plan checks: native expressions only, pruned scans, no single-task windows over sales."""

from __future__ import annotations

import re

import pytest

from tillstar.plans import jobs, quality
from tillstar.plans.tables import RetailTables
from tillstar.sources import raw
from tillstar.sources.sinks import sink_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

REPORTS = [
    "sales_by_month", "sales_by_year_month", "sales_share_by_store_type", "orders_by_channel", "volume_by_channel",
    "country_sales_by_store_type", "country_orders_by_store_type", "revenue_by_store", "daily_sales",
    "monthly_active_users", "sales_fact_wide", "cleaning_null_profile", "orphan_foreign_keys",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.stores_by_country(spark, small_dir))
    assert "fetched_at" not in plan and "store_number" not in plan
    orders_plan = plan_text(jobs.volume_by_channel(spark, small_dir))
    assert "first_name" not in orders_plan and "col_1" not in orders_plan


def test_sale_order_is_never_computed_in_one_task(spark, small_dir):
    """Windows over sales are partitioned by bucket; unpartitioned ones only order small summary tables."""
    spec = re.compile(r"windowspecdefinition\((\w+)#\d+L?(,| ASC)")
    for name in ("sale_gaps", "avg_sale_gap_by_year", "avg_sale_gap_by_year_text_order", "stream_late_sales",
                 "users_with_row_index"):
        plan = plan_text(getattr(jobs, name)(spark, small_dir))
        found = [spec.search(line) for line in plan.splitlines() if "Window [" in line]
        assert found and all(found), name
        for m in found:
            column, kind = m.group(1), m.group(2)
            if kind == ",":
                assert column == "_bucket", name
            else:
                assert column in ("_bucket", "year"), name


def test_removed_records_are_found_without_reading_all_records_again(spark, small_dir):
    """What is left to do after the search for repeats concerns only the repeated records."""
    orders = raw.read_raw(spark, small_dir, raw.ORDERS)
    assert plan_text(quality.removed_records("orders_table", orders)).count("FileScan parquet") <= 1


def test_wide_fact_moves_orders_once_per_dimension(spark, small_dir, monkeypatch):
    t, written = RetailTables(spark, small_dir), []
    monkeypatch.setattr(jobs, "sink_table", lambda df, path: written.append(plan_text(df)) or sink_table(df, path))
    jobs.sales_fact_wide(spark, small_dir)
    moved = [line for line in written[0].splitlines() if "Exchange hashpartitioning(date_uuid" in line]
    # The orders and the dates by date_uuid, and the orders without a date by their whole rows.
    assert len(moved) == 3, written[0]
    assert t.dates_by_uuid.schema["date_uuid"].dataType.typeName() == "binary"
