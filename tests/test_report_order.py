"""The order in which reports return their rows."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tillstar.plans import jobs

LARGEST_FIRST = {
    "stores_by_locality": "store_count",
    "staff_by_country": "total_staff",
    "sales_by_month": "total_sales",
    "sales_by_year_month": "total_sales",
    "best_month_per_year": "max_total_sales_month",
    "sales_share_by_store_type": "total_sales",
    "avg_sale_gap_by_year": "avg_gap_seconds",
    "avg_sale_gap_by_year_text_order": "avg_gap_seconds",
}
SMALLEST_FIRST = {"country_sales_by_store_type": "total_sales", "country_orders_by_store_type": "total_sales"}


def values(spark, source, report, column):
    """The sorting column as the report returns it; nulls count as the greatest value."""
    return [(row[column] is None, row[column] or 0) for row in getattr(jobs, report)(spark, source).collect()]


@pytest.mark.parametrize("report", sorted(LARGEST_FIRST))
def test_largest_first(spark, report):
    found = values(spark, data_dir("sf0.01"), report, LARGEST_FIRST[report])
    assert len(set(found)) > 1 and found == sorted(found, reverse=True)


@pytest.mark.parametrize("report", sorted(SMALLEST_FIRST))
def test_smallest_first(spark, report):
    found = values(spark, data_dir("sf0.01"), report, SMALLEST_FIRST[report])
    assert found and found == sorted(found)
