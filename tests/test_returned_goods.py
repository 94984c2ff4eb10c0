"""Returns that exceed, repeat or match no sale, on made-up goods."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from tillstar.plans.returned_goods import net_sales_after_returns


def test_returns_are_capped_by_their_sale_and_unmatched_ones_kept_for_review(spark, scratch):
    day, other = ("00000000-0000-0000-0000-00000000000" + n for n in "12")
    code, unsold = "A1-1234567b", "A1-7654321b"
    orders = spark.createDataFrame(
        [(day, code, 3), (day, code, 1), (other, code, None)], "date_uuid string, product_code string, product_quantity long"
    )
    products = spark.createDataFrame([(code, Decimal("2.50")), (unsold, Decimal("1.00"))], "product_code string, product_price decimal(12,2)")
    at = dt.datetime(2020, 1, 1)
    rows = [
        (1, day, code, "3", at, "faulty"), (2, day, code, "3", at, "faulty"), (3, day, code, "9", at, None),
        (4, other, code, "1", at, None), (5, day, unsold, "1", at, None), (6, None, code, "2", at, None),
        (7, day, code, "0", at, None), (8, day, code, "many", at, None),
    ]
    returns = spark.createDataFrame(
        rows, "return_id long, date_uuid string, product_code string, returned_quantity string, returned_at timestamp_ntz, reason string"
    )
    review = tempfile.mkdtemp(dir=scratch) + "/review"
    got = net_sales_after_returns(orders, products, returns, review).collect()
    assert [tuple(r) for r in got] == [(code, Decimal("2.50"), 4, 4, Decimal("10.00"), Decimal("0.00"))]
    assert sorted(r.return_id for r in spark.read.parquet(review).collect()) == [5, 6]
