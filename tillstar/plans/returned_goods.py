"""Net revenue once returned goods are taken off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import rules
from tillstar.functions.numbers import to_integer
from tillstar.functions.text import keep_if_matches
from tillstar.sources.sinks import sink_table

SALE = ["date_uuid", "product_code"]


def clean_returns(returns: DataFrame) -> DataFrame:
    """Returns of at least one unit, cleaned like orders; those repeated under other numbers once, by the smallest."""
    cleaned = returns.select(
        "return_id",
        keep_if_matches("date_uuid", rules.UUID_PATTERN).alias("date_uuid"),
        keep_if_matches("product_code", rules.ORDER_PRODUCT_CODE_PATTERN).alias("product_code"),
        to_integer("returned_quantity").alias("returned_quantity"),
        "returned_at",
        "reason",
    ).filter(F.col("returned_quantity") >= 1)
    rest = [c for c in cleaned.columns if c != "return_id"]
    return cleaned.groupBy(*rest).agg(F.min("return_id").alias("return_id")).select(*cleaned.columns)


def net_sales_after_returns(orders: DataFrame, products: DataFrame, returns: DataFrame, review_path: str) -> DataFrame:
    """Units and revenue per product code and price, before and after returns.

    A return counts against the sale with its date record and product, up to the
    units sold there. Returns without such a sale are written to ``review_path``.
    Orders are summed per sale before anything is joined to them.
    """
    returns = clean_returns(returns)
    sold = orders.filter(F.col("product_code").isNotNull()).groupBy(*SALE).agg(
        F.sum(F.coalesce("product_quantity", F.lit(0))).alias("_sold")
    )
    sink_table(returns.join(sold.select(*SALE), SALE, "left_anti"), review_path)
    returned = returns.groupBy(*SALE).agg(F.sum("returned_quantity").alias("_returned"))
    taken_back = F.greatest(F.least(F.coalesce("_returned", F.lit(0)), F.col("_sold")), F.lit(0))
    units = sold.join(returned, SALE, "left").groupBy("product_code").agg(
        F.sum("_sold").alias("units_sold"), F.sum(taken_back).alias("units_returned")
    )
    priced = products.select("product_code", "product_price").distinct().join(units, "product_code")
    return priced.select(
        "product_code",
        "product_price",
        "units_sold",
        "units_returned",
        (F.col("units_sold") * F.col("product_price")).cast("decimal(38,2)").alias("gross_sales"),
        ((F.col("units_sold") - F.col("units_returned")) * F.col("product_price")).cast("decimal(38,2)").alias("net_sales"),
    )
