"""The star schema: typed warehouse tables, derived columns and key checks.

Typing is one projection per table. Spark's casts do not check text lengths
and a cast to ``smallint`` would overflow silently without ANSI mode, so each
bounded column carries a guard that fails the job with a clear message.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import rules
from tillstar.functions.numbers import to_boolean, weight_class
from tillstar.functions.text import label_by_prefix
from tillstar.operators.keys import orphan_foreign_keys_all, primary_key_violations

# Primary key of each dimension.
DIMENSION_KEYS = {
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
}
# Fact column -> dimension it refers to.
FOREIGN_KEYS = {
    "card_number": "dim_card_details",
    "date_uuid": "dim_date_times",
    "product_code": "dim_products",
    "store_code": "dim_store_details",
    "user_uuid": "dim_users",
}


class SchemaViolation(Exception):
    """Raised when key checks fail and failing was requested."""


def bounded_text(name: str, max_length: int, table: str) -> Column:
    """The text column, failing the job when a value is longer than ``max_length``."""
    c = F.col(name)
    msg = F.concat(F.lit(f"{table}.{name} longer than {max_length}: "), c)
    return F.when(F.length(c) > max_length, F.raise_error(msg)).otherwise(c).alias(name)


def small_int(name: str, table: str) -> Column:
    """The integer column as smallint, failing the job on overflow."""
    c = F.col(name)
    msg = F.concat(F.lit(f"{table}.{name} out of smallint range: "), c.cast("string"))
    fits = c.between(-32768, 32767)
    return F.when(c.isNotNull() & ~fits, F.raise_error(msg)).otherwise(c).cast("smallint").alias(name)


def type_users(users: DataFrame) -> DataFrame:
    t = "dim_users"
    return users.select(
        bounded_text("first_name", 255, t), bounded_text("last_name", 255, t), "date_of_birth",
        "company", "email_address", "address", "country", bounded_text("country_code", 2, t),
        "phone_number", "join_date", bounded_text("user_uuid", 36, t),
    )


def type_cards(cards: DataFrame) -> DataFrame:
    t = "dim_card_details"
    return cards.withColumn("expiry_date", F.date_format("expiry_date", "yyyy-MM-01")).select(
        bounded_text("card_number", 20, t), bounded_text("expiry_date", 10, t), "card_provider",
        "date_payment_confirmed",
    )


def type_stores(stores: DataFrame) -> DataFrame:
    t = "dim_store_details"
    return stores.select(
        "address", "longitude", bounded_text("locality", 255, t), bounded_text("store_code", 12, t),
        small_int("staff_numbers", t), "opening_date", bounded_text("store_type", 255, t), "latitude",
        bounded_text("country_code", 2, t), bounded_text("continent", 255, t),
    )


def type_products(products: DataFrame) -> DataFrame:
    t = "dim_products"
    derived = products.withColumns(
        {
            "still_available": to_boolean("removed", rules.AVAILABLE_LABEL, rules.REMOVED_LABEL),
            "weight_class": weight_class("weight"),
        }
    )
    return derived.select(
        "product_name", "product_price", "weight", "category", bounded_text("ean", 13, t), "date_added",
        bounded_text("uuid", 36, t), "still_available", bounded_text("product_code", 11, t),
        bounded_text("weight_class", 255, t),
    )


def type_dates(dates: DataFrame) -> DataFrame:
    t = "dim_date_times"
    return dates.select(
        bounded_text("timestamp", 8, t), bounded_text("month", 2, t), bounded_text("year", 4, t),
        bounded_text("day", 2, t), bounded_text("time_period", 255, t), bounded_text("date_uuid", 36, t),
    )


def type_orders(orders: DataFrame) -> DataFrame:
    t = "orders_table"
    location = label_by_prefix("store_code", rules.WEB_PREFIX, "Web", "Offline")
    return orders.withColumn("location", location).select(
        bounded_text("date_uuid", 36, t), bounded_text("user_uuid", 36, t),
        bounded_text("card_number", 20, t), bounded_text("store_code", 12, t),
        bounded_text("product_code", 11, t), small_int("product_quantity", t),
        bounded_text("location", 20, t),
    )


TYPERS = {
    "dim_users": type_users,
    "dim_card_details": type_cards,
    "dim_store_details": type_stores,
    "dim_products": type_products,
    "dim_date_times": type_dates,
    "orders_table": type_orders,
}


def typed_star(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six cleaned tables typed for the warehouse; rows are kept as they are."""
    return {name: TYPERS[name](df) for name, df in cleaned.items()}


def primary_key_report(star: dict[str, DataFrame]) -> DataFrame:
    """Null and repeated keys of the five dimensions."""
    parts = [primary_key_violations(star[t], t, k) for t, k in DIMENSION_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_key_report(star: dict[str, DataFrame]) -> DataFrame:
    """Fact key values with no dimension row, for the five foreign keys, in one pass over the fact."""
    references = {col: (star[dim], DIMENSION_KEYS[dim], dim) for col, dim in FOREIGN_KEYS.items()}
    return orphan_foreign_keys_all(star["orders_table"], references)


def key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Both key checks as one table: ``check, table_name, column_name, key_value, row_count``."""
    primary = primary_key_report(star).select(
        F.lit("primary").alias("check"), "table_name", "column_name", "key_value", "row_count"
    )
    foreign = orphan_key_report(star).select(
        F.lit("foreign").alias("check"), F.lit("orders_table").alias("table_name"),
        F.col("fk_column").alias("column_name"), "key_value", "row_count",
    )
    return primary.unionByName(foreign)


def build_star(
    cleaned: dict[str, DataFrame], target: str, fail_on_violation: bool = False, mode: str = "overwrite"
) -> DataFrame:
    """Writes the six typed tables under ``target`` and returns the key violations.

    The violations are computed from the written tables, so the typed data is
    produced once. With ``fail_on_violation`` any violation raises.
    """
    spark = next(iter(cleaned.values())).sparkSession
    typed = typed_star(cleaned)
    # Independent writes, submitted together so small tables overlap the fact.
    with ThreadPoolExecutor(max_workers=len(typed)) as pool:
        list(pool.map(lambda item: item[1].write.mode(mode).parquet(f"{target}/{item[0]}"), typed.items()))
    written = {name: spark.read.parquet(f"{target}/{name}") for name in TYPERS}
    violations = key_violations(written)
    if fail_on_violation and not violations.isEmpty():
        raise SchemaViolation(f"key violations found in the star under {target}")
    return violations
