"""The raw retail source tables, as the extract jobs receive them.

Each source is a Parquet table in one folder: ``<source_dir>/<name>.parquet``.
Reads are lazy; column pruning and filters reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USERS = "legacy_users"
CARD_LINES = "card_details_lines"
STORE_RESPONSES = "store_responses"
PRODUCTS = "product_catalog"
ORDERS = "orders_table"
DATES = "date_details"

RAW_TABLES = [USERS, CARD_LINES, STORE_RESPONSES, PRODUCTS, ORDERS, DATES]

# Further sources that some reports read; the warehouse does not load them.
SIGNUPS = "signup_forms"
STORE_HISTORY = "store_history"
RETURNS = "order_returns"

FURTHER_TABLES = [SIGNUPS, STORE_HISTORY, RETURNS]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one raw source table."""
    return spark.read.parquet(table_path(source_dir, name))
