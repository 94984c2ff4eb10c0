"""Lazy access to the raw and cleaned retail tables of one source location."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import cleaning, warehouse
from tillstar.sources import raw


class RetailTables:
    """The six sources of one location and their cleaned forms.

    Nothing is computed until an action runs; each property is a lazy plan
    that Catalyst prunes to the columns a report needs.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return raw.read_raw(self.spark, self.source_dir, name)

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.raw(raw.USERS))

    @cached_property
    def cards(self) -> DataFrame:
        return cleaning.clean_cards(self.raw(raw.CARD_LINES))

    @cached_property
    def stores(self) -> DataFrame:
        return cleaning.clean_stores(self.raw(raw.STORE_RESPONSES))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw(raw.PRODUCTS))

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw(raw.ORDERS))

    @property
    def dated_orders(self) -> DataFrame:
        """Cleaned orders for an inner join to the dates (see ``cleaning.clean_dated_orders``)."""
        return cleaning.clean_dated_orders(self.raw(raw.ORDERS))

    @property
    def order_rows(self) -> DataFrame:
        """Cleaned orders that may repeat, for results that repeats cannot change; saves a shuffle of the fact."""
        return cleaning.clean_order_rows(self.raw(raw.ORDERS))

    @cached_property
    def dates(self) -> DataFrame:
        """Cleaned date records with their parsed instant (see ``cleaning.timed_dates``)."""
        return cleaning.timed_dates(self.raw(raw.DATES))

    @property
    def dates_by_uuid(self) -> DataFrame:
        """The dates under packed uuids and lying by them (see ``cleaning.timed_dates_by_uuid``)."""
        return cleaning.timed_dates_by_uuid(self.raw(raw.DATES))

    def cleaned(self) -> dict[str, DataFrame]:
        """The six cleaned tables under their warehouse names."""
        return {
            "dim_users": self.users,
            "dim_card_details": self.cards,
            "dim_store_details": self.stores,
            "dim_products": self.products,
            "orders_table": self.orders,
            "dim_date_times": self.dates.select(*cleaning.DATE_COLUMNS),
        }


class WarehouseTables(RetailTables):
    """The cleaned tables read back from a warehouse written by the load jobs.

    Reports take the same DataFrames either way; reading the warehouse skips
    cleaning and de-duplicating the raw fact for every report, which is how
    repeated reporting should run on large data.
    """

    NAMES = {
        "users": "dim_users",
        "cards": "dim_card_details",
        "stores": "dim_store_details",
        "products": "dim_products",
        "orders": "orders_table",
        "dates": "dim_date_times",
    }

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        super().__init__(spark, warehouse_dir)

    def _table(self, key: str) -> DataFrame:
        return warehouse.read_table(self.spark, self.source_dir.rstrip("/"), self.NAMES[key])

    @cached_property
    def users(self) -> DataFrame:
        return self._table("users")

    @cached_property
    def cards(self) -> DataFrame:
        return self._table("cards")

    @cached_property
    def stores(self) -> DataFrame:
        return self._table("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self._table("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self._table("orders")

    @property
    def dated_orders(self) -> DataFrame:
        return self.orders

    @property
    def order_rows(self) -> DataFrame:
        return self.orders

    @cached_property
    def dates(self) -> DataFrame:
        return self._table("dates")
