"""Copies of the warehouse for analysts, in which nobody can be identified but joins still work.

Customer and card numbers are replaced by keys: HMAC-SHA-256 under a secret. The
same value has the same key everywhere, and without the secret not even trying out
all card numbers tells which one a key stands for. No list of keys is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.sinks import sink_table

BLOCK = 64
PERSONAL = ["first_name", "last_name", "company", "email_address", "address", "phone_number"]


def keyed(spark: SparkSession, secret: bytes) -> Callable[[str], Column]:
    """Turns a text column into keys under a secret; null stays null.

    The secret enters as data and not as a literal, so query plans and logs do not show it.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    if len(secret) > BLOCK:
        raise ValueError(f"the secret may have up to {BLOCK} bytes")
    padded = secret.ljust(BLOCK, b"\0")
    inner, outer = (bytearray(b ^ pad for b in padded) for pad in (0x36, 0x5C))
    pads = spark.createDataFrame([(inner, outer)], "inner binary, outer binary")

    def key(column: str) -> Column:
        first = F.unhex(F.sha2(F.concat(pads.select("inner").scalar(), F.col(column).cast("binary")), 256))
        return F.sha2(F.concat(pads.select("outer").scalar(), first), 256)

    return key


def pseudonymize(users: DataFrame, cards: DataFrame, orders: DataFrame, secret: bytes, target: str) -> DataFrame:
    """Writes the three copies under ``target`` and returns that of the orders.

    Customers keep their year of birth only. All other columns stay as they are.
    """
    spark = orders.sparkSession
    key = keyed(spark, secret)

    def replaced(table: DataFrame, keys: dict[str, str]) -> DataFrame:
        return table.select(*[key(c).alias(keys[c]) if c in keys else F.col(c) for c in table.columns])

    people = users.drop(*PERSONAL).withColumn("date_of_birth", F.year("date_of_birth"))
    copies = {
        "dim_users": replaced(people, {"user_uuid": "user_key"}),
        "dim_card_details": replaced(cards, {"card_number": "card_key"}),
        "orders_table": replaced(orders, {"user_uuid": "user_key", "card_number": "card_key"}),
    }
    for name, copy in copies.items():
        sink_table(copy, f"{target}/{name}")
    return spark.read.parquet(f"{target}/orders_table")
