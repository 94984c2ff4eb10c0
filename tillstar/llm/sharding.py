"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard derives its own order of preference over the slots of a
prime-sized table from its name. The shards take turns, each claiming its most
preferred free slot, until the table is full. A row's key hashes to a slot and
the slot names the shard. Shares differ by at most one slot, and adding or
removing a shard moves few keys besides those that must move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the position in ``shards`` of the shard that claimed it."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need at least one name, and no name twice")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("the number of slots must be a prime, at least the number of shards")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:], "big") % (slots - 1) + 1 for d in digests]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        table[at[shard]] = shard
    return table


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows of ``slot, shard``; its size is the number of slots, whatever the data."""
    filled = ",".join(map(str, fill_slots(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    return (
        spark.range(1)
        .select(F.posexplode(F.split(F.lit(filled), ",")).alias("slot", "place"), names.alias("names"))
        .select("slot", F.get("names", F.col("place").cast("int")).alias("shard"))
    )


def place_rows(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` (replaced where they exist).

    The lookup is a broadcast join with the fixed-size slot table, so rows are
    never shuffled and a frequent key costs no more than others. Equal keys
    always share a shard; choose a unique key, such as the document id, to
    spread a hot group. Null keys share one slot.
    """
    placed = rows.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).drop("shard")
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot").select(
        *[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard"
    )
