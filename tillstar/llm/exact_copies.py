"""Exact duplicates: one index of all texts, split into buckets by extendible hashing.

Texts are equal when they are identical once every blank is deleted. Each text
has a 64-bit key. A directory maps the leading bits of a key to a bucket: it
starts as one bucket, and wherever a bucket holds too much text, one more bit is
looked at, which splits it in two. One task owns each bucket's range of keys. It
chains the texts of equal keys and compares their bytes, so texts whose keys
collide stay apart.

A text copied so often that no split makes its bucket small enough is dealt over
numbered pages. Each page finds its own best row, and the few rows found are
compared again.

Null texts count as empty, and empty and blank texts are copies of each other.
Of equal texts the row with the most characters stays, then the smallest id, null
ids last. Repeated rows of an id are rows of their own: exactly one row of a
group stays. Texts of any length and empty tables work; further columns are
ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import BLANK_RUN, stored

# Most bytes in a bucket. Small tables have buckets of a thousandth of their
# bytes, so that every cluster has work for all its tasks; the largest have a
# MOST_BUCKETS-th, so that the directory stays small enough to broadcast.
BUCKET_BYTES = 32 << 20
LEAST_BUCKETS = 1 << 10
MOST_BUCKETS = 1 << 17
# What a row takes besides its text.
ROW_BYTES = 64


def bucket_capacity(total: int, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Bytes at which a bucket of a table of ``total`` bytes is split."""
    return max(min(bucket_bytes, total // LEAST_BUCKETS), total // MOST_BUCKETS, 1)


def bucket_directory(keys: DataFrame, capacity: int, depth: int) -> DataFrame:
    """Maps the first ``depth`` bits of a key to its bucket: ``prefix, bucket``.

    ``keys`` has ``key`` and ``bytes``. A bucket is named by the bits that its
    keys share, with a 1 before them. It shares as few bits as its bytes allow.
    """
    prefixes = keys.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("prefix")).agg(F.sum("bytes").alias("bytes"))
    levels = prefixes.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "node", F.expr(f"shiftleft(1L, level) + shiftright(prefix, {depth} - level)")
    )
    held = F.sum("bytes").over(Window.partitionBy("node"))
    fits = levels.withColumn("held", held).filter((F.col("held") <= capacity) | (F.col("level") == depth))
    return fits.groupBy("prefix").agg(F.min("node").alias("bucket"))


def exact_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the id of the row that stays for this text, ``group_size`` the
    number of rows with it, ``text_sha256`` the digest of the text without blanks.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.length(text).alias("chars"), F.regexp_replace(text, BLANK_RUN, "").alias("bare"))
    rows = rows.withColumn("text_sha256", F.sha2("bare", 256)).withColumns(
        {
            "key": F.xxhash64("text_sha256"),
            "bytes": F.octet_length("bare").cast("long") + ROW_BYTES,
            "row": F.monotonically_increasing_id(),
        }
    )
    rows = stored(rows)

    keys = stored(rows.groupBy("key").agg(F.sum("bytes").alias("bytes")))
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    capacity = bucket_capacity(total, bucket_bytes)
    depth = max(1, math.ceil(math.log2(total / capacity or 1)) + 2)
    # At most total / capacity keys can be this large.
    paged = keys.filter(F.col("bytes") > capacity).select("key", F.ceil(F.col("bytes") / capacity).alias("pages"))
    directory = bucket_directory(keys.withColumn("bytes", F.least("bytes", F.lit(capacity))), capacity, depth)

    placed = (
        rows.join(F.broadcast(paged), "key", "left")
        .withColumn("page", F.pmod(F.xxhash64("row"), F.coalesce("pages", F.lit(1))))
        .withColumn("prefix", F.shiftrightunsigned("key", 64 - depth))
        .join(F.broadcast(directory), "prefix")
        .repartition("bucket", "page")
    )
    rank = F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), "id", "row")
    equal = Window.partitionBy("key", "page", "bucket", "bare")
    owned = stored(
        placed.select(
            "id", "row", "key", "text_sha256", F.col("pages").isNotNull().alias("is_paged"),
            F.min(rank).over(equal).alias("best"), F.count(F.lit(1)).over(equal).alias("copies"),
        )
    )

    heads = owned.filter(F.col("is_paged") & (F.col("best.row") == F.col("row")))
    merged = heads.groupBy("key", "text_sha256").agg(F.min("best").alias("all_best"), F.sum("copies").alias("all_copies"))
    best = F.coalesce("all_best", "best")
    return owned.join(F.broadcast(merged), ["key", "text_sha256"], "left").select(
        F.col("id").alias(id_column),
        best["id"].alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        (best["row"] == F.col("row")).alias("kept"),
        "text_sha256",
    )
