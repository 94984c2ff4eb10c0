"""Operators over a global row order, without a single-partition window.

A window with no ``partitionBy`` moves the whole table into one task. These
operators instead take a bucket computed from the leading sort key, such as its
hour or its hundred-thousand: a value that never falls as the order goes on.
Windows run inside the buckets, and what one bucket passes on to the next comes
from a table with one row per bucket, the only one that is ordered as a whole.

Buckets depend on the row alone, not on a sample of the table. So every step and
every repeated task sees the same ones, and nothing has to be written in between.
Choose buckets that hold a bounded number of rows: ``number_bucket`` of a unique
number, or ``hour_bucket`` of rows grouped by their instant.

Sort keys are ascending with nulls first, Spark's default order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
# Numbers in one bucket of a whole-number key.
BUCKET_WIDTH = 1 << 16


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_bucket(key: str, width: int = BUCKET_WIDTH) -> Column:
    """Bucket of a whole-number key; it holds at most ``width`` rows if the key is unique."""
    return F.floor(F.col(key) / F.lit(width))


def hour_bucket(key: str) -> Column:
    """Bucket of an instant without time zone; it holds at most 3,600 different whole seconds."""
    return F.timestamp_diff("HOUR", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"), F.col(key))


def _carried(df: DataFrame, carried: DataFrame) -> DataFrame:
    """Joins one row per bucket to the rows of the bucket; a null bucket is one too."""
    other = carried.withColumnRenamed(BUCKET, "_of_bucket")
    return df.join(other, F.col(BUCKET).eqNullSafe(F.col("_of_bucket")), "left").drop(BUCKET, "_of_bucket")


def global_lead(
    df: DataFrame, order: Sequence[str], values: Sequence[str], bucket: Column, prefix: str = "next_"
) -> DataFrame:
    """Adds ``prefix + v`` holding the next row's ``v`` in the global ``order``.

    The last row overall gets null. Rows equal in ``order`` keep an
    arbitrary order, so give a unique order for exact results.
    """
    dealt = df.withColumn(BUCKET, bucket)
    next_row = F.lead(F.struct(*values)).over(Window.partitionBy(BUCKET).orderBy(*order))
    # The head names every column, so that Spark can read one shuffle of the rows for both steps.
    rest = [c for c in df.columns if c not in order]
    heads = dealt.groupBy(BUCKET).agg(F.min(F.struct(*order, *rest)).alias("_head"))
    following = heads.select(BUCKET, F.lead("_head").over(Window.orderBy(BUCKET)).alias("_next_head"))
    joined = _carried(dealt.withColumn("_next", next_row), following)
    filled = {
        f"{prefix}{v}": F.when(F.col("_next").isNull(), F.col(f"_next_head.{v}")).otherwise(F.col(f"_next.{v}"))
        for v in values
    }
    return joined.withColumns(filled).drop("_next", "_next_head")


def global_row_number(df: DataFrame, order: Sequence[str], bucket: Column, name: str = "row_number") -> DataFrame:
    """Adds ``name``: 0 to n-1 in the global ``order``, with no gaps."""
    dealt = df.withColumn(BUCKET, bucket)
    local = dealt.withColumn("_local", F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order)))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(BUCKET, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = _carried(local, offsets).withColumn(name, (F.col("_offset") + F.col("_local") - 1).cast("bigint"))
    return numbered.drop("_local", "_offset")


def prefix_max_before(df: DataFrame, order: str, value: str, name: str, bucket: Column) -> DataFrame:
    """Adds ``name``: the greatest ``value`` among rows whose ``order`` is strictly smaller.

    ``order`` must be an integral column, and rows equal in it share a bucket.
    Null when no earlier row has a value.
    """
    dealt = df.withColumn(BUCKET, bucket)
    earlier = Window.partitionBy(BUCKET).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = dealt.withColumn("_local_max", F.max(value).over(earlier))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    highest = dealt.groupBy(BUCKET).agg(F.max(value).alias("_highest"))
    carried = highest.select(BUCKET, F.max("_highest").over(before).alias("_carried"))
    return _carried(local, carried).withColumn(name, F.greatest("_local_max", "_carried")).drop("_local_max", "_carried")


def expand_counts(df: DataFrame, count: str, chunk: int = 100_000, num_partitions: int | None = None) -> DataFrame:
    """Emits each row ``count`` times, dropping ``count``.

    Rows are expanded where they lie. Only those with counts above ``chunk`` are
    split into chunks and spread over the partitions, so a hot group is expanded
    by many tasks, not one. With ``num_partitions``, all rows are spread over so many.
    """

    def copies(rows: DataFrame, number: str) -> DataFrame:
        return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(number).cast("int")))).drop(number, "_copy")

    def spread(rows: DataFrame) -> DataFrame:
        pieces = F.sequence(F.lit(0), F.ceil(F.col(count) / chunk).cast("int") - 1)
        chunks = rows.withColumn("_piece", F.explode(pieces))
        size = F.least(F.lit(chunk), F.col(count) - F.col("_piece") * chunk)
        dealt = chunks.withColumn("_piece_size", size).drop(count, "_piece")
        return copies(dealt.repartition(num_partitions or default_partitions(df)), "_piece_size")

    if num_partitions:
        return spread(df.filter(F.col(count) > 0))
    small = copies(df.filter(F.col(count).between(1, chunk)), count)
    return small.unionByName(spread(df.filter(F.col(count) > chunk)))
