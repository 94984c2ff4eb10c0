"""Shared pieces of the corpus operators: table reads, word splitting, stored steps."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def split_words(text: Column) -> Column:
    """The blank-separated words of a text; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


# Spark drops the shuffle files of a finished write when this is on.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Writes a step's rows as a table in the session's shared checkpoint folder and reads them back.

    Later steps start from the table, so a lost executor repeats one step and
    not the whole chain, the planner knows the table's real size, and the
    step's shuffle files can go at once.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_window_hashes(df: DataFrame, words: str, size: int, out: str) -> DataFrame:
    """Adds the 64-bit hashes of every run of ``size`` words; null where a text has fewer.

    Words are hashed once. Runs of 2, 4, 8, ... words combine two hashes of half
    their length, and ``size`` is put together from these, so the work per word
    grows with the logarithm of the run length.
    """

    def joined(left: str, right: str, shift: int) -> Column:
        later = F.slice(right, F.lit(shift + 1), F.greatest(F.size(right) - shift, F.lit(0)))
        return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))

    kept = df.columns
    df = df.withColumn("__run1", F.when(F.size(words) >= size, F.transform(words, lambda w: F.xxhash64(w))))
    whole, length, width = None, 0, 1
    while True:
        if size & width:
            if whole is None:
                whole = f"__run{width}"
            else:
                df = df.withColumn(f"__sum{width}", joined(whole, f"__run{width}", length))
                whole = f"__sum{width}"
            length += width
        if 2 * width > size:
            break
        df = df.withColumn(f"__run{2 * width}", joined(f"__run{width}", f"__run{width}", width))
        width *= 2
    return df.select(*[c for c in kept if c != out], F.slice(whole, F.lit(1), F.size(words) - (size - 1)).alias(out))
