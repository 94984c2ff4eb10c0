"""Key checks for tables that cannot enforce constraints themselves.

Both checks aggregate before they compare, so a hot key value costs one row
per partition, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Null keys and keys held by more than one row.

    Returns ``table_name, column_name, key_value, row_count``; keys compare as
    exact text.
    """
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    bad = counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"), "key_value", "row_count"
    )


def orphan_foreign_keys(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str, parent_table: str
) -> DataFrame:
    """Non-null child key values with no parent row, with their child row counts.

    Returns ``fk_column, parent_table, key_value, row_count``.
    """
    counts = (
        child.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_key).alias("key_value"))
    orphans = counts.join(parents, "key_value", "left_anti")
    return orphans.select(
        F.lit(key).alias("fk_column"),
        F.lit(parent_table).alias("parent_table"),
        F.col("key_value").cast("string").alias("key_value"),
        "row_count",
    )


def orphan_foreign_keys_all(child: DataFrame, references: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """``orphan_foreign_keys`` for several key columns of one child in a single pass.

    ``references`` maps a child column to ``(parent, parent_key, parent_table)``.
    The child's key columns are unpivoted into (column, value) pairs and
    counted once, so the child is scanned once whatever the number of keys;
    all parents' keys are compared in one anti-join.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("fk_column"), F.col(c).cast("string").alias("key_value")) for c in references]
    )
    counts = (
        child.select(F.explode(pairs).alias("_k"))
        .select("_k.*")
        .filter(F.col("key_value").isNotNull())
        .groupBy("fk_column", "key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parent_keys = None
    for column, (parent, parent_key, _) in references.items():
        keys = parent.select(F.lit(column).alias("fk_column"), F.col(parent_key).cast("string").alias("key_value"))
        parent_keys = keys if parent_keys is None else parent_keys.unionByName(keys)
    orphans = counts.join(parent_keys, ["fk_column", "key_value"], "left_anti")
    table = None
    for column, (_, _, parent_table) in references.items():
        cond = F.col("fk_column") == column
        table = F.when(cond, F.lit(parent_table)) if table is None else table.when(cond, F.lit(parent_table))
    return orphans.select("fk_column", table.alias("parent_table"), "key_value", "row_count")
