"""Data-quality reports on the cleaning jobs: what was removed, nulled or repeated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import rules
from tillstar.functions.numbers import normalize_weight_kg
from tillstar.functions.text import null_sentinels
from tillstar.operators.ordering import expand_counts
from tillstar.plans import cleaning
from tillstar.plans.cleaning import REASON, card_length_allowed
from tillstar.session import ensure_checkpoint_dir
from tillstar.sources import raw

# Staging of each written table: (source table, stage function, written columns, de-duplicated).
STAGES = {
    "dim_users": (raw.USERS, cleaning.stage_users, cleaning.USER_COLUMNS, False),
    "dim_card_details": (raw.CARD_LINES, cleaning.stage_cards, cleaning.CARD_COLUMNS, True),
    "dim_store_details": (raw.STORE_RESPONSES, cleaning.stage_stores, cleaning.STORE_COLUMNS, True),
    "dim_products": (raw.PRODUCTS, cleaning.stage_products, cleaning.PRODUCT_COLUMNS, True),
    "orders_table": (raw.ORDERS, cleaning.stage_orders, cleaning.ORDER_COLUMNS, True),
    "dim_date_times": (raw.DATES, cleaning.stage_dates, cleaning.DATE_COLUMNS, True),
}


def removed_records(table: str, source_df: DataFrame) -> DataFrame:
    """Every record the table's cleaning removes: ``table_name, reason, record``.

    ``record`` is the source record as read, as JSON. Digests of the cleaned rows
    tell which of them repeat, and only the records of those are looked at
    further: each (cleaned row, source record) pair is counted, the smallest
    source record of each cleaned row stays, and the other copies are emitted.
    They are spread over tasks, so a heavily repeated row is no bottleneck.
    """
    _, stage, columns, dedup = STAGES[table]
    as_read = F.to_json(F.struct(*[F.col(c) for c in source_df.columns]))
    staged = stage(source_df.withColumn("_record", as_read))
    dropped = staged.filter(F.col(REASON).isNotNull()).select(
        F.lit(table).alias("table_name"), F.col(REASON).alias("reason"), F.col("_record").alias("record")
    )
    if not dedup:
        return dropped
    rows = staged.filter(F.col(REASON).isNull()).select(cleaning.row_digest(columns).alias("_row"), "_record")
    repeated = rows.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_row")
    kept = rows.join(repeated, "_row", "left_semi").repartition("_row", "_record")
    ensure_checkpoint_dir(source_df.sparkSession)
    # Read twice below; without the checkpoint, all source records would be too.
    pairs = kept.groupBy("_row", "_record").agg(F.count(F.lit(1)).alias("_m")).checkpoint()
    firsts = pairs.groupBy("_row").agg(F.min("_record").alias("_first"))
    copies = pairs.join(firsts, "_row").select(
        F.lit(table).alias("table_name"),
        F.lit(cleaning.DUPLICATE).alias("reason"),
        F.col("_record").alias("record"),
        (F.col("_m") - (F.col("_record") == F.col("_first")).cast("bigint")).alias("_copies"),
    )
    return dropped.unionByName(expand_counts(copies, "_copies"))


def rejected_rows(spark, source_dir: str, quarantine: str) -> DataFrame:
    """Writes every removed record to ``quarantine`` and counts them per table and reason."""
    parts = [
        removed_records(table, raw.read_raw(spark, source_dir, source))
        for table, (source, _, _, _) in STAGES.items()
    ]
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(quarantine)
    written = spark.read.parquet(quarantine)
    return written.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def nulled_by_cleaning(table: str, source_df: DataFrame) -> DataFrame:
    """Per written column, the written rows whose value cleaning turned into null.

    A de-duplicated row counts when any source row it came from had a value.
    """
    _, stage, columns, dedup = STAGES[table]
    staged = stage(source_df).filter(F.col(REASON).isNull())
    flags = {c: (F.col(c).isNull() & F.col(f"src_{c}").isNotNull()).cast("int") for c in columns}
    flagged = staged.select(*columns, *[flags[c].alias(f"_f_{c}") for c in columns])
    if dedup:
        flagged = flagged.groupBy(*columns).agg(*[F.max(f"_f_{c}").alias(f"_f_{c}") for c in columns])
    totals = flagged.agg(*[F.coalesce(F.sum(f"_f_{c}"), F.lit(0)).cast("bigint").alias(c) for c in columns])
    return totals.unpivot([], columns, "column_name", "nulled_count").select(
        F.lit(table).alias("table_name"), "column_name", "nulled_count"
    )


def cleaning_null_profile(spark, source_dir: str) -> DataFrame:
    """Values turned into nulls by cleaning, per written table and column, zeros included."""
    parts = [
        nulled_by_cleaning(table, raw.read_raw(spark, source_dir, source))
        for table, (source, _, _, _) in STAGES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_email_report(raw_users: DataFrame) -> DataFrame:
    """Emails held by more than one customer row, with the row the users job keeps."""
    users = null_sentinels(raw_users, rules.NULL_TEXT)
    out = users.groupBy("email_address").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("index").alias("first_index"),
        F.min_by("user_uuid", "index").alias("kept_user_uuid"),
    )
    return out.filter(F.col("row_count") > 1)


def card_length_mismatches(cards: DataFrame) -> DataFrame:
    """Cleaned cards whose number length does not suit their provider."""
    allowed = card_length_allowed(F.col("card_number"), F.col("card_provider"))
    return cards.filter(allowed == F.lit(False)).select(
        "card_number", "card_provider", F.length("card_number").cast("int").alias("digit_count")
    )


def weight_conversion_audit(raw_products: DataFrame) -> DataFrame:
    """Each distinct raw weight text with its conversion to kilograms and product count."""
    products = null_sentinels(raw_products.select("weight"), rules.NA_TOKENS)
    counts = products.groupBy("weight").agg(F.count(F.lit(1)).alias("product_count"))
    return counts.select("weight", normalize_weight_kg("weight").alias("weight_kg"), "product_count")


# Values of two columns of one row that belong together.
AGREEING = {
    "user_country": [("United Kingdom", "GB"), ("Germany", "DE"), ("United States", "US")],
    "store_continent": [("GB", "Europe"), ("DE", "Europe"), ("US", "America")],
}


def cross_field_agreement(users: DataFrame, stores: DataFrame, dates: DataFrame, review: str) -> DataFrame:
    """Counts pairs of related values in one row and tells which agree; writes contradicting rows to ``review``.

    Customer country is checked against country code, store country code
    against continent, and the hour of a sale against its time period, where
    the period that most rows of the hour carry is taken as right.
    """
    pair = ["check", "left_value", "right_value"]

    def rows_of(check: str, table: DataFrame, left, right: str) -> DataFrame:
        rows = table.select(
            F.lit(check).alias("check"),
            left.alias("left_value"),
            F.col(right).alias("right_value"),
            F.to_json(F.struct(*table.columns)).alias("record"),
        )
        return rows.filter(F.col("left_value").isNotNull() & F.col("right_value").isNotNull())

    rows = (
        rows_of("user_country", users, F.col("country"), "country_code")
        .unionByName(rows_of("store_continent", stores, F.col("country_code"), "continent"))
        .unionByName(rows_of("time_period", dates, F.substring("timestamp", 1, 2), "time_period"))
    )
    counts = rows.groupBy(*pair).agg(F.count(F.lit(1)).alias("row_count"))
    most = F.max("row_count").over(Window.partitionBy("check", "left_value"))
    listed = F.struct(*pair).isin([F.struct(*map(F.lit, (c, *p))) for c, known in AGREEING.items() for p in known])
    agrees = F.when(F.col("check") == "time_period", F.col("row_count") == most).otherwise(listed)
    judged = counts.withColumn("agrees", agrees)
    rows.join(judged.filter(~F.col("agrees")), pair, "left_semi").write.mode("overwrite").parquet(review)
    return judged
