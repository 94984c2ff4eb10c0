"""Cleaning jobs for the six retail sources.

Every job is split in two:

* ``stage_*`` computes, per source record, the cleaned columns and the first
  reason that removes the record (``_reason``, null when it is kept). It
  drops nothing and keeps the source fields under a ``src_`` prefix, so the
  quality reports can explain every removal. Unused columns are pruned by
  Catalyst, so the plain cleaning path never carries them.
* ``clean_*`` keeps the records without a reason and removes exact repeats.

All rules are native column expressions; the only shuffles are the exact
de-duplication and, for customers, the first-row-per-email aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import rules
from tillstar.functions.dates import make_date, parse_date, parse_month_year, parse_time_of_day, sale_instant_of
from tillstar.functions.numbers import (
    normalize_weight_kg,
    parse_price,
    round_half_even,
    to_integer,
    to_number,
    whole_number_in_range,
)
from tillstar.functions.text import (
    canonicalize_by_substring,
    digits_only,
    keep_if_in,
    keep_if_length,
    keep_if_matches,
    normalize_phone,
    null_if_contains,
    null_if_single_token,
    null_sentinels,
    packed_uuid,
    remap_values,
)
from tillstar.sources import card_files, store_api

REASON = "_reason"

USER_COLUMNS = [
    "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
    "country", "country_code", "phone_number", "join_date", "user_uuid",
]
CARD_COLUMNS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
STORE_COLUMNS = [
    "address", "longitude", "locality", "store_code", "staff_numbers", "opening_date",
    "store_type", "latitude", "country_code", "continent",
]
PRODUCT_COLUMNS = [
    "product_name", "product_price", "weight", "category", "ean", "date_added", "uuid",
    "removed", "product_code",
]
ORDER_COLUMNS = ["date_uuid", "user_uuid", "card_number", "store_code", "product_code", "product_quantity"]
DATE_COLUMNS = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]

# Columns that hold a valid uuid or null once they are cleaned.
UUID_COLUMNS = ["date_uuid", "user_uuid", "uuid"]

# Removal reasons, in the step order of each job.
EMAIL_REPEAT = "email_repeat"
NO_USER_UUID = "no_user_uuid"
BAD_LINE = "bad_line"
UNKNOWN_PROVIDER = "unknown_provider"
NO_CARD_NUMBER = "no_card_number"
ERROR_RESPONSE = "error_response"
NO_STAFF_NUMBERS = "no_staff_numbers"
NO_STORE_CODE_OR_TYPE = "no_store_code_or_type"
NO_PRODUCT_CODE = "no_product_code"
NO_DATE_UUID = "no_date_uuid"
DUPLICATE = "duplicate"


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")


def _with_sources(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({f"src_{c}": F.col(c) for c in columns})


def _card_number(c: Column) -> Column:
    return keep_if_length(digits_only(c), rules.CARD_NUMBER_MIN_LENGTH, rules.CARD_NUMBER_MAX_LENGTH)


def row_digest(columns: list[str]) -> Column:
    """16 bytes of SHA-256 that stand for a row where rows are only compared; nulls and empty texts differ."""
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, 16)
    # Never null, and Spark can tell, so that joins don't compute it once more to filter nulls.
    return F.coalesce(digest, F.lit(b""))


def finish(staged: DataFrame, columns: list[str], dedup: bool = True) -> DataFrame:
    """Keeps records without a removal reason, in ``columns``; then removes exact repeats."""
    kept = staged.filter(F.col(REASON).isNull()).select(*columns)
    return kept.dropDuplicates() if dedup else kept


# ---------------------------------------------------------------- customers


def stage_users(raw: DataFrame) -> DataFrame:
    """Customers: one row per source row, with cleaned columns and removal reason.

    Only the lowest ``index`` of each email (null emails forming one group)
    may survive; it is found with a partial aggregation and joined back on the
    unique ``index``, so a hot email never lands in a single task.
    """
    u = null_sentinels(_with_sources(raw, USER_COLUMNS), rules.NULL_TEXT, USER_COLUMNS)
    firsts = (
        u.groupBy("email_address")
        .agg(F.min("index").alias("index"))
        .withColumn("_first_of_email", F.lit(True))
        .drop("email_address")
    )
    u = u.join(firsts, "index", "left")
    cleaned = u.withColumns(
        {
            "first_name": null_if_contains("first_name", rules.NAME_FORBIDDEN),
            "last_name": null_if_contains("last_name", rules.NAME_FORBIDDEN),
            "date_of_birth": parse_date("date_of_birth"),
            "join_date": parse_date("join_date"),
            "country": keep_if_in("country", rules.COUNTRIES),
            "country_code": keep_if_in(
                remap_values("country_code", rules.COUNTRY_CODE_REPAIRS), rules.COUNTRY_CODES
            ),
            "phone_number": normalize_phone("phone_number"),
            "user_uuid": keep_if_matches("user_uuid", rules.UUID_PATTERN),
        }
    )
    reason = _first_reason(
        (F.col("_first_of_email").isNull(), EMAIL_REPEAT),
        (F.col("user_uuid").isNull(), NO_USER_UUID),
    )
    return cleaned.withColumn(REASON, reason)


def clean_users(raw: DataFrame, keep_index: bool = False) -> DataFrame:
    """The users dimension. With ``keep_index`` the source ``index`` is kept too."""
    cols = (["index"] if keep_index else []) + USER_COLUMNS
    return finish(stage_users(raw), cols, dedup=False)


# ---------------------------------------------------------------- payment cards


def stage_cards(lines: DataFrame, title_lines: int = 1) -> DataFrame:
    """Card records: one row per line after each file's header, with removal reason."""
    classified = card_files.classify_lines(lines, title_lines).filter(
        F.col("line_kind") != card_files.HEADER
    )
    parsed = classified.withColumn("_fields", card_files.parse_fields(F.col("line")))
    na = rules.NA_TOKENS
    fields = {c: F.when(~F.col(f"_fields.{c}").isin(na), F.col(f"_fields.{c}")) for c in CARD_COLUMNS}
    read = _with_sources(parsed.withColumns(fields), CARD_COLUMNS)
    providers = list(rules.CARD_PROVIDER_LENGTHS)
    cleaned = read.withColumns(
        {
            "card_provider": keep_if_in("card_provider", providers),
            "card_number": _card_number(F.col("card_number")),
            "date_payment_confirmed": parse_date("date_payment_confirmed"),
            "expiry_date": parse_month_year("expiry_date"),
        }
    )
    reason = _first_reason(
        (F.col("line_kind") == card_files.BAD_LINE, BAD_LINE),
        (F.col("card_provider").isNull(), UNKNOWN_PROVIDER),
        (F.col("card_number").isNull(), NO_CARD_NUMBER),
    )
    return cleaned.withColumn(REASON, reason)


def clean_cards(lines: DataFrame, title_lines: int = 1) -> DataFrame:
    """The card dimension from the lines of the card CSV files."""
    return finish(stage_cards(lines, title_lines), CARD_COLUMNS)


def card_length_allowed(number: Column, provider: Column) -> Column:
    """True when the number's length suits its provider; null for an unknown provider."""
    out = None
    for name, lengths in rules.CARD_PROVIDER_LENGTHS.items():
        cond = provider == name
        ok = F.length(number).isin(lengths)
        out = F.when(cond, ok) if out is None else out.when(cond, ok)
    return out


# ---------------------------------------------------------------- stores


def stage_stores(responses: DataFrame) -> DataFrame:
    """Store records: one row per API response, with removal reason."""
    parsed = responses.withColumn("_store", store_api.parse_store_body(F.col("body")))
    na = rules.NA_TOKENS
    ok = F.col("status_code") == store_api.OK
    fields = {
        f: F.when(ok & ~F.col(f"_store.{f}").isin(na), F.col(f"_store.{f}"))
        for f in store_api.STORE_FIELDS
    }
    read = _with_sources(parsed.withColumns(fields), STORE_COLUMNS)
    staff = round_half_even(to_number("staff_numbers"), 1)
    cleaned = read.withColumns(
        {
            "address": null_if_single_token("address"),
            "opening_date": parse_date("opening_date"),
            "continent": canonicalize_by_substring("continent", rules.CONTINENTS),
            "country_code": keep_if_in("country_code", rules.COUNTRY_CODES),
            "store_type": keep_if_in("store_type", rules.STORE_TYPES),
            "locality": null_if_contains("locality", r"\p{Nd}"),
            "store_code": keep_if_matches("store_code", rules.STORE_CODE_PATTERN),
            "longitude": round_half_even(to_number("longitude"), 1),
            "latitude": round_half_even(to_number("latitude"), 1),
            "staff_numbers": staff.try_cast("bigint"),
        }
    )
    reason = _first_reason(
        (~ok | F.col("status_code").isNull(), ERROR_RESPONSE),
        (F.col("staff_numbers").isNull(), NO_STAFF_NUMBERS),
        (F.col("store_code").isNull() | F.col("store_type").isNull(), NO_STORE_CODE_OR_TYPE),
    )
    return cleaned.withColumn(REASON, reason)


def clean_stores(responses: DataFrame) -> DataFrame:
    """The store dimension from logged API responses."""
    return finish(stage_stores(responses), STORE_COLUMNS)


# ---------------------------------------------------------------- products


def stage_products(raw: DataFrame) -> DataFrame:
    """Products: one row per catalogue row, weights in kilograms, with removal reason."""
    read = _with_sources(null_sentinels(raw, rules.NA_TOKENS), PRODUCT_COLUMNS)
    cleaned = read.withColumns(
        {
            "weight": normalize_weight_kg("weight"),
            "category": keep_if_in("category", rules.CATEGORIES),
            "removed": remap_values(keep_if_in("removed", rules.AVAILABILITY), rules.AVAILABILITY_REPAIRS),
            "date_added": parse_date("date_added"),
            "product_price": parse_price("product_price"),
            "uuid": keep_if_matches("uuid", rules.UUID_PATTERN),
            "ean": keep_if_matches("ean", rules.EAN_PATTERN),
            "product_code": keep_if_matches("product_code", rules.PRODUCT_CODE_PATTERN),
        }
    )
    reason = _first_reason((F.col("product_code").isNull(), NO_PRODUCT_CODE))
    return cleaned.withColumn(REASON, reason)


def clean_products(raw: DataFrame) -> DataFrame:
    """The product dimension from the product catalogue."""
    return finish(stage_products(raw), PRODUCT_COLUMNS)


# ---------------------------------------------------------------- orders


def order_columns(raw: DataFrame) -> dict[str, Column]:
    """Row-level cleaning of the sales fact, as column expressions."""
    return {
        "card_number": _card_number(F.col("card_number")),
        "product_quantity": to_integer("product_quantity"),
        "user_uuid": keep_if_matches("user_uuid", rules.UUID_PATTERN),
        "date_uuid": keep_if_matches("date_uuid", rules.UUID_PATTERN),
        "store_code": keep_if_matches("store_code", rules.STORE_CODE_PATTERN),
        "product_code": keep_if_matches("product_code", rules.ORDER_PRODUCT_CODE_PATTERN),
    }


def stage_orders(raw: DataFrame) -> DataFrame:
    """Orders: one row per source row with cleaned columns; no row is removed for nulls."""
    read = _with_sources(raw, ORDER_COLUMNS)
    return read.withColumns(order_columns(raw)).withColumn(REASON, F.lit(None).cast("string"))


def clean_order_rows(raw: DataFrame) -> DataFrame:
    """Orders cleaned row by row, repeats kept (streams de-duplicate across batches)."""
    return raw.withColumns(order_columns(raw)).select(*ORDER_COLUMNS)


def clean_orders(raw: DataFrame) -> DataFrame:
    """The sales fact: cleaned rows, each distinct row once."""
    return clean_order_rows(raw).dropDuplicates()


def clean_dated_orders(raw: DataFrame) -> DataFrame:
    """The sales fact without rows that name no date, for joins to the dates.

    Equal rows share their ``date_uuid``. So one shuffle by it serves both the
    de-duplication and a join on it that follows.
    """
    return clean_order_rows(raw).filter(F.col("date_uuid").isNotNull()).repartition("date_uuid").dropDuplicates()


# ---------------------------------------------------------------- sale instants


def stage_dates(raw: DataFrame) -> DataFrame:
    """Sale-instant records with cleaned columns and removal reason."""
    read = null_sentinels(_with_sources(raw, DATE_COLUMNS), rules.NULL_TEXT, DATE_COLUMNS)
    parts = {"month": rules.MONTH_RANGE, "day": rules.DAY_RANGE, "year": rules.YEAR_RANGE}
    # Parse each part once; the checks below reuse the parsed value.
    read = read.withColumns({f"_n_{c}": to_number(c) for c in parts})
    cleaned = read.withColumns(
        {
            "timestamp": parse_time_of_day("timestamp"),
            **{c: whole_number_in_range(c, lo, hi, parsed=F.col(f"_n_{c}")) for c, (lo, hi) in parts.items()},
            "date_uuid": keep_if_matches("date_uuid", rules.UUID_PATTERN),
            "time_period": keep_if_in("time_period", rules.TIME_PERIODS),
        }
    )
    reason = _first_reason((F.col("date_uuid").isNull(), NO_DATE_UUID))
    return cleaned.withColumn(REASON, reason)


def clean_dates(raw: DataFrame) -> DataFrame:
    """The date dimension from sale-instant records."""
    return finish(stage_dates(raw), DATE_COLUMNS)


# Derived columns that timed_dates adds to the date dimension.
TIME_COLUMNS = ["sale_time", "sale_date", "year_number", "month_number"]


def timed_dates(raw: DataFrame) -> DataFrame:
    """The date dimension plus each record's instant, calendar date, year and month numbers.

    The derived values are computed from the numbers parsed during cleaning
    and carried through the de-duplication as aggregate results. Being
    aggregate outputs, later filters on them (such as "has an instant")
    stay above the de-duplication instead of being pushed into the raw scan,
    where they would re-run the whole cleaning per record.
    """
    return _with_times(stage_dates(raw).filter(F.col(REASON).isNull()))


def timed_dates_by_uuid(raw: DataFrame) -> DataFrame:
    """``timed_dates`` with packed uuids, by which the rows already lie for a join."""
    staged = stage_dates(raw).filter(F.col(REASON).isNull()).withColumn("date_uuid", packed_uuid("date_uuid"))
    parsed = [f"_n_{c}" for c in ("year", "month", "day")]
    return _with_times(staged.select(*DATE_COLUMNS, *parsed).repartition("date_uuid"))


def _with_times(staged: DataFrame) -> DataFrame:
    year, month, day = (
        F.when(F.col(c).isNotNull(), F.col(f"_n_{c}").try_cast("int")) for c in ("year", "month", "day")
    )
    return staged.groupBy(*DATE_COLUMNS).agg(
        F.max(sale_instant_of(year, month, day, F.col("timestamp"))).alias("sale_time"),
        F.max(make_date(year, month, day)).alias("sale_date"),
        F.max(year).alias("year_number"),
        F.max(month).alias("month_number"),
    ).select(*DATE_COLUMNS, *TIME_COLUMNS)
