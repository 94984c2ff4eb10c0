"""Business reports over the cleaned star.

Every report takes cleaned DataFrames and returns a lazy plan. Joins are
inner equi-joins unless stated; which side is broadcast is left to adaptive
execution, which broadcasts a side only when its measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise keeps a
sort-merge join (with skew splitting). Filters on dimensions are applied
before the join so they prune the scan.

Sorting follows SQL: descending orders put nulls first, ascending last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import rules
from tillstar.functions.dates import make_date, sale_instant_of, seconds_between
from tillstar.functions.numbers import line_amount, to_boolean, to_number, weight_class, whole_number
from tillstar.functions.text import digits_only, label_by_prefix, packed_uuid, uuid_text
from tillstar.plans.cleaning import TIME_COLUMNS

AMOUNT = "amount"


# ---------------------------------------------------------------- building blocks


def with_amount(orders: DataFrame, products: DataFrame, product_columns: list[str] = ()) -> DataFrame:
    """Orders joined to products on ``product_code`` with the line ``amount``."""
    prods = products.select("product_code", "product_price", *product_columns)
    joined = orders.join(prods, "product_code")
    return joined.withColumn(AMOUNT, line_amount("product_quantity", "product_price"))


def join_dates(orders: DataFrame, dates: DataFrame, date_columns: list[str]) -> DataFrame:
    """Orders joined to the date dimension on ``date_uuid``."""
    return orders.join(dates.select("date_uuid", *date_columns), "date_uuid")


def join_stores(orders: DataFrame, stores: DataFrame, store_columns: list[str]) -> DataFrame:
    """Orders joined to the store dimension on ``store_code``."""
    return orders.join(stores.select("store_code", *store_columns), "store_code")


def rounded_even(total: Column) -> Column:
    """A decimal total rounded half to even to a whole number, as bigint."""
    return F.bround(total, 0).cast("bigint")


def rounded_up(total: Column) -> Column:
    """A decimal total rounded half away from zero to a whole number, as bigint."""
    return F.round(total, 0).cast("bigint")


def timed(dates: DataFrame) -> DataFrame:
    """Date rows with ``sale_time``, ``sale_date``, ``year_number`` and ``month_number``.

    The cleaned dimension of ``RetailTables`` already carries them; for any
    other date table (say, one read back from the warehouse) they are derived
    from the text parts, each part parsed once.
    """
    if all(c in dates.columns for c in TIME_COLUMNS):
        return dates
    parsed = dates.withColumns({f"_n_{p}": to_number(p) for p in ("year", "month", "day")})
    whole = parsed.withColumns(
        {f"_w_{p}": whole_number(p, F.col(f"_n_{p}")) for p in ("year", "month", "day")}
    )
    y, m, d = F.col("_w_year"), F.col("_w_month"), F.col("_w_day")
    return whole.withColumns(
        {
            "sale_time": sale_instant_of(y, m, d, F.col("timestamp")),
            "sale_date": make_date(y, m, d),
            "year_number": y,
            "month_number": m,
        }
    ).drop(*[f"_{k}_{p}" for k in ("n", "w") for p in ("year", "month", "day")])


def month_number(dates: DataFrame) -> DataFrame:
    """Date rows with ``year`` and ``month`` read as whole numbers; other rows left out."""
    return timed(dates).select(
        "date_uuid", F.col("year_number").alias("year"), F.col("month_number").alias("month")
    ).filter(F.col("year").isNotNull() & F.col("month").isNotNull())


def with_instant(dates: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Date rows with their sale instant; rows without a valid instant left out."""
    return timed(dates).select("date_uuid", *extra, "sale_time").filter(F.col("sale_time").isNotNull())


def with_sale_date(dates: DataFrame) -> DataFrame:
    """Date rows with their calendar date; rows without a valid date left out."""
    return timed(dates).select("date_uuid", "sale_date").filter(F.col("sale_date").isNotNull())


def _sales_totals(df: DataFrame, keys: list[str], units: bool = False) -> DataFrame:
    aggs = [F.sum(AMOUNT).alias("total_sales")]
    if units:
        aggs.append(F.sum("product_quantity").alias("units"))
    aggs.append(F.count(F.lit(1)).alias("order_count"))
    return df.groupBy(*keys).agg(*aggs)


# ---------------------------------------------------------------- store counts


def stores_by_country(stores: DataFrame) -> DataFrame:
    """Number of store rows per country code (null is a group)."""
    return stores.groupBy("country_code").agg(F.count(F.lit(1)).alias("store_count"))


def stores_by_locality(stores: DataFrame) -> DataFrame:
    """Number of store rows per exact locality text, most first."""
    out = stores.groupBy("locality").agg(F.count(F.lit(1)).alias("store_count"))
    return out.orderBy(F.col("store_count").desc_nulls_first())


def staff_by_country(stores: DataFrame) -> DataFrame:
    """Total staff per store country code, largest first."""
    out = stores.groupBy("country_code").agg(F.sum("staff_numbers").alias("total_staff"))
    return out.select("total_staff", "country_code").orderBy(F.col("total_staff").desc_nulls_first())


def store_openings_by_year(stores: DataFrame) -> DataFrame:
    """Number of stores opened per calendar year (null is a group)."""
    return stores.groupBy(F.year("opening_date").alias("opening_year")).agg(
        F.count(F.lit(1)).alias("store_count")
    )


def users_by_country(users: DataFrame) -> DataFrame:
    """Number of cleaned customers per country code."""
    return users.groupBy("country_code").agg(F.count(F.lit(1)).alias("user_count"))


def product_availability_summary(products: DataFrame) -> DataFrame:
    """Number of products per category and availability flag."""
    flag = to_boolean("removed", rules.AVAILABLE_LABEL, rules.REMOVED_LABEL).alias("still_available")
    return products.groupBy("category", flag).agg(F.count(F.lit(1)).alias("product_count"))


# ---------------------------------------------------------------- revenue by time


def _month_text_totals(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Exact revenue per (year, month) texts; reports that run together share this step."""
    sales = join_dates(with_amount(orders, products), dates, ["year", "month"])
    return sales.groupBy("year", "month").agg(F.sum(AMOUNT).alias("_total"))


def sales_by_month(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per month text, all years pooled, rounded half to even; largest first."""
    totals = _month_text_totals(orders, dates, products)
    out = totals.groupBy("month").agg(rounded_even(F.sum("_total")).alias("total_sales"))
    return out.select("total_sales", "month").orderBy(F.col("total_sales").desc_nulls_first())


def sales_by_year_month(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (year, month) texts, rounded half to even; largest first."""
    totals = _month_text_totals(orders, dates, products)
    out = totals.select(rounded_even(F.col("_total")).alias("total_sales"), "year", "month")
    return out.orderBy(F.col("total_sales").desc_nulls_first())


def best_month_per_year(year_month_sales: DataFrame) -> DataFrame:
    """Per year (null is a group) the month or months with the highest rounded revenue.

    Works on the small per-month table, so the per-year window is cheap.
    """
    best = F.max("total_sales").over(Window.partitionBy("year"))
    out = year_month_sales.withColumn("_best", best).filter(F.col("total_sales") == F.col("_best"))
    return out.select(
        F.col("total_sales").alias("max_total_sales_month"), "year", "month"
    ).orderBy(F.col("max_total_sales_month").desc_nulls_first())


def _monthly_totals(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    sales = with_amount(orders, products).join(month_number(dates), "date_uuid")
    return sales.groupBy("year", "month").agg(F.sum(AMOUNT).alias("total_sales"))


def month_over_month_sales(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's total and the change in percent."""
    monthly = _monthly_totals(orders, dates, products)
    key = F.col("year") * 12 + F.col("month")
    current = monthly.withColumn("_m", key)
    previous = monthly.select((key + 1).alias("_m"), F.col("total_sales").alias("previous_total"))
    out = current.join(previous, "_m", "left")
    change = F.try_divide(
        (F.col("total_sales") - F.col("previous_total")).cast("double") * 100.0,
        F.col("previous_total").cast("double"),
    )
    change = F.when(F.col("previous_total") != 0, change)
    return out.select("year", "month", "total_sales", "previous_total", change.alias("change_percent"))


def running_sales_by_year(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue with the year-to-date running total (a window per year of at most 12 rows)."""
    monthly = _monthly_totals(orders, dates, products)
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("year", "month", "total_sales", F.sum("total_sales").over(w).alias("year_to_date"))


def daily_sales(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and number of sales per calendar day."""
    sales = with_amount(orders, products).join(with_sale_date(dates), "date_uuid")
    return _sales_totals(sales, ["sale_date"])


def sales_by_weekday(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and number of sales per day of the week, 1 Monday to 7 Sunday."""
    sales = with_amount(orders, products).join(with_sale_date(dates), "date_uuid")
    sales = sales.withColumn("weekday", (F.weekday("sale_date") + 1).cast("int"))
    return _sales_totals(sales, ["weekday"])


def sales_by_time_period(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and number of sales per time-of-day period (null is a group)."""
    sales = join_dates(with_amount(orders, products), dates, ["time_period"])
    return _sales_totals(sales, ["time_period"])


def hourly_sales_profile(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and number of sales per hour of the day, all days pooled."""
    hours = dates.select(
        "date_uuid", F.substring("timestamp", 1, 2).try_cast("int").alias("hour")
    ).filter(F.col("hour").isNotNull())
    sales = with_amount(orders, products).join(hours, "date_uuid")
    return _sales_totals(sales, ["hour"], units=True)


# ---------------------------------------------------------------- channels


def orders_by_channel(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders of known stores per channel: Online for web store codes, else Offline."""
    sales = join_stores(orders.select("store_code"), stores, [])
    location = label_by_prefix("store_code", rules.WEB_PREFIX, "Online", "Offline").alias("location")
    out = sales.groupBy(location).agg(F.count(F.lit(1)).alias("order_count"))
    return out.select("order_count", "location")


def volume_by_channel(orders: DataFrame) -> DataFrame:
    """Units and number of sales per channel (Web, Offline, null for no store), no join."""
    location = label_by_prefix("store_code", rules.WEB_PREFIX, "Web", "Offline").alias("location")
    return orders.groupBy(location).agg(
        F.sum("product_quantity").alias("product_quantity_count"),
        F.count(F.lit(1)).alias("number_of_sales"),
    )


def web_share_by_month(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Share of sales placed through the web store per calendar month."""
    sales = orders.select("date_uuid", "store_code").join(month_number(dates), "date_uuid")
    is_web = F.coalesce(F.col("store_code").startswith(rules.WEB_PREFIX), F.lit(False))
    out = sales.groupBy("year", "month").agg(
        F.sum(is_web.cast("bigint")).alias("web_orders"), F.count(F.lit(1)).alias("all_orders")
    )
    return out.withColumn("web_share", F.col("web_orders") / F.col("all_orders"))


# ---------------------------------------------------------------- store types and countries


def sales_share_by_store_type(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store type and its share of all revenue, largest first.

    The share uses unrounded totals. The grand total comes from a window over
    the per-type table, which holds one row per store type.
    """
    sales = join_stores(with_amount(orders, products), stores, ["store_type"])
    per_type = sales.groupBy("store_type").agg(F.sum(AMOUNT).cast("decimal(28,2)").alias("_sum"))
    shared = per_type.withColumn("_all", F.sum("_sum").over(Window.partitionBy()).cast("decimal(28,2)"))
    # Hundredths of a percent from whole cents, so that no earlier rounding can tip a half.
    part, whole = (F.abs(F.col(c) * 100).cast("decimal(30,0)") for c in ("_sum", "_all"))
    shared = shared.withColumns({"_part": part, "_whole": whole})
    hundredths = F.expr("CASE WHEN _whole != 0 THEN (_part * 20000 + _whole) div (_whole * 2) END")
    share = F.signum("_sum") * F.signum("_all") * hundredths / 100
    out = shared.select(
        "store_type", rounded_even(F.col("_sum")).alias("total_sales"), share.cast("decimal(10,2)").alias("percentage")
    )
    return out.orderBy(F.col("total_sales").desc_nulls_first())


def country_sales_by_store_type(
    orders: DataFrame, products: DataFrame, stores: DataFrame, country: str = "DE"
) -> DataFrame:
    """Revenue per store type within one country, rounded half away from zero; smallest first."""
    in_country = stores.filter(F.col("country_code") == country)
    sales = join_stores(with_amount(orders, products), in_country, ["store_type", "country_code"])
    out = sales.groupBy("store_type", "country_code").agg(rounded_up(F.sum(AMOUNT)).alias("total_sales"))
    return out.select("total_sales", "store_type", "country_code").orderBy(
        F.col("total_sales").asc_nulls_last()
    )


def country_orders_by_store_type(
    orders: DataFrame, products: DataFrame, stores: DataFrame, country: str = "DE"
) -> DataFrame:
    """Number of sales per store type within one country, fewest first.

    The product join stays, so orders of unknown products do not count.
    """
    in_country = stores.filter(F.col("country_code") == country)
    known = orders.select("product_code", "store_code").join(
        products.select("product_code"), "product_code"
    )
    sales = join_stores(known, in_country, ["store_type", "country_code"])
    out = sales.groupBy("store_type", "country_code").agg(F.count(F.lit(1)).alias("total_sales"))
    return out.select("total_sales", "store_type", "country_code").orderBy(F.col("total_sales").asc_nulls_last())


def country_sales_by_year(
    orders: DataFrame, products: DataFrame, stores: DataFrame, dates: DataFrame
) -> DataFrame:
    """Revenue and number of sales per store country and year text."""
    sales = join_stores(with_amount(orders, products), stores, ["country_code"])
    sales = join_dates(sales, dates, ["year"])
    return _sales_totals(sales, ["country_code", "year"])


def revenue_by_store(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, units and number of sales per store."""
    sales = join_stores(with_amount(orders, products), stores, ["store_type", "country_code"])
    return _sales_totals(sales, ["store_code", "store_type", "country_code"], units=True)


def store_revenue_per_staff(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per staff member of every store, to compare store productivity.

    One row per store row of the join (store code, type, country and staff);
    ``revenue_per_staff`` is null when the staff count is zero or unknown.
    """
    sales = join_stores(with_amount(orders, products), stores, ["store_type", "country_code", "staff_numbers"])
    per_store = sales.groupBy("store_code", "store_type", "country_code", "staff_numbers").agg(
        F.sum(AMOUNT).alias("total_sales")
    )
    per_head = F.try_divide(F.col("total_sales").cast("double"), F.col("staff_numbers").cast("double"))
    return per_store.withColumn(
        "revenue_per_staff", F.when(F.col("staff_numbers") != 0, per_head)
    )


def store_revenue_rank_in_country(store_revenue: DataFrame) -> DataFrame:
    """Ranks every store by revenue within its country; null revenue ranks last.

    Runs on the per-store table, one window partition per country.
    """
    w = Window.partitionBy("country_code").orderBy(F.col("total_sales").desc_nulls_last())
    return store_revenue.select(
        "country_code", "store_code", "store_type", "total_sales", F.rank().over(w).alias("revenue_rank")
    )


def cross_border_sales(orders: DataFrame, users: DataFrame, stores: DataFrame) -> DataFrame:
    """Number of sales by customer country and store country."""
    buyers = users.select("user_uuid", F.col("country_code").alias("user_country_code"))
    shops = stores.select("store_code", F.col("country_code").alias("store_country_code"))
    sales = orders.select("user_uuid", "store_code").join(buyers, "user_uuid").join(shops, "store_code")
    return sales.groupBy("user_country_code", "store_country_code").agg(
        F.count(F.lit(1)).alias("order_count")
    )


# ---------------------------------------------------------------- products, customers, cards


def _product_totals(orders: DataFrame, products: DataFrame, key: Column | str) -> DataFrame:
    return _sales_totals(with_amount(orders, products, ["category", "weight"]), [key], units=True)


def sales_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and number of sales per product category."""
    return _product_totals(orders, products, "category")


def sales_by_weight_class(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and number of sales per delivery weight class."""
    return _product_totals(orders, products, weight_class("weight").alias("weight_class"))


def revenue_by_user(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and number of sales per customer (null is a group)."""
    return _sales_totals(with_amount(orders, products), ["user_uuid"], units=True)


def top_products_by_revenue(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Products ranked by revenue, ranks up to ``k``, ties at the boundary kept.

    The k-th highest total is found with a distributed top-k (per-partition
    top rows, then a merge), so only candidates reach the ranking window.
    """
    totals = (
        with_amount(orders, products)
        .groupBy("product_code")
        .agg(F.sum(AMOUNT).alias("total_sales"))
        .filter(F.col("total_sales").isNotNull())
    )
    kth = totals.orderBy(F.col("total_sales").desc()).limit(k).agg(F.min("total_sales"))
    candidates = totals.filter(F.col("total_sales") >= kth.scalar())
    w = Window.orderBy(F.col("total_sales").desc())
    ranked = candidates.withColumn("sales_rank", F.rank().over(w))
    return ranked.filter(F.col("sales_rank") <= k)


def quantity_histogram(orders: DataFrame) -> DataFrame:
    """Number of sales per quantity bought (null is a group)."""
    return orders.groupBy("product_quantity").agg(F.count(F.lit(1)).alias("order_count"))


def card_provider_usage(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Number of sales and units per card provider."""
    sales = orders.select("card_number", "product_quantity").join(
        cards.select("card_number", "card_provider"), "card_number"
    )
    return sales.groupBy("card_provider").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("product_quantity").alias("units")
    )


def monthly_active_users(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct buying customers and number of sales per calendar month."""
    sales = orders.select("date_uuid", "user_uuid").join(month_number(dates), "date_uuid")
    return sales.groupBy("year", "month").agg(
        F.count_distinct("user_uuid").alias("active_users"), F.count(F.lit(1)).alias("order_count")
    )


def user_purchase_span(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """First and last purchase instant and number of purchases per customer."""
    sales = orders.select("date_uuid", "user_uuid").filter(F.col("user_uuid").isNotNull())
    sales = sales.join(with_instant(dates), "date_uuid")
    return sales.groupBy("user_uuid").agg(
        F.min("sale_time").alias("first_sale_time"),
        F.max("sale_time").alias("last_sale_time"),
        F.count(F.lit(1)).alias("sale_count"),
    )


def avg_purchase_gap_by_user(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean time between consecutive purchases of each repeat customer.

    Consecutive gaps telescope, so the mean is (last - first) / (n - 1) and
    needs no per-customer ordering.
    """
    span = user_purchase_span(orders, dates).filter(F.col("sale_count") >= 2)
    gap = seconds_between(F.col("first_sale_time"), F.col("last_sale_time")).cast("double") / (
        F.col("sale_count") - 1
    )
    return span.select("user_uuid", "sale_count", gap.alias("avg_gap_seconds"))


# ---------------------------------------------------------------- wide fact


def sales_fact_wide(
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    dates: DataFrame,
    cards: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """The sales fact with all five dimensions, every order kept (left joins).

    ``orders`` may repeat; each distinct order counts once. The rows move once
    per dimension. So uuids are packed on the way, dimensions that add little
    come first, and orders are told apart where they lie for the join to the
    dates, whose keys come packed (``cleaning.timed_dates_by_uuid``). Orders
    without a date have nothing to join there and are spread over all tasks.
    """
    prods = products.select(
        "product_code", "product_price", "category", weight_class("weight").alias("weight_class")
    )
    shops = stores.select("store_code", "store_type", F.col("country_code").alias("store_country_code"))
    times = dates.select("date_uuid", "time_period", "sale_time")
    payment = cards.select("card_number", "card_provider")
    buyers = users.select(packed_uuid("user_uuid").alias("user_uuid"), F.col("country_code").alias("user_country_code"))
    packed = orders.withColumns({c: packed_uuid(c) for c in ("date_uuid", "user_uuid")})
    dated = packed.filter(F.col("date_uuid").isNotNull()).repartition("date_uuid").dropDuplicates()
    undated = packed.filter(F.col("date_uuid").isNull()).dropDuplicates()
    wide = (
        dated.join(times, "date_uuid", "left")
        .unionByName(undated, allowMissingColumns=True)
        .join(buyers, "user_uuid", "left")
        .join(payment, "card_number", "left")
        .join(shops, "store_code", "left")
        .join(prods, "product_code", "left")
    )
    return wide.select(
        uuid_text("date_uuid").alias("date_uuid"), uuid_text("user_uuid").alias("user_uuid"),
        "card_number", "store_code", "product_code", "product_quantity",
        "product_price", line_amount("product_quantity", "product_price").alias(AMOUNT), "category",
        "weight_class", "store_type", "store_country_code", "card_provider", "user_country_code",
        "time_period", "sale_time",
    )


# ---------------------------------------------------------------- source profiles


def card_length_profile(raw_orders: DataFrame) -> DataFrame:
    """Card-number digit counts over every raw order row, to count too-short numbers."""
    digits = F.length(digits_only("card_number")).cast("int").alias("digit_count")
    out = raw_orders.groupBy(digits).agg(F.count(F.lit(1)).alias("order_count"))
    in_range = F.when(F.col("digit_count").isNotNull(), F.col("digit_count").between(12, 19))
    return out.withColumn("in_range", in_range)


# ---------------------------------------------------------------- cohorts, expiry and price bands


def customer_cohort_retention(users: DataFrame, orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Customers of each join month who buy in each later month, up to the last month with sales.

    Months in which nobody of a cohort buys are listed with 0 buyers. Sales in
    or before a customer's join month do not count, and repeated orders change
    nothing.
    """
    sold = (
        orders.select("user_uuid", "date_uuid")
        .join(with_sale_date(dates), "date_uuid")
        .select("user_uuid", F.trunc("sale_date", "month").alias("sale_month"))
        .distinct()
    )
    joined = (
        users.filter(F.col("user_uuid").isNotNull() & F.col("join_date").isNotNull())
        .groupBy("user_uuid")
        .agg(F.trunc(F.min("join_date"), "month").alias("cohort_month"))
    )
    buyers = (
        sold.join(joined, "user_uuid")
        .filter(F.col("sale_month") > F.col("cohort_month"))
        .groupBy("cohort_month", "sale_month")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    cohorts = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    cohorts = cohorts.withColumn("_last", sold.agg(F.max("sale_month")).scalar())
    later = F.sequence(F.add_months("cohort_month", 1), F.col("_last"), F.expr("INTERVAL 1 MONTH"))
    months = cohorts.filter(F.col("_last") > F.col("cohort_month")).select(
        "cohort_month", "cohort_size", F.explode(later).alias("sale_month")
    )
    bought = F.coalesce("buyers", F.lit(0).cast("bigint"))
    return months.join(buyers, ["cohort_month", "sale_month"], "left").select(
        "cohort_month",
        "sale_month",
        "cohort_size",
        bought.alias("buyers"),
        (bought / F.col("cohort_size")).alias("retention"),
    )


def card_expiry_exposure(orders: DataFrame, cards: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales per card provider, and those made after the card's expiry month had ended."""
    known = cards.filter(F.col("expiry_date").isNotNull()).select("card_number", "card_provider", "expiry_date")
    sales = orders.select("card_number", "date_uuid").join(known, "card_number").join(with_sale_date(dates), "date_uuid")
    expired = F.trunc("sale_date", "month") > F.trunc("expiry_date", "month")
    return sales.groupBy("card_provider").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(expired).alias("expired_order_count")
    )


def product_price_bands(orders: DataFrame, products: DataFrame, edges: tuple[int | str, ...] = (5, 10, 20, 50, 100)) -> DataFrame:
    """Revenue and units per product category and price band, products without sales included.

    A band runs from one of the ascending ``edges`` up to but not including the
    next; the first and last are open, with a null edge. Orders are summed per
    product code before they meet the catalogue, so a bestseller is one row.
    """
    units = orders.groupBy("product_code").agg(F.sum("product_quantity").alias("_units"))
    prices = [F.lit(str(e)).cast("decimal(12,2)") for e in edges]
    price = F.col("product_price")
    below, above = (F.array(*found).cast("array<decimal(12,2)>") for found in (
        [F.when(price >= e, e) for e in prices], [F.when(price < e, e) for e in prices]
    ))
    priced = products.filter(price.isNotNull()).select(
        "product_code",
        "category",
        price,
        F.array_max(below).alias("price_from"),
        F.array_min(above).alias("price_to"),
    )
    return priced.join(units, "product_code", "left").groupBy("category", "price_from", "price_to").agg(
        F.coalesce(F.sum(line_amount("_units", price)), F.lit(0)).cast("decimal(38,2)").alias("total_sales"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
    )


# The text columns that a report can have besides its numbers.
LABELS = ["year", "month", "country_code", "locality", "store_type", "location"]


def report_values(reports: dict[str, DataFrame]) -> DataFrame:
    """Several reports as one table: a row per report row and numeric column, with its labels and value."""
    parts = []
    for name, report in reports.items():
        measures = [c for c in report.columns if c not in LABELS]
        labels = [(F.col(c) if c in report.columns else F.lit(None)).cast("string").alias(c) for c in LABELS]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        rows = report.select(F.lit(name).alias("report"), *labels, F.explode(values).alias("_v"))
        parts.append(rows.select("report", "_v.measure", *LABELS, "_v.value"))
    return reduce(DataFrame.unionByName, parts)
