"""Reports over the order of sales in time.

Sales are cleaned orders joined to the date dimension; a sale's instant is its
year-month-day plus time of day. Ordering the whole history is done with the
bucketed operators of ``tillstar.operators.ordering`` and with aggregates that
make hot instants collapse to one row before any ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import seconds_between
from tillstar.operators.ordering import (
    expand_counts,
    global_lead,
    global_row_number,
    hour_bucket,
    number_bucket,
    prefix_max_before,
)
from tillstar.plans.cleaning import order_columns
from tillstar.plans.reports import with_instant

SALE_KEYS = ["date_uuid", "user_uuid", "product_code", "store_code"]


def sales_with_instant(orders: DataFrame, dates: DataFrame, date_columns: list[str] = ()) -> DataFrame:
    """Sales with a valid instant: orders joined to dates on ``date_uuid``."""
    return orders.select(*SALE_KEYS).join(with_instant(dates, list(date_columns)), "date_uuid")


def sale_gaps(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """For every sale, the next sale's instant and the gap in whole seconds.

    Sales are ordered by instant, then by the sale keys (nulls first). So every
    sale but the last of its instant is followed by one at the same instant, and
    only the instants themselves have to be ordered. Rows equal in all sale keys
    are interchangeable: they are counted once and expanded again.
    """
    sales = sales_with_instant(orders, dates)
    order = ["sale_time", *SALE_KEYS]
    grouped = sales.groupBy(*order).agg(F.count(F.lit(1)).alias("_n"))
    last_sales = grouped.groupBy("sale_time").agg(F.max(F.struct(*SALE_KEYS)).alias("_last"))
    # Only the instants are put in order; their last sales wait where they lie.
    instants = sales.select("sale_time").distinct()
    following = global_lead(instants, ["sale_time"], ["sale_time"], hour_bucket("sale_time"), prefix="_following_")
    led = last_sales.join(following, "sale_time")
    # Sales lie together by date_uuid since their join to the dates, so only the instants move.
    lasts = led.groupBy(F.col("_last.date_uuid").alias("date_uuid")).agg(
        F.map_from_entries(
            F.collect_list(F.struct("sale_time", F.struct("_last", F.col("_following_sale_time").alias("_time"))))
        ).alias("_lasts")
    )
    marked = grouped.join(lasts, "date_uuid", "left").withColumn("_found", F.col("_lasts")[F.col("sale_time")])
    same = F.struct(*SALE_KEYS).eqNullSafe(F.col("_found._last"))
    marked = marked.select(*order, "_n", same.cast("bigint").alias("_is_last"), F.col("_found._time").alias("_following"))
    is_last = F.col("_is_last")
    parts = F.explode(
        F.array(
            F.struct((F.col("_n") - is_last).alias("_n"), F.col("sale_time").alias("next_sale_time")),
            F.struct(is_last.alias("_n"), F.col("_following").alias("next_sale_time")),
        )
    )
    split = marked.select(*order, parts.alias("_part")).select(*order, "_part._n", "_part.next_sale_time")
    rows = expand_counts(split, "_n")
    gap = seconds_between(F.col("sale_time"), F.col("next_sale_time")).cast("bigint")
    return rows.select(*SALE_KEYS, "sale_time", "next_sale_time", gap.alias("gap_seconds"))


def avg_sale_gap_by_year(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean gap from each sale to the next, chronologically over all sales, per year text.

    Sales sharing an instant are ordered by year text. All but the last have
    gaps of 0; the last one's gap runs to the next distinct instant. So sales
    are first collapsed to one row per (instant, year) with its count, and no
    sale keys have to be moved; ordering those rows by instant and year, each
    row's gap to the following row is 0 within an instant and the real gap for
    the instant's last row. A gap across New Year counts in the earlier year.
    The joined sales are read once.
    """
    sales = sales_with_instant(orders, dates, ["year"])
    groups = sales.groupBy("sale_time", "year").agg(F.count(F.lit(1)).alias("_n"))
    led = global_lead(groups, ["sale_time", "year"], ["sale_time"], hour_bucket("sale_time"), prefix="_following_")
    gap = seconds_between(F.col("sale_time"), F.col("_following_sale_time")).cast("double")
    per_year = led.groupBy("year").agg(
        F.sum("_n").alias("_n"),
        F.sum(gap).alias("_gap_sum"),
        F.max(F.col("_following_sale_time").isNull().cast("int")).alias("_holds_last"),
    )
    with_gap = F.col("_n") - F.col("_holds_last")
    avg = F.coalesce(F.col("_gap_sum"), F.lit(0.0)) / with_gap
    out = per_year.filter(with_gap > 0).select("year", avg.alias("avg_gap_seconds"))
    return out.orderBy(F.col("avg_gap_seconds").desc_nulls_first())


def avg_sale_gap_by_year_text_order(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean gap to the next sale per year text, sales ordered by year, month and day as text.

    Within that order (ties broken by instant) each year text is one
    contiguous run, so its gaps telescope: they sum to the next run's first
    instant minus its own first instant (for the final run, its last minus
    its first). Only one row per year text is ever ordered.
    """
    sales = sales_with_instant(orders, dates, ["year", "month", "day"])
    key = F.struct("month", "day", "sale_time")
    runs = sales.groupBy("year").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(key).getField("sale_time").alias("_first"),
        F.max(key).getField("sale_time").alias("_last"),
    )
    w = Window.orderBy("year")
    runs = runs.withColumn("_next_first", F.lead("_first").over(w))
    final = F.col("_next_first").isNull()
    gap_sum = F.when(final, seconds_between(F.col("_first"), F.col("_last"))).otherwise(
        seconds_between(F.col("_first"), F.col("_next_first"))
    )
    n_gaps = F.when(final, F.col("_n") - 1).otherwise(F.col("_n"))
    avg = F.when(n_gaps > 0, gap_sum.cast("double") / n_gaps)
    out = runs.select("year", avg.alias("avg_gap_seconds"))
    return out.orderBy(F.col("avg_gap_seconds").desc_nulls_first())


def users_with_row_index(users_with_index: DataFrame) -> DataFrame:
    """Cleaned customers numbered 0 to n-1 by ascending source ``index``."""
    numbered = global_row_number(users_with_index, ["index"], number_bucket("index"), name="row_index")
    cols = [c for c in users_with_index.columns if c != "index"]
    return numbered.select("row_index", *cols)


def late_sales(raw_orders: DataFrame, dates: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Orders that arrive more than ``threshold_seconds`` after a later sale already arrived.

    Orders are taken in ``level_0`` arrival order, cleaned row by row (repeats
    kept). The high-water time of a row is the greatest instant among rows
    that arrived before it, a prefix maximum over the arrival numbers.
    """
    rows = raw_orders.select("level_0", *[c.alias(n) for n, c in order_columns(raw_orders).items() if n == "date_uuid"])
    timed = rows.join(with_instant(dates), "date_uuid")
    marked = prefix_max_before(timed, "level_0", "sale_time", "high_water_time", number_bucket("level_0"))
    lateness = seconds_between(F.col("sale_time"), F.col("high_water_time")).cast("bigint")
    late = marked.withColumn("lateness_seconds", lateness).filter(F.col("lateness_seconds") > threshold_seconds)
    return late.select("level_0", "date_uuid", "sale_time", "high_water_time", "lateness_seconds")
