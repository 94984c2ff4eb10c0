"""Sales against what was true of their store at the time, and days on which a store sold out of pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.plans.reports import with_instant, with_sale_date

# Weeks before and after a day whose same weekday it is compared with.
WEEKS = 8
# Makes the median distance of normally spread counts equal their standard deviation.
MEDIAN_TO_DEVIATION = 1.4826


def store_states(history: DataFrame) -> DataFrame:
    """One row per store code with its dated records in time order: ``store_code, states``.

    Of records for the same instant the one made last counts. Records without
    code or instant are ignored.
    """
    dated = history.filter(F.col("store_code").isNotNull() & F.col("valid_from").isNotNull())
    last_made = dated.groupBy("store_code", "valid_from").agg(
        F.max(F.struct("change_id", "store_type", "staff_numbers")).alias("_record")
    )
    state = F.struct("valid_from", "_record.change_id", "_record.store_type", "_record.staff_numbers")
    return last_made.groupBy("store_code").agg(F.sort_array(F.collect_list(state)).alias("states"))


def sales_with_store_history(orders: DataFrame, dates: DataFrame, history: DataFrame) -> DataFrame:
    """Every sale with the store record that held at its instant; nulls where none did.

    A record holds from its instant until the store's next one. Each store
    meets its sales once, as one row with all its records, so sales are never
    multiplied by the number of records. The history has a few records per store.
    """
    keys = ["date_uuid", "user_uuid", "product_code", "store_code"]
    sales = orders.select(*keys).join(with_instant(dates), "date_uuid")
    begun = F.filter("states", lambda s: s["valid_from"] <= F.col("sale_time"))
    held = sales.join(store_states(history), "store_code", "left").withColumn("_held", F.try_element_at(begun, F.lit(-1)))
    return held.select(*keys, "sale_time", "_held.change_id", "_held.store_type", "_held.staff_numbers")


def _median(values: Column) -> Column:
    """Median of an array, the mean of the middle two if even; null for an empty one."""
    ordered, size = F.sort_array(values), F.size(values)
    low, high = (F.get(ordered, F.floor(i / 2).cast("int")) for i in (size - 1, size))
    return F.when(size > 0, (low + high) / F.lit(2.0))


def unusual_sales_days(orders: DataFrame, dates: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days of each store with their sales, the usual number for that weekday and season, and whether they differ much.

    A day is unusual if it lies more than ``threshold`` spreads from the median
    of the same weekday in the weeks around it. Days without sales count as 0
    within a store's first and last sale date, and are returned only if that is
    unusual. Sales are counted per store and day first; all later steps have at
    most one row per store and calendar day, however many sales there are.
    """
    sales = orders.select("date_uuid", "store_code").filter(F.col("store_code").isNotNull())
    daily = sales.join(with_sale_date(dates), "date_uuid").groupBy("store_code", "sale_date").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    # Each day with sales also stands for the days without any up to the next one.
    next_day = F.lead("sale_date").over(Window.partitionBy("store_code").orderBy("sale_date"))
    days = F.sequence("sale_date", F.coalesce(F.date_sub(next_day, 1), F.col("sale_date")))
    series = daily.withColumn("_days", days).select("store_code", "order_count", "sale_date", F.explode("_days").alias("_day"))
    series = series.select(
        "store_code",
        F.col("_day").alias("sale_date"),
        F.when(F.col("_day") == F.col("sale_date"), F.col("order_count")).otherwise(0).alias("order_count"),
    )
    weekday = Window.partitionBy("store_code", F.dayofweek("sale_date")).orderBy("sale_date")
    around = F.concat(
        F.collect_list("order_count").over(weekday.rowsBetween(-WEEKS, -1)),
        F.collect_list("order_count").over(weekday.rowsBetween(1, WEEKS)),
    )
    compared = series.withColumn("_around", around).withColumn("expected_count", _median(F.col("_around")))
    # A day without sales can only stand out where sales are usual.
    compared = compared.filter((F.col("order_count") > 0) | (F.col("expected_count") > 0))
    spread = _median(F.transform("_around", lambda n: F.abs(n - F.col("expected_count"))))
    limit = F.lit(float(threshold)) * F.greatest(F.lit(1.0), F.lit(MEDIAN_TO_DEVIATION) * spread)
    unusual = F.coalesce(F.abs(F.col("order_count") - F.col("expected_count")) > limit, F.lit(False))
    judged = compared.withColumn("is_unusual", unusual).filter((F.col("order_count") > 0) | F.col("is_unusual"))
    return judged.select("store_code", "sale_date", "order_count", "expected_count", "is_unusual")
