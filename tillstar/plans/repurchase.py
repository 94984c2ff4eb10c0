"""How likely each customer is to buy again, learned from who did before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.plans.reports import with_sale_date
from tillstar.session import ensure_checkpoint_dir

# Ages of sales, in horizons before the forecast, whose numbers a forecast rests on.
AGES = [(0, 1), (1, 2), (2, 4), (4, None)]


def _habits(until: Column, horizon: int, prefix: str) -> list[Column]:
    """What is known of a customer on a date: sales by age, and days since the first and last one."""
    age = F.datediff(until, "sale_date")
    age = F.when(age >= 0, age)
    found = {}
    for newest, oldest in AGES:
        inside = age >= newest * horizon
        inside = inside if oldest is None else inside & (age < oldest * horizon)
        found[f"sales_{newest}"] = F.count_if(inside)
    found |= {"sales": F.count(age), "since_last": F.min(age), "since_first": F.max(age)}
    return [F.log1p(value).alias(prefix + name) for name, value in found.items()]


def repurchase_forecast(orders: DataFrame, dates: DataFrame, horizon: int = 365) -> DataFrame:
    """Chance of at least one sale to each customer in the ``horizon`` days after the latest sale of all.

    A logistic regression learns from the last ``horizon`` days on record: what
    was known of each customer before them, and who bought in them. It then looks
    at what is known now. Sales are reduced to one row per customer before the
    model reads them. Where the record is no longer than the horizon, nothing
    can be learned and every chance is one half.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    ensure_checkpoint_dir(orders.sparkSession)
    sales = orders.select("date_uuid", "user_uuid").filter(F.col("user_uuid").isNotNull())
    sales = sales.join(with_sale_date(dates), "date_uuid").select("user_uuid", "sale_date").persist()
    try:
        latest = F.lit(sales.agg(F.max("sale_date")).first()[0]).cast("date")
        before = F.date_sub(latest, horizon)
        # The model reads this small table many times and the sales only once.
        customers = sales.groupBy("user_uuid").agg(
            *_habits(latest, horizon, "now_"),
            *_habits(before, horizon, "past_"),
            F.max((F.col("sale_date") > before).cast("double")).alias("label"),
        ).checkpoint()
    finally:
        sales.unpersist()
    names = [c.removeprefix("now_") for c in customers.columns if c.startswith("now_")]

    def known(prefix: str) -> DataFrame:
        return customers.select("user_uuid", "label", *[F.col(prefix + name).alias(name) for name in names])

    gather = VectorAssembler(inputCols=names, outputCol="features")
    examples = gather.transform(known("past_").filter("sales > 0")).select("features", "label")
    if not examples.take(1):
        return customers.select("user_uuid", F.lit(0.5).alias("repurchase_probability"))
    model = LogisticRegression(regParam=1e-4).fit(examples)
    # A fitted model holds its training session, which can't be sent to tasks once the session
    # has observed a query. Its weights can.
    margin = sum((F.col(n) * float(w) for n, w in zip(names, model.coefficients.toArray())), F.lit(model.intercept))
    return known("now_").select("user_uuid", (1 / (1 + F.exp(-margin))).alias("repurchase_probability"))
