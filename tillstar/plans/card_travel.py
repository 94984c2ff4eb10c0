"""Card payments in stores too far apart for one cardholder to have made both."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import seconds_between
from tillstar.plans.reports import with_instant

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two positions in degrees, by the haversine formula."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across + along, F.lit(1.0))))


def store_positions(stores: DataFrame) -> DataFrame:
    """Latitude and longitude of every store code whose rows agree on a position on Earth."""
    placed = stores.filter((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180) & F.col("store_code").isNotNull())
    position = F.struct("latitude", "longitude")
    found = placed.groupBy("store_code").agg(F.min(position).alias("at"), F.max(position).alias("other"))
    return found.filter(F.col("at") == F.col("other")).select("store_code", "at.latitude", "at.longitude")


def cards_used_far_apart(orders: DataFrame, dates: DataFrame, stores: DataFrame, max_speed: float = 900.0) -> DataFrame:
    """Pairs of payments with one card that would need a speed above ``max_speed`` km/h.

    No two places are further apart than half the Earth's circumference. So only
    payments within the time that this distance takes are compared: the history is
    cut into spans of that length, and a payment meets those of its own span and
    the next.
    """
    payments = (
        orders.select("card_number", "date_uuid", "store_code").dropna()
        .join(store_positions(stores), "store_code")
        .join(with_instant(dates), "date_uuid")
        .select("card_number", "sale_time", "store_code", "latitude", "longitude")
        .distinct()
    )
    longest = math.ceil(3600 * math.pi * EARTH_RADIUS_KM / max_speed)
    start = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    spans = payments.withColumn("_span", F.floor(seconds_between(start, F.col("sale_time")) / longest))

    def side(name: str, span: Column) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in ("sale_time", "store_code", "latitude", "longitude")]
        return spans.select("card_number", span.alias("_span"), *columns)

    first = side("first", F.col("_span"))
    second = side("second", F.explode(F.array(F.col("_span"), F.col("_span") - 1)))
    ordered = F.struct("first_sale_time", "first_store_code") < F.struct("second_sale_time", "second_store_code")
    pairs = first.join(second, ["card_number", "_span"]).filter(
        ordered & (F.col("first_store_code") != F.col("second_store_code"))
    )
    distance = distance_km(*[F.col(f"{s}_{c}") for s in ("first", "second") for c in ("latitude", "longitude")])
    hours = seconds_between(F.col("first_sale_time"), F.col("second_sale_time")) / 3600
    far = pairs.withColumn("distance_km", distance).filter(F.col("distance_km") > F.lit(float(max_speed)) * hours)
    return far.select(
        "card_number",
        F.col("first_sale_time").alias("first_time"),
        "first_store_code",
        F.col("second_sale_time").alias("second_time"),
        "second_store_code",
        "distance_km",
    )
