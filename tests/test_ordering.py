"""Global-order operators against plain Python on small inputs with ties and nulls."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tillstar.operators.ordering import (
    expand_counts,
    global_lead,
    global_row_number,
    hour_bucket,
    number_bucket,
    prefix_max_before,
)
from tillstar.plans.sequence import sale_gaps

keys = st.lists(st.tuples(st.integers(-30, 30), st.one_of(st.none(), st.integers(-5, 5))), min_size=0, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keys, width=st.sampled_from([1, 7, 1000]))
def test_global_lead_matches_sorted_list(spark, rows, width):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k long, v long")
    got = {r.id: r.next_v for r in global_lead(df, ["k", "id"], ["v"], number_bucket("k", width)).collect()}
    ordered = sorted(data, key=lambda r: (r[1], r[0]))
    expected = {r[0]: (ordered[i + 1][2] if i + 1 < len(ordered) else None) for i, r in enumerate(ordered)}
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keys, width=st.sampled_from([1, 7, 1000]))
def test_global_row_number_is_dense_in_order(spark, rows, width):
    data = [(i, k) for i, (k, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k long")
    got = {r.id: r.row_number for r in global_row_number(df, ["k", "id"], number_bucket("k", width)).collect()}
    ordered = sorted(data, key=lambda r: (r[1], r[0]))
    assert got == {r[0]: i for i, r in enumerate(ordered)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keys, width=st.sampled_from([1, 7, 1000]))
def test_prefix_max_of_strictly_earlier_rows(spark, rows, width):
    data = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, v long, id long")
    got = {r.id: r.hw for r in prefix_max_before(df, "k", "v", "hw", number_bucket("k", width)).collect()}
    expected = {}
    for k, _, i in data:
        earlier = [v for k2, v, _ in data if k2 < k and v is not None]
        expected[i] = max(earlier) if earlier else None
    assert got == expected


def test_expand_counts_spreads_a_hot_row(spark):
    df = spark.createDataFrame([("hot", 250), ("cold", 1), ("none", 0)], "k string, n long")
    out = expand_counts(df, "n", chunk=7, num_partitions=4)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"hot": 250, "cold": 1}
    assert out.rdd.getNumPartitions() == 4


def test_lead_with_a_hot_key_is_exact(spark):
    rng = random.Random(3)
    data = [(i, 0 if rng.random() < 0.4 else rng.randint(1, 50)) for i in range(400)]
    df = spark.createDataFrame(data, "id long, k long")
    got = {r.id: r.next_id for r in global_lead(df, ["k", "id"], ["id"], number_bucket("k", 5)).collect()}
    ordered = sorted(data, key=lambda r: (r[1], r[0]))
    assert got == {r[0]: (ordered[i + 1][0] if i + 1 < len(ordered) else None) for i, r in enumerate(ordered)}


def test_null_keys_come_first(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, -4), (4, 9)], "id long, k long")
    numbered = global_row_number(df, ["k", "id"], number_bucket("k", 3)).collect()
    assert {r.id: r.row_number for r in numbered} == {1: 0, 2: 1, 3: 2, 4: 3}


def test_hours_never_fall_with_the_instant(spark):
    start = dt.datetime(1969, 12, 31, 22, 30)
    times = [(start + dt.timedelta(minutes=20 * i),) for i in range(12)]
    hours = [r.h for r in spark.createDataFrame(times, "t timestamp_ntz").orderBy("t").select(hour_bucket("t").alias("h")).collect()]
    assert hours == sorted(hours) and len(set(hours)) == 5


def test_nothing_is_written_between_the_steps(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    for out in (global_lead(df, ["id"], ["k"], number_bucket("id", 10)), global_row_number(df, ["id"], number_bucket("id", 10))):
        assert "ExistingRDD" not in out._jdf.queryExecution().toString()


def test_expand_counts_leaves_small_groups_where_they_lie(spark):
    placed = spark.range(0, 40, 1, 4).select("id", F.spark_partition_id().alias("before"), F.lit(3).alias("n"))
    out = expand_counts(placed, "n").select("id", "before", F.spark_partition_id().alias("after")).collect()
    assert sorted(r["id"] for r in out) == sorted(list(range(40)) * 3)
    assert all(r["before"] == r["after"] for r in out)


def test_sale_gaps_when_one_date_key_ends_several_instants(spark):
    columns = "date_uuid string, year string, month string, day string, timestamp string"
    times = [("d1", "10:00:00"), ("d1", "10:00:05"), ("d0", "10:00:05"), ("d2", "12:00:00")]
    dates = spark.createDataFrame([(key, "2020", "1", "2", time) for key, time in times], columns)
    keys = "date_uuid string, user_uuid string, product_code string, store_code string"
    orders = spark.createDataFrame([("d1", None, "p", "s"), ("d1", None, "p", "s"), ("d0", "u", None, "s"), ("d2", "u", "p", "s")], keys)
    got = [(r["date_uuid"], r["sale_time"].second, r["gap_seconds"]) for r in sale_gaps(orders, dates).collect()]
    assert sorted(got, key=str) == sorted(
        [("d1", 0, 0), ("d1", 0, 5), ("d0", 5, 0), ("d1", 5, 0), ("d1", 5, 7195), ("d2", 0, None)], key=str
    )
