"""Streams over a feed of order files built from the sample, against the batch jobs."""

from __future__ import annotations

import os
import tempfile

from tests.compare import normalise
from tillstar.plans import jobs, reports
from tillstar.plans.tables import RetailTables
from tillstar.sources.raw import DATES, ORDERS, PRODUCTS
from tillstar.streaming import orders as streams


def write_feed(spark, source_dir, folder, parts, only=None):
    """Splits the orders table into files by arrival number, oldest first."""
    raw = spark.read.parquet(f"{source_dir}/{ORDERS}.parquet")
    top = raw.agg({"level_0": "max"}).first()[0] + 1
    step = -(-top // parts)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        chunk = raw.filter((raw.level_0 >= i * step) & (raw.level_0 < (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_staging_{i}")
        part = [f for f in os.listdir(f"{folder}/_staging_{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{folder}/feed", exist_ok=True)
        os.replace(f"{folder}/_staging_{i}/{part}", f"{folder}/feed/orders_{i:03d}.parquet")
        os.utime(f"{folder}/feed/orders_{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return f"{folder}/feed"


def test_clean_stream_equals_batch_and_survives_restart(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    feed = write_feed(spark, small_dir, folder, 4, only={0, 1})
    fact, checkpoint = f"{folder}/fact", f"{folder}/checkpoint"
    streams.stream_clean_orders(streams.read_order_stream(spark, feed), fact, checkpoint)
    write_feed(spark, small_dir, folder, 4, only={2, 3})
    streams.stream_clean_orders(streams.read_order_stream(spark, feed), fact, checkpoint)
    streams.stream_clean_orders(streams.read_order_stream(spark, feed), fact, checkpoint)
    expected = RetailTables(spark, small_dir).orders.collect()
    assert normalise(spark.read.parquet(fact).collect()) == normalise(expected)


def test_aggregating_streams_equal_batch_reports(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    feed = write_feed(spark, small_dir, folder, 3)
    t = RetailTables(spark, small_dir)

    streams.stream_channel_volume(streams.read_order_stream(spark, feed), f"{folder}/volume", f"{folder}/ck1")
    assert normalise(streams.latest_snapshot(spark, f"{folder}/volume").collect()) == normalise(
        reports.volume_by_channel(t.orders).collect()
    )

    streams.stream_daily_sales_upsert(
        streams.read_order_stream(spark, feed), t.products, t.dates, f"{folder}/daily", f"{folder}/ck2"
    )
    assert normalise(streams.daily_table(spark, f"{folder}/daily").collect()) == normalise(
        reports.daily_sales(t.orders, t.dates, t.products).collect()
    )

    streams.stream_revenue_by_hour(
        streams.read_order_stream(spark, feed), t.products, t.dates, f"{folder}/hourly", f"{folder}/ck3"
    )
    sales = reports.with_amount(t.orders, t.products).join(reports.with_instant(t.dates), "date_uuid")
    from pyspark.sql import functions as F

    expected = sales.groupBy(F.date_trunc("hour", "sale_time").alias("hour_start")).agg(
        F.sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("order_count")
    )
    assert normalise(streams.hourly_revenue(spark, f"{folder}/hourly").collect()) == normalise(expected.collect())


def test_a_backlog_of_many_small_files_is_one_batch(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    feed = write_feed(spark, small_dir, folder, 6)
    os.makedirs(f"{folder}/source")
    os.rename(feed, f"{folder}/source/{ORDERS}.parquet")
    for name in (DATES, PRODUCTS):
        os.symlink(f"{small_dir}/{name}.parquet", f"{folder}/source/{name}.parquet")
    t = RetailTables(spark, small_dir)
    for job, output, batch_report in (
        (jobs.stream_channel_volume, "channel_volume", lambda: reports.volume_by_channel(t.orders)),
        (jobs.stream_daily_sales_upsert, "daily_sales", lambda: reports.daily_sales(t.orders, t.dates, t.products)),
        (jobs.stream_revenue_by_hour, "hourly_updates", None),
    ):
        got = job(spark, f"{folder}/source", f"{folder}/{output}").collect()
        assert len([f for f in os.listdir(f"{folder}/{output}/{output}") if "=" in f]) == 1
        assert batch_report is None or normalise(got) == normalise(batch_report().collect())


def test_state_is_kept_on_disk_and_session_settings_stay(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        jobs.stream_clean_orders(spark, small_dir, folder)
        assert "HDFSBacked" in spark.conf.get(provider)
    finally:
        spark.conf.set(provider, before)
    with open(f"{folder}/_checkpoint/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


def test_orders_are_told_apart_by_digest_across_batches(spark, scratch, capsys):
    # Order rows and codes are made up for the test.
    one, two = "d9050e01-d3cd-49d2-8a5f-12c4db727be3", "f53f0f83-0f23-4d1a-9dc9-8214d813d3f3"
    folder = tempfile.mkdtemp(dir=scratch)
    for number, keys in enumerate([[(one, None), (None, one), (one, two)], [(one, None), (None, None), (one, two)]]):
        rows = [(number, number, day, "", "", user, None, None, None, None, "1") for day, user in keys]
        spark.createDataFrame(rows, streams.RAW_ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
    feed = streams.read_order_stream(spark, f"{folder}/feed")
    streams.clean_order_stream(feed).explain()
    assert "StreamingDeduplicate [_digest" in capsys.readouterr().out
    streams.stream_clean_orders(feed, f"{folder}/fact", f"{folder}/checkpoint")
    got = spark.read.parquet(f"{folder}/fact").select("date_uuid", "user_uuid").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(one, None), (None, one), (one, two), (None, None)], key=str)


def test_state_rows_are_not_looked_up_to_be_counted(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    feed = streams.read_order_stream(spark, write_feed(spark, small_dir, folder, 1))
    writer = streams.clean_order_stream(feed).writeStream.format("noop")
    progress = streams._run(spark, writer, f"{folder}/checkpoint").recentProgress
    state = [p["stateOperators"][0] for p in progress if p["numInputRows"]]
    assert state and all(s["numRowsUpdated"] > 0 and s["numRowsTotal"] <= 0 for s in state)


def test_daily_batches_hold_only_the_columns_they_need(spark, small_dir, scratch, monkeypatch):
    folder, seen = tempfile.mkdtemp(dir=scratch), []
    with_amount = streams.with_amount
    monkeypatch.setattr(streams, "with_amount", lambda batch, products: seen.append(batch.columns) or with_amount(batch, products))
    jobs.stream_daily_sales_upsert(spark, small_dir, folder)
    assert seen == [["date_uuid", "product_code", "product_quantity"]]
