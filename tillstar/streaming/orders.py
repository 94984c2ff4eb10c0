"""Structured Streaming jobs over arriving orders.

Orders arrive as Parquet files with the source order schema (a folder that
files land in, or one file). Every job:

* cleans rows as the batch fact job does and drops rows equal to an earlier
  cleaned row with a stateful ``dropDuplicates`` (exact across batches);
* keeps its progress in a checkpoint folder, so a restarted stream neither
  loses nor double-counts rows;
* writes through an idempotent sink: the file sink's own commit log, or a
  ``foreachBatch`` that overwrites a folder named by the batch id.

New streams keep their state in RocksDB, whatever the session's state store is; a
restarted one keeps the store that it began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillstar.functions import rules
from tillstar.functions.text import label_by_prefix
from tillstar.plans.cleaning import ORDER_COLUMNS, clean_order_rows
from tillstar.plans.reports import AMOUNT, with_amount, with_instant, with_sale_date
from tillstar.session import ROCKSDB_STATE_STORE

RAW_ORDER_SCHEMA = StructType(
    [
        StructField("level_0", LongType()),
        StructField("index", LongType()),
        StructField("date_uuid", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("user_uuid", StringType()),
        StructField("card_number", StringType()),
        StructField("store_code", StringType()),
        StructField("product_code", StringType()),
        StructField("col_1", DoubleType()),
        StructField("product_quantity", StringType()),
    ]
)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: the folder itself, or a glob matching one file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_order_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """Arriving raw orders from a folder (or one file).

    A micro-batch takes ``files_per_batch`` files, or with ``bytes_per_batch`` as many as
    fit that size. Each batch opens and commits all state, so a long backlog of small
    files should be read by size.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(RAW_ORDER_SCHEMA).option(*limit).parquet(stream_path(spark, path))


def clean_order_stream(raw: DataFrame) -> DataFrame:
    """Cleaned orders, each distinct cleaned row once across all batches.

    Rows are told apart by their SHA-256, so that state grows by 32 bytes for an order, not by
    the whole row. JSON keeps nulls and the columns' borders apart.
    """
    rows = clean_order_rows(raw)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*ORDER_COLUMNS)), 256))
    return rows.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def add(a: str, b: str):
    """Sum of two nullable columns where a missing side counts as nothing."""
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.col(a) + F.col(b))


# State holds every distinct order, so it stays on disk, with one memory limit for each executor.
# Counting its rows would look up every key once more.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(spark: SparkSession, writer, checkpoint: str, once: bool = True):
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if once else query
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        # The stream copies the session's settings when it starts.
        started = query.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if once:
        started.awaitTermination()
    return started


def stream_clean_orders(raw: DataFrame, fact_path: str, checkpoint: str, once: bool = True) -> None:
    """Appends cleaned, de-duplicated orders to a Parquet fact folder."""
    writer = clean_order_stream(raw).writeStream.format("parquet").outputMode("append").option("path", fact_path)
    _run(raw.sparkSession, writer, checkpoint, once)


def _overwrite_snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot written by a snapshot sink."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        s.getPath().getName()
        for s in fs.listStatus(root)
        if s.getPath().getName().startswith("batch=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    return spark.read.parquet(f"{path}/{names[-1]}")


def stream_channel_volume(raw: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> None:
    """Units and number of sales per channel; each batch writes the full current table."""
    location = label_by_prefix("store_code", rules.WEB_PREFIX, "Web", "Offline").alias("location")
    totals = clean_order_stream(raw).groupBy(location).agg(
        F.sum("product_quantity").alias("product_quantity_count"), F.count(F.lit(1)).alias("number_of_sales")
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_overwrite_snapshot(out_path))
    _run(raw.sparkSession, writer, checkpoint, once)


def stream_revenue_by_hour(
    raw: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    out_path: str,
    checkpoint: str,
    once: bool = True,
) -> None:
    """Revenue per hour of sale time, updated as orders arrive, however late.

    The state is one row per hour with sales, which the years of business
    bound, so no hour is ever closed. Each batch writes the hours it changed;
    ``hourly_revenue`` reads the newest value of every hour.
    """
    sales = with_amount(clean_order_stream(raw), products).join(with_instant(dates), "date_uuid")
    hourly = sales.groupBy(F.date_trunc("hour", "sale_time").alias("hour_start")).agg(
        F.sum(AMOUNT).alias("total_sales"), F.count(F.lit(1)).alias("order_count")
    )
    writer = hourly.writeStream.outputMode("update").foreachBatch(_overwrite_snapshot(out_path))
    _run(raw.sparkSession, writer, checkpoint, once)


def hourly_revenue(spark: SparkSession, out_path: str) -> DataFrame:
    """Current revenue per hour: the newest update of each hour across batches."""
    updates = spark.read.parquet(out_path)
    latest = updates.groupBy("hour_start").agg(
        F.max_by(F.struct("total_sales", "order_count"), "batch").alias("_v")
    )
    return latest.select("hour_start", "_v.total_sales", "_v.order_count")


def stream_daily_sales_upsert(
    raw: DataFrame, products: DataFrame, dates: DataFrame, table_path: str, checkpoint: str, once: bool = True
) -> None:
    """Merges each batch's per-day revenue into a daily table keyed by ``sale_date``.

    Version ``n`` of the table is version ``n - 1`` merged with batch ``n``
    (new days inserted, existing days increased). A retried batch rebuilds
    its own version from the previous one, so the merge is idempotent.
    """
    spark = raw.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        sales = with_amount(batch, products).join(with_sale_date(dates), "date_uuid")
        day_totals = sales.groupBy("sale_date").agg(
            F.sum(AMOUNT).alias("_add_sales"), F.count(F.lit(1)).alias("_add_orders")
        )
        previous = _previous_version(spark, table_path, batch_id)
        if previous is None:
            merged = day_totals.select(
                "sale_date",
                F.col("_add_sales").cast("decimal(38,2)").alias("total_sales"),
                F.col("_add_orders").alias("order_count"),
            )
        else:
            joined = previous.join(day_totals, "sale_date", "full_outer")
            merged = joined.select(
                "sale_date",
                add("total_sales", "_add_sales").cast("decimal(38,2)").alias("total_sales"),
                add("order_count", "_add_orders").alias("order_count"),
            )
        merged.write.mode("overwrite").parquet(f"{table_path}/version={batch_id:012d}")

    # A batch is planned apart from its stream, which therefore can't tell which columns are read.
    sold = clean_order_stream(raw).select("date_uuid", "product_code", "product_quantity")
    writer = sold.writeStream.outputMode("append").foreachBatch(merge)
    _run(raw.sparkSession, writer, checkpoint, once)


def _previous_version(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    versions = sorted(
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(root)
        if s.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    older = [v for v in versions if v < batch_id]
    return spark.read.parquet(f"{table_path}/version={older[-1]:012d}") if older else None


def daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current daily revenue table: its newest committed version."""
    latest = _previous_version(spark, table_path, 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "sale_date date, total_sales decimal(38,2), order_count bigint")
    return latest
