"""Session settings and shared locations.

On a cluster the session comes from the platform; these helpers only read
its settings. ``local_session`` builds a small single-machine session for
development and tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.tillstar.warehouse.dir"
# The cleaning rules compile to large generated methods; let the JVM compile
# them instead of interpreting methods over its default 8 KB limit.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"
# Streams keep their de-duplication state on local disk, checkpointed incrementally,
# instead of in executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHECKPOINT_CONF = "spark.checkpoint.dir"
# Spark leaves settings with "secret" in their name out of its logs.
PSEUDONYM_SECRET_CONF = "spark.tillstar.pseudonym.secret"


def local_session(
    app_name: str = "tillstar",
    cores: int = 8,
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", JIT_OPTIONS)
        .config("spark.executor.extraJavaOptions", JIT_OPTIONS)
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables this library writes.

    ``spark.tillstar.warehouse.dir`` when set, else a ``tillstar`` folder
    inside Spark's own warehouse directory.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillstar"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``,
    else a ``_checkpoints`` folder under the warehouse root, which is shared
    storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    folder = configured or warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def source_label(source_dir: str) -> str:
    """A short folder name for a source location, used to keep outputs apart."""
    return os.path.basename(source_dir.rstrip("/")) or "source"


def job_target(spark: SparkSession, source_dir: str, job: str) -> str:
    """Default output folder of a job run against ``source_dir``."""
    return f"{warehouse_root(spark)}/{source_label(source_dir)}/{job}"
