"""Extract-clean-load jobs, the warehouse refresh and its incremental form.

Each load job reads one raw source, cleans it and writes one warehouse table.
The refresh runs all six and reports rows handed to cleaning and rows written,
counted with ``DataFrame.observe`` during the write itself, so the data is read
once. Tables are published together (see ``tillstar.plans.versions``), so readers
have the old tables until all new ones are complete.

A refresh notes every table it has finished. Called with ``resume=True`` after a
stop, it goes on with the latest run if that is unfinished: it keeps the tables
noted there and builds the rest. Notes of earlier runs count for nothing.

``update_warehouse`` cleans only source files that were added since the last run
and merges their rows into the written tables:

* Tables without repeats gain the new rows that they do not hold yet. Of the written
  rows only short digests move; whole rows move only if they are new.
* For customers, the written files also hold each email's lowest source index and
  the rows that lost their place to a missing uuid. A new row with a lower index
  displaces the written one; only files that hold displaced rows are rewritten.

Nothing is published before all six tables are done, so a stopped update is simply
run again. Where source files vanished or changed, rows can no longer be told
apart by file, and that table is loaded anew.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillstar.functions.text import packed_uuid, uuid_text
from tillstar.plans import cleaning, versions
from tillstar.plans.versions import TableVersion
from tillstar.sources import card_files, raw, store_api
from tillstar.sources.sinks import REPLACE, sink_csv, sink_jdbc, sink_table


@dataclass(frozen=True)
class LoadJob:
    table: str
    source: str
    stage: Callable[[DataFrame], DataFrame]
    columns: list[str]
    dedup: bool
    # True for a staged record that counts as handed to cleaning.
    records_in: Callable[[], F.Column]


def _all_rows() -> F.Column:
    return F.lit(True)


def _card_records() -> F.Column:
    return F.col("line_kind") == card_files.RECORD


def _ok_responses() -> F.Column:
    return F.coalesce(F.col("status_code") == store_api.OK, F.lit(False))


LOAD_JOBS = {
    "load_users": LoadJob("dim_users", raw.USERS, cleaning.stage_users, cleaning.USER_COLUMNS, False, _all_rows),
    "load_card_details": LoadJob(
        "dim_card_details", raw.CARD_LINES, cleaning.stage_cards, cleaning.CARD_COLUMNS, True, _card_records
    ),
    "load_store_details": LoadJob(
        "dim_store_details", raw.STORE_RESPONSES, cleaning.stage_stores, cleaning.STORE_COLUMNS, True,
        _ok_responses,
    ),
    "load_products": LoadJob(
        "dim_products", raw.PRODUCTS, cleaning.stage_products, cleaning.PRODUCT_COLUMNS, True, _all_rows
    ),
    "load_orders": LoadJob("orders_table", raw.ORDERS, cleaning.stage_orders, cleaning.ORDER_COLUMNS, True, _all_rows),
    "load_date_times": LoadJob(
        "dim_date_times", raw.DATES, cleaning.stage_dates, cleaning.DATE_COLUMNS, True, _all_rows
    ),
}

# Columns that the customer files hold beside those of the table.
INDEX, KEPT = "index", "is_kept"

COUNTS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_in", LongType()),
        StructField("rows_out", LongType()),
        StructField("lost_percent", DoubleType()),
    ]
)


def cleaned_table(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """The cleaned table of one load job, as a lazy plan."""
    spec = LOAD_JOBS[job]
    staged = spec.stage(raw.read_raw(spark, source_dir, spec.source))
    return cleaning.finish(staged, spec.columns, spec.dedup)


def write_counted(records: DataFrame, job: str, path: str) -> tuple[int, int]:
    """Cleans source records and writes one load job's rows to ``path``; returns (rows in, rows out).

    Both counts are observed in the final stage, next to the write, where
    Spark applies each task's metrics exactly once even if earlier stages
    are recomputed after a lost executor. For de-duplicated tables, kept and
    removed records travel through the same aggregation: each group carries
    how many records it holds, so records in and rows out are both sums over
    the aggregated rows.

    The customer files also hold the first row of every email that has no uuid,
    marked as not kept, and the source index: later rows are compared with them.
    """
    spec = LOAD_JOBS[job]
    seen = Observation(f"{job}_counts")
    staged = spec.stage(records)
    kept = F.col(cleaning.REASON).isNull()
    rows_out = F.count(F.when(kept, F.lit(1))).alias("rows_out")
    if spec.dedup:
        # Rows are grouped with packed uuids, which are a large part of what is shuffled.
        uuids = [c for c in spec.columns if c in cleaning.UUID_COLUMNS]
        staged = staged.withColumns({c: packed_uuid(c) for c in uuids})
        groups = staged.groupBy(cleaning.REASON, *spec.columns).agg(
            F.count(F.when(spec.records_in(), F.lit(1))).alias("_in")
        )
        counted = groups.observe(seen, F.sum("_in").alias("rows_in"), rows_out)
        out = counted.filter(kept).select(*spec.columns).withColumns({c: uuid_text(c) for c in uuids})
    else:
        counted = staged.observe(seen, F.count(F.when(spec.records_in(), F.lit(1))).alias("rows_in"), rows_out)
        firsts = kept | (F.col(cleaning.REASON) != cleaning.EMAIL_REPEAT)
        out = counted.filter(firsts).select(INDEX, kept.alias(KEPT), *spec.columns)
    sink_table(out, path)
    return int(seen.get["rows_in"] or 0), int(seen.get["rows_out"] or 0)


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A published warehouse table."""
    version = versions.published(spark, target).tables.get(table)
    if version is None:
        raise ValueError(f"{target} has no table {table}")
    return _table_rows(spark, table, version)


def _table_rows(spark: SparkSession, table: str, version: TableVersion) -> DataFrame:
    spec = next(s for s in LOAD_JOBS.values() if s.table == table)
    rows = versions.read_version(spark, version)
    return (rows if spec.dedup else rows.filter(KEPT)).select(*spec.columns)


# ---------------------------------------------------------------- source files and what is new in them


def _source_files(spark: SparkSession, path: str) -> dict[str, tuple]:
    """Path of every data file of a source with its time and size, as Spark's own planner lists them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    rows = files.select("path", F.unix_micros("modificationTime").alias("changed"), "length").collect()
    return {r.path: (r.changed, r.length) for r in rows}


def _loaded_files(spark: SparkSession, version: TableVersion | None) -> dict[str, tuple]:
    if version is None or version.sources is None:
        return {}
    return {r.path: (r.changed, r.length) for r in spark.read.parquet(version.sources).collect()}


def load_version(
    spark: SparkSession,
    source_dir: str,
    job: str,
    target: str,
    records: DataFrame | None = None,
    previous: TableVersion | None = None,
) -> TableVersion:
    """Writes one load job's table as a new version, without publishing it.

    ``records`` is the source table where it does not come from ``source_dir``.
    With ``previous``, only source files that it does not cover are cleaned.
    """
    table = LOAD_JOBS[job].table
    if records is not None:
        path = versions.new_path(target, table)
        return TableVersion([path], *write_counted(records, job, path))
    files = _source_files(spark, raw.table_path(source_dir, LOAD_JOBS[job].source))
    loaded = _loaded_files(spark, previous)
    if not loaded or not loaded.items() <= files.items():
        previous, loaded = None, {}
    added = sorted(files.keys() - loaded.keys())
    if previous is not None and not added:
        return previous
    # The files are named, so that the note of what is loaded holds even while more arrive.
    path, sources = versions.new_path(target, table), versions.new_path(target, f"{table}_sources")
    rows_in, rows_out = write_counted(spark.read.parquet(*added), job, path)
    spark.createDataFrame(
        [(name, *state) for name, state in files.items()], "path string, changed bigint, length bigint"
    ).coalesce(1).write.parquet(sources)
    if previous is None:
        return TableVersion([path], rows_in, rows_out, sources)
    merge = _merge_distinct if LOAD_JOBS[job].dedup else _merge_users
    paths, rows_out = merge(spark, job, target, previous, spark.read.parquet(path))
    return TableVersion(paths, previous.rows_in + rows_in, rows_out, sources)


def _merge_distinct(
    spark: SparkSession, job: str, target: str, previous: TableVersion, new: DataFrame
) -> tuple[list[str], int]:
    """Adds the new rows that a table without repeats does not hold yet; returns its paths and number of rows."""
    digest = cleaning.row_digest(new.columns).alias("_digest")
    written = versions.read_version(spark, previous).select(digest)
    path = versions.new_path(target, LOAD_JOBS[job].table)
    sink_table(new.select("*", digest).join(written, "_digest", "left_anti").select(*new.columns), path)
    return [*previous.paths, path], previous.rows_out + spark.read.parquet(path).count()


def _merge_users(
    spark: SparkSession, job: str, target: str, previous: TableVersion, new: DataFrame
) -> tuple[list[str], int]:
    """Keeps the lowest source index of every email among written and new rows; returns paths and number of rows."""
    table = LOAD_JOBS[job].table
    written = versions.read_version(spark, previous).withColumn("_file", F.col("_metadata.file_path"))
    firsts = new.select(F.col(INDEX).alias("_new"), F.col("email_address").alias("_email"))
    rivals_path = versions.new_path(target, f"{table}_rivals")
    sink_table(
        written.join(firsts, F.col("email_address").eqNullSafe(F.col("_email"))).select(INDEX, "_new", "_file"), rivals_path
    )
    rivals = spark.read.parquet(rivals_path)
    too_late = rivals.filter(F.col("_new") > F.col(INDEX)).select(F.col("_new").alias(INDEX))
    displaced = rivals.filter(F.col("_new") < F.col(INDEX))
    added_path = versions.new_path(target, table)
    sink_table(new.join(too_late, INDEX, "left_anti"), added_path)

    paths = [*previous.paths, added_path]
    touched = {r[0] for r in displaced.select("_file").distinct().collect()}
    if touched:
        files = {r[0] for r in written.select("_file").distinct().collect()}
        left_path = versions.new_path(target, table)
        sink_table(spark.read.parquet(*sorted(touched)).join(displaced, INDEX, "left_anti"), left_path)
        paths = [*sorted(files - touched), left_path, added_path]
    return paths, spark.read.parquet(*paths).filter(KEPT).count()


def load_table(
    spark: SparkSession,
    source_dir: str,
    job: str,
    target: str,
    mode: str = REPLACE,
    records: DataFrame | None = None,
) -> DataFrame:
    """Runs one load job, publishes its table in ``target`` and returns it.

    ``records`` is the source table where it was read from another form, such
    as CSV or JSON files. A ``mode`` other than replacing fails if the table exists.
    """
    table = LOAD_JOBS[job].table
    if mode != REPLACE and table in versions.published(spark, target).tables:
        raise FileExistsError(f"{target} already has a table {table}")
    version = load_version(spark, source_dir, job, target, records)
    versions.publish(spark, target, {table: version})
    return _table_rows(spark, table, version)


def _counts(spark: SparkSession, tables: dict[str, TableVersion]) -> DataFrame:
    """Rows in and out per table, with the share lost."""
    rows = [
        (table, v.rows_in, v.rows_out, 100.0 * (v.rows_in - v.rows_out) / v.rows_in if v.rows_in else None)
        for table, v in tables.items()
    ]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def _unfinished_run(spark: SparkSession, target: str) -> tuple[str | None, dict[str, TableVersion]]:
    """The latest refresh of ``target`` if it is not published, with the tables it has finished."""
    runs = versions.file_names(spark, f"{target}/_runs")
    if not runs or runs[-1] == versions.published(spark, target).refresh:
        return None, {}
    folder = f"{target}/_runs/{runs[-1]}"
    notes = {name: versions.read_record(spark, f"{folder}/{name}") for name in versions.file_names(spark, folder)}
    return runs[-1], {name.removesuffix(".json"): TableVersion(**note) for name, note in notes.items()}


def _in_parallel(work: Callable[[str], TableVersion], jobs: list[str], parallel_jobs: int) -> dict[str, TableVersion]:
    """Runs load jobs together, so that the small tables load alongside the fact; returns the versions by table."""
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        return {LOAD_JOBS[job].table: version for job, version in zip(jobs, pool.map(work, jobs))}


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    target: str,
    resume: bool = False,
    jobs: list[str] | None = None,
    parallel_jobs: int = 6,
) -> DataFrame:
    """Runs the six load jobs into ``target`` and reports rows in and out per table.

    ``resume=True`` finishes a refresh that stopped and keeps the tables it
    had finished. ``jobs`` limits this call to some jobs; the tables are
    published once a resumed call has done the others. Up to
    ``parallel_jobs`` tables load at once.
    """
    run_id, done = _unfinished_run(spark, target) if resume else (None, {})
    run_id = run_id or f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def run(job: str) -> TableVersion:
        version = load_version(spark, source_dir, job, target)
        versions.write_record(spark, f"{target}/_runs/{run_id}/{LOAD_JOBS[job].table}.json", asdict(version))
        return version

    open_jobs = [job for job in jobs or LOAD_JOBS if LOAD_JOBS[job].table not in done]
    done = done | _in_parallel(run, open_jobs, parallel_jobs)
    if len(done) == len(LOAD_JOBS):
        versions.publish(spark, target, done, run_id)
    return _counts(spark, done)


def update_warehouse(spark: SparkSession, source_dir: str, target: str, parallel_jobs: int = 6) -> DataFrame:
    """Brings the warehouse in ``target`` up to date with source rows added since the last run.

    Afterwards the six tables equal those of a refresh from the whole sources.
    Reports rows in and out per table over all runs. The first run loads
    everything; a run without added rows changes nothing. Every run adds files to
    the tables; a refresh now and then writes them whole again.
    """
    before = versions.published(spark, target).tables

    def run(job: str) -> TableVersion:
        return load_version(spark, source_dir, job, target, previous=before.get(LOAD_JOBS[job].table))

    tables = _in_parallel(run, list(LOAD_JOBS), parallel_jobs)
    if tables != before:
        versions.publish(spark, target, tables)
    return _counts(spark, tables)


def capture_store_records(responses: DataFrame, path: str) -> DataFrame:
    """Saves one raw record per store (its latest status-200 body) as a CSV cache."""
    records = store_api.latest_store_records(responses)
    sink_csv(records, path)
    return records


def read_store_cache(spark: SparkSession, path: str) -> DataFrame:
    """Reads a store CSV cache written by ``capture_store_records``."""
    schema = StructType(
        [StructField("store_number", LongType())] + [StructField(f, StringType()) for f in store_api.STORE_FIELDS]
    )
    return (
        spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
        .csv(path)
    )


def load_stores_from_api(
    spark: SparkSession, source_dir: str, responses: DataFrame, target: str, reuse_cache: bool = False
) -> DataFrame:
    """Saves the API's store records as a CSV cache and loads the store dimension from that cache.

    ``responses`` come from ``store_api.fetch_store_responses`` or a log of
    them. With ``reuse_cache`` an existing complete cache is loaded and the
    responses are not read, so nothing is fetched.
    """
    cache = f"{target}/store_details_csv"
    fs, to_path = versions.file_system(spark, target)
    if not (reuse_cache and fs.exists(to_path(f"{cache}/_SUCCESS"))):
        capture_store_records(responses, cache)
    cached = read_store_cache(spark, cache).select(
        "store_number",
        F.lit(store_api.OK).alias("status_code"),
        F.to_json(F.struct(*store_api.STORE_FIELDS)).alias("body"),
    )
    return load_table(spark, source_dir, "load_store_details", target, records=cached)


def load_star_to_database(
    spark: SparkSession,
    source_dir: str,
    url: str,
    properties: dict[str, str] | None = None,
    mode: str = REPLACE,
) -> DataFrame:
    """Writes the six cleaned tables to a database over JDBC, replacing them or failing if they exist."""
    rows = []
    for job, spec in LOAD_JOBS.items():
        seen = Observation(f"{job}_db")
        out = cleaned_table(spark, source_dir, job).observe(seen, F.count(F.lit(1)).alias("n"))
        sink_jdbc(out, url, spec.table, mode, properties)
        rows.append((spec.table, int(seen.get["n"])))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


__all__ = [
    "LOAD_JOBS",
    "capture_store_records",
    "cleaned_table",
    "load_star_to_database",
    "load_stores_from_api",
    "load_table",
    "load_version",
    "read_store_cache",
    "read_table",
    "refresh_warehouse",
    "update_warehouse",
    "write_counted",
]
