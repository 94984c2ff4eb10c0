"""Incremental updates against full refreshes, and readers while a writer stops at any step."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tillstar.functions.text import packed_uuid, uuid_text
from tillstar.plans import versions, warehouse
from tillstar.sources import raw

TABLES = [job.table for job in warehouse.LOAD_JOBS.values()]


def all_rows(spark, target):
    return {table: normalise(warehouse.read_table(spark, target, table).collect()) for table in TABLES}


def add_part(spark, source_dir, arriving, part, parts, seed=0):
    """Adds one of several parts of every source table, rows dealt at random but repeatably."""
    for name in raw.RAW_TABLES:
        rows = raw.read_raw(spark, source_dir, name)
        pick = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(parts)) == part
        rows.filter(pick).write.mode("append").parquet(raw.table_path(arriving, name))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_updates_equal_one_refresh(spark, request, scratch, folder):
    source = request.getfixturevalue(folder)
    arriving, target, whole = (tempfile.mkdtemp(dir=scratch) for _ in range(3))
    for part in random.Random(1).sample(range(3), 3):
        add_part(spark, source, arriving, part, 3)
        counts = normalise(warehouse.update_warehouse(spark, arriving, target).collect())
    assert counts == normalise(warehouse.refresh_warehouse(spark, source, whole).collect())
    assert all_rows(spark, target) == all_rows(spark, whole)


def test_only_added_files_are_cleaned_and_nothing_changes_without_them(spark, small_dir, scratch, monkeypatch):
    arriving, target = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    add_part(spark, small_dir, arriving, 0, 2)
    counts = normalise(warehouse.update_warehouse(spark, arriving, target).collect())
    before = versions.published(spark, target)
    write, cleaned = warehouse.write_counted, {}

    def watched(records, job, path):
        cleaned[job] = records.count()
        return write(records, job, path)

    monkeypatch.setattr(warehouse, "write_counted", watched)
    assert normalise(warehouse.update_warehouse(spark, arriving, target).collect()) == counts
    assert cleaned == {} and versions.published(spark, target) == before
    add_part(spark, small_dir, arriving, 1, 2)
    warehouse.update_warehouse(spark, arriving, target)
    for job, spec in warehouse.LOAD_JOBS.items():
        rows = raw.read_raw(spark, small_dir, spec.source)
        assert cleaned[job] == rows.filter(F.pmod(F.xxhash64(F.lit(0), *rows.columns), F.lit(2)) == 1).count()


def test_written_rows_are_compared_by_digest(spark, small_dir, scratch, monkeypatch):
    arriving, target = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    add_part(spark, small_dir, arriving, 0, 2)
    warehouse.update_warehouse(spark, arriving, target)
    add_part(spark, small_dir, arriving, 1, 2)
    plans, write = [], warehouse.sink_table

    def watched(rows, path):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(rows, path)

    monkeypatch.setattr(warehouse, "sink_table", watched)
    warehouse.update_warehouse(spark, arriving, target)
    merges = [plan for plan in plans if "Join LeftAnti" in plan and "email_address" not in plan]
    assert len(merges) == 5 and all("Join LeftAnti, (_digest" in plan for plan in merges)


def test_packed_uuids_come_back_as_they_were(spark):
    # Made-up uuids.
    values = ["01234567-89ab-cdef-0123-456789abcdef", "0" * 8 + "-0000-0000-0000-" + "0" * 12, None]
    rows = spark.createDataFrame([(v,) for v in values], "u string").select("u", uuid_text(packed_uuid("u")).alias("back"))
    assert all(r.u == r.back for r in rows.collect())


def test_lower_index_displaces_a_written_customer(spark, small_dir, scratch):
    arriving, target = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    add_part(spark, small_dir, arriving, 0, 1)
    users = raw.read_raw(spark, small_dir, raw.USERS).filter("length(user_uuid) = 36 AND email_address LIKE '%@%'")
    kept = users.orderBy("index").first().asDict()
    # Made-up customers: the same emails with other indexes, with and without a valid uuid.
    uuid = "0" * 8 + "-0000-0000-0000-" + "0" * 12

    def add(rows):
        spark.createDataFrame([kept | row for row in rows], users.schema).write.mode("append").parquet(
            raw.table_path(arriving, raw.USERS)
        )
        warehouse.update_warehouse(spark, arriving, target)
        written = warehouse.read_table(spark, target, "dim_users").filter(F.col("email_address").isin("a@new", kept["email_address"]))
        return sorted((r.email_address, r.company) for r in written.collect())

    warehouse.update_warehouse(spark, arriving, target)
    email = kept["email_address"]
    first = sorted([(email, "lower"), ("a@new", "new")])
    assert add([{"index": -1, "company": "lower"}, {"index": 10**9, "email_address": "a@new", "company": "new"}]) == first
    assert add([{"index": 10**9 + 1, "company": "higher"}]) == first
    # The first row of an email counts even if it has no uuid, and then nothing is kept.
    assert add([{"index": 5 - 10**6, "email_address": "a@new", "user_uuid": "NULL"}]) == [(email, "lower")]
    assert add([{"index": 6 - 10**6, "email_address": "a@new", "user_uuid": uuid, "company": "late"}]) == [(email, "lower")]
    assert add([{"index": 4 - 10**6, "email_address": "a@new", "user_uuid": uuid, "company": "last"}]) == sorted([(email, "lower"), ("a@new", "last")])


def test_rewritten_source_is_loaded_anew(spark, small_dir, scratch):
    target = tempfile.mkdtemp(dir=scratch)
    folders = [tempfile.mkdtemp(dir=scratch) for _ in range(2)]
    add_part(spark, small_dir, folders[0], 0, 2)
    for part in (0, 1):
        add_part(spark, small_dir, folders[1], part, 2)
    warehouse.update_warehouse(spark, folders[0], target)
    counts = normalise(warehouse.update_warehouse(spark, folders[1], target).collect())
    whole = tempfile.mkdtemp(dir=scratch)
    assert counts == normalise(warehouse.refresh_warehouse(spark, small_dir, whole).collect())
    assert all_rows(spark, target) == all_rows(spark, whole)


def test_readers_have_whole_tables_wherever_an_update_stops(spark, small_dir, scratch, monkeypatch):
    arriving, target = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    add_part(spark, small_dir, arriving, 0, 2)
    warehouse.update_warehouse(spark, arriving, target)
    before = all_rows(spark, target)
    add_part(spark, small_dir, arriving, 1, 2)
    for module, name, does_its_work in [(warehouse, "_merge_users", True), (versions, "write_record", False)]:
        step = getattr(module, name)

        def stopped(*args, step=step, works=does_its_work):
            if works:
                step(*args)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(module, name, stopped)
            with pytest.raises(RuntimeError, match="stopped"):
                warehouse.update_warehouse(spark, arriving, target)
        assert all_rows(spark, target) == before
    warehouse.update_warehouse(spark, arriving, target)
    whole = tempfile.mkdtemp(dir=scratch)
    warehouse.refresh_warehouse(spark, small_dir, whole)
    assert all_rows(spark, target) == all_rows(spark, whole)


def test_unused_versions_are_named_and_used_ones_are_not(spark, small_dir, scratch):
    target = tempfile.mkdtemp(dir=scratch)
    for _ in range(3):
        warehouse.load_table(spark, small_dir, "load_products", target)
    unused = versions.unused_paths(spark, target, keep=2)
    assert len([p for p in unused if "/dim_products/" in p]) == 1
    now = versions.published(spark, target).tables["dim_products"]
    assert not set(now.paths) & set(unused)
