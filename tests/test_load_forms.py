"""Loads from CSV and JSON files and from the store cache equal those from the source tables."""

from __future__ import annotations

import json
import os
import tempfile

from tests.compare import normalise
from tillstar.plans import jobs, warehouse
from tillstar.plans.cleaning import DATE_COLUMNS
from tillstar.sources import raw, store_api
from tillstar.sources.files import scan_csv, scan_json_records


def test_products_load_from_csv(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    catalogue = raw.read_raw(spark, small_dir, raw.PRODUCTS)
    catalogue.write.option("header", True).option("escape", '"').csv(f"{folder}/csv")
    records = scan_csv(spark, f"{folder}/csv", catalogue.columns)
    got = jobs.load_products(spark, small_dir, f"{folder}/a", records=records)
    assert normalise(got.collect()) == normalise(jobs.load_products(spark, small_dir, f"{folder}/b").collect())


def test_sale_instants_load_from_both_json_layouts(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    rows = [r.asDict() for r in raw.read_raw(spark, small_dir, raw.DATES).select(*DATE_COLUMNS).collect()]
    layouts = {"records": rows, "columns": {c: {str(i): r[c] for i, r in enumerate(rows)} for c in DATE_COLUMNS}}
    expected = normalise(jobs.load_date_times(spark, small_dir, f"{folder}/table").collect())
    for orient, content in layouts.items():
        path = os.path.join(folder, f"{orient}.json")
        with open(path, "w") as file:
            json.dump(content, file)
        records = scan_json_records(spark, path, DATE_COLUMNS, orient)
        assert normalise(jobs.load_date_times(spark, small_dir, f"{folder}/{orient}", records).collect()) == expected


def test_stores_pass_the_cache_unchanged(spark, small_dir, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    address = ' 1, "Long" Lane\r\nFlat 2\\,\n Köln '
    # A made-up store whose address holds everything that CSV has to quote.
    store = dict.fromkeys(store_api.STORE_FIELDS) | {
        "address": address, "store_code": "KO-12345678", "store_type": "Local", "staff_numbers": "7", "country_code": "DE"
    }
    answers = [
        (1, 200, json.dumps(store | {"staff_numbers": "3"}), "2024-01-01 00:00:00"),
        (1, 200, json.dumps(store), "2024-01-02 00:00:00"),
        (1, 500, "{}", "2024-01-03 00:00:00"),
    ]
    log = spark.createDataFrame(answers, "store_number bigint, status_code int, body string, fetched_at string")
    for responses, reuse in ((log, False), (log.limit(0), True)):
        loaded = warehouse.load_stores_from_api(spark, small_dir, responses, folder, reuse).collect()
        assert [(r.address, r.staff_numbers) for r in loaded] == [(address, 7)]
    assert warehouse.load_stores_from_api(spark, small_dir, log.limit(0), folder).collect() == []
