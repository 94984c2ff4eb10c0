"""Source readers and sinks: card CSV lines, store API bodies, CSV, JSON and the fetcher."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillstar.plans.warehouse import capture_store_records, read_store_cache
from tillstar.sources import card_files, store_api
from tillstar.sources.files import scan_csv, scan_json_records
from tillstar.sources.sinks import sink_csv

HEADER = ",card_number,expiry_date,card_provider,date_payment_confirmed"


def lines_df(spark, lines, name="cards_a.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_card_lines_skip_title_header_empty_and_long_pad_short(spark):
    lines = [
        "Card Register Export",
        HEADER,
        '0,4000000000000001,09/26,"VISA 16 digit",2020-01-05',
        "1,4000000000000002,09/26,VISA 16 digit,2020-01-05,extra",
        "2,4000000000000003,09/26",
        "",
        '3,"40,01",NULL,"Say ""hi""",N/A',
    ]
    got = card_files.card_records(lines_df(spark, lines)).collect()
    assert [tuple(r) for r in got] == [
        ("4000000000000001", "09/26", "VISA 16 digit", "2020-01-05"),
        ("4000000000000003", "09/26", None, None),
        ("40,01", None, 'Say "hi"', None),
    ]


def test_card_line_kinds(spark):
    lines = ["title", HEADER, "0,1,2,3,4", "0,1,2,3,4,5", "", "0,1", '0,"1,2,3,4,5",x']
    kinds = [r.line_kind for r in card_files.classify_lines(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert kinds == ["header", "header", "record", "bad_line", "bad_line", "record", "record"]


def test_store_bodies_keep_numbers_as_text_and_drop_errors(spark):
    rows = [
        (1, 200, json.dumps({"index": 7, "address": "N/A", "lat": None, "store_code": "WEB-0000000A", "staff_numbers": "3"}), "2023-03-01 00:00:00"),
        (2, 404, json.dumps({"message": "not found"}), "2023-03-01 00:00:01"),
        (3, 200, "not json at all", "2023-03-01 00:00:02"),
    ]
    df = spark.createDataFrame(rows, "store_number long, status_code int, body string, fetched_at string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
    )
    got = store_api.store_records(df).orderBy("index").collect()
    assert len(got) == 2
    first = [r for r in got if r["index"] == "7"][0]
    assert first.address is None and first.lat is None and first.staff_numbers == "3"


def test_latest_store_record_per_store(spark):
    rows = [
        (1, 500, '{"message": "oops"}', "2023-03-01 00:00:00"),
        (1, 200, '{"index": 1, "store_code": "OLD"}', "2023-03-01 00:00:01"),
        (1, 200, '{"index": 1, "store_code": "NEW"}', "2023-03-01 00:00:02"),
        (2, 404, '{"message": "none"}', "2023-03-01 00:00:03"),
    ]
    df = spark.createDataFrame(rows, "store_number long, status_code int, body string, fetched_at string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
    )
    got = store_api.latest_store_records(df).collect()
    assert [(r.store_number, r.store_code) for r in got] == [(1, "NEW")]


def test_store_cache_round_trip_keeps_commas_quotes_and_newlines(spark, scratch):
    body = {"index": 3, "address": 'Flat 1, "The Mill"\nTown', "locality": " padded ", "store_code": "ST-00000001"}
    rows = [(3, 200, json.dumps(body), "2023-03-01 00:00:00")]
    df = spark.createDataFrame(rows, "store_number long, status_code int, body string, fetched_at string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
    )
    path = tempfile.mkdtemp(dir=scratch) + "/stores_csv"
    written = capture_store_records(df, path).collect()
    read = read_store_cache(spark, path).collect()
    assert [tuple(r) for r in read] == [tuple(r) for r in written]
    assert read[0].address == body["address"] and read[0].locality == " padded "


def test_csv_scan_reads_text_and_na_tokens(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(folder, "products.csv"), "w") as f:
        f.write('unnamed_0,product_price,weight\n0,£1.00,"1,5kg"\n1,N/A,0012\n2,,nan\n')
    got = scan_csv(spark, folder, ["unnamed_0", "product_price", "weight"]).orderBy("unnamed_0").collect()
    assert [tuple(r) for r in got] == [("0", "£1.00", "1,5kg"), ("1", None, "0012"), ("2", None, None)]


def test_json_tables_in_both_layouts(spark, scratch):
    records = [{"timestamp": "01:02:03", "month": "7", "date_uuid": "a"}, {"timestamp": "04:05:06", "month": "07", "date_uuid": "b"}]
    columns = ["timestamp", "month", "date_uuid"]
    by_records = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(by_records, "dates.json"), "w") as f:
        json.dump(records, f)
    by_columns = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(by_columns, "dates.json"), "w") as f:
        json.dump({c: {str(i): r[c] for i, r in enumerate(records)} for c in columns}, f)
    a = sorted(tuple(r) for r in scan_json_records(spark, by_records, columns).collect())
    b = sorted(tuple(r) for r in scan_json_records(spark, by_columns, columns, orient="columns").collect())
    assert a == b == sorted(tuple(r[c] for c in columns) for r in records)


def test_fetch_store_responses_from_file_urls(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    for n in (0, 1):
        with open(os.path.join(folder, f"store_{n}.json"), "w") as f:
            json.dump({"index": n, "store_code": f"ST-0000000{n}"}, f)
    keys = spark.range(0, 3).withColumnRenamed("id", "store_number")
    got = store_api.fetch_store_responses(keys, f"file://{folder}/store_{{store_number}}.json", concurrency=2)
    rows = sorted((r.store_number, r.status_code) for r in got.collect())
    assert rows == [(0, 200), (1, 200), (2, 599)]
    parsed = store_api.store_records(got).collect()
    assert sorted(r.store_code for r in parsed) == ["ST-00000000", "ST-00000001"]


def test_sink_csv_quotes_fields(spark, scratch):
    path = tempfile.mkdtemp(dir=scratch) + "/out"
    spark.createDataFrame([("a,b", 'say "x"', "two\nlines")], "p string, q string, r string").coalesce(1).transform(
        lambda d: sink_csv(d, path) or d
    )
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text == 'p,q,r\n"a,b","say ""x""","two\nlines"\n'


def test_csv_columns_are_found_by_their_header(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    with open(f"{folder}/a.csv", "w") as file:
        file.write(",weight,product_price\n7,1kg,£2\n")
    assert scan_csv(spark, folder, ["unnamed_0", "product_price", "weight"]).collect() == [("7", "£2", "1kg")]
    with pytest.raises(ValueError, match="ean"):
        scan_csv(spark, folder, ["unnamed_0", "ean"])
