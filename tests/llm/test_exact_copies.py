"""Exact duplicates against a brute-force grouping, with small buckets that split and with paged texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from tillstar.llm.exact_copies import bucket_capacity, bucket_directory, exact_copies

SCHEMA = "doc_id long, text string, id string, row string, key string, pages int"


def by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[bare].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for bare, members in groups.items():
        members.sort()
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(m[3], members[0][3], len(members), at == 0, digest) for at, m in enumerate(members)]
    return sorted(out, key=str)


def found(spark, rows, **options):
    # The further columns clash with names that the operator uses itself.
    table = spark.createDataFrame([(i, t, "x", "y", "z", 1) for i, t in rows], SCHEMA).repartition(5)
    return sorted(map(tuple, exact_copies(table, **options).collect()), key=str)


@pytest.mark.parametrize("bucket_bytes", [1, 300, 32 << 20])
def test_copies_equal_brute_force(spark, bucket_bytes):
    rows = [(i, f"text number {i % 40}" + " " * (i % 3)) for i in range(200)]
    rows += [(1000 + i, "copied very often") for i in range(300)]
    rows += [(2000, None), (2001, ""), (2002, " \t\r\n\x0b\x0c"), (2003, " "), (2004, " "), (None, "copied very often")]
    rows += [(5, "text number 5  "), (5, "text number 5  "), (None, "a b"), (None, "ab "), (3000, "long " * 200_000), (3001, "long" * 200_000)]
    assert found(spark, rows, bucket_bytes=bucket_bytes) == by_hand(rows)


def test_one_row_of_a_group_stays_when_ids_repeat(spark):
    rows = [(7, "same"), (7, "same"), (7, "sa me"), (7, "sa me")]
    got = found(spark, rows)
    assert [r[3] for r in got].count(True) == 1 and {r[2] for r in got} == {4}


def test_empty_table(spark):
    assert found(spark, []) == []


def test_overfull_buckets_are_split(spark):
    keys = spark.range(4096).selectExpr("xxhash64(id) AS key", "10L AS bytes")
    buckets = bucket_directory(keys, capacity=1000, depth=10)
    held = keys.selectExpr("shiftrightunsigned(key, 54) AS prefix", "bytes")
    sizes = held.join(buckets, "prefix").groupBy("bucket").agg({"bytes": "sum"}).collect()
    assert sum(r[1] for r in sizes) == 40_960
    assert all(0 < r[1] <= 1000 for r in sizes)


def test_buckets_are_bounded_in_size_and_number():
    for total in (0, 10, 10**9, 10**12, 10**14):
        capacity = bucket_capacity(total)
        assert total // capacity <= 1 << 17
        assert capacity <= max(32 << 20, total >> 17)
