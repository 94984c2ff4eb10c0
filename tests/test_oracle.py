"""Every job with a fixed answer against its DuckDB reference statement."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows, same
from tillstar.plans import jobs
from tillstar.plans.oracle import oracle_statements

STATEMENTS = oracle_statements()


def check(spark, source_dir, name):
    cols, expected = duckdb_rows(source_dir, STATEMENTS[name])
    df = getattr(jobs, name)(spark, source_dir)
    got = df.collect()
    assert df.columns == list(cols)
    assert same(got, expected), diff(got, expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_on_sample(spark, small_dir, name):
    check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
