"""Tests that queries with a SQL definition match the results from DuckDB."""

from tests.helpers import assert_matches_sql
from wireloom.llm import queries
from wireloom.llm.definitions import BENCHMARK_OVERLAP_SQL, NEAR_DUPLICATES_SQL


def test_near_duplicates(spark, small_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, small_dir), small_dir, NEAR_DUPLICATES_SQL
    )


def test_benchmark_overlap(spark, tiny_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, tiny_dir), tiny_dir, BENCHMARK_OVERLAP_SQL
    )
