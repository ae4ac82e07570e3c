"""Tests that each query with a SQL definition matches DuckDB's result for that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, large_data_paths
from wireloom.plans.catalog import QUERIES
from wireloom.plans.definitions import list_sql_definitions, load_sql_definition

parametrize_queries = pytest.mark.parametrize(
    "name", sorted(list_sql_definitions() & QUERIES.keys())
)


def run_selected(request, spark, data_dir):
    """Run the selected tests' queries concurrently, with one future each to isolate failures."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, small_dir):
    return run_selected(request, spark, small_dir)


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_dir):
    with large_data_paths(spark):
        return run_selected(request, spark, awkward_dir)


@parametrize_queries
def test_query_on_sample_data(sample_outcomes, small_dir, name):
    assert_matches_sql(
        sample_outcomes[name].result(), small_dir, load_sql_definition(name)
    )


@parametrize_queries
def test_query_on_edge_case_data_with_many_partitions(
    awkward_outcomes, awkward_dir, name
):
    assert_matches_sql(
        awkward_outcomes[name].result(), awkward_dir, load_sql_definition(name)
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("layer_constraint_check", 12),
        ("describe_features", 12),
        ("feature_correlations", 144),
        ("dataset_traits", 1),
        ("pca_variance", 0),
        ("incremental_gold_merge", 0),
        ("malicious_host_clusters", 0),
    ],
)
def test_query_on_empty_tables(spark, empty_dir, name, rows):
    assert QUERIES[name](spark, empty_dir).count() == rows
