"""Helpers for building test DataFrames and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from wireloom.operators import graph_steps, joins, ordering
from wireloom.runtime import create_local_dataframe
from wireloom.schemas import to_ddl


def create_df(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema] for row in rows], to_ddl(schema)
    )


def to_records(table):
    """Return the rows of a DataFrame, Arrow table or list as dictionaries."""
    if isinstance(table, list):
        return table
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return arrow_table.to_pylist(maps_as_pydicts="strict")


def index_by_key(table, *key_columns):
    """Index rows by the given columns, asserting that the key is unique."""
    rows = to_records(table)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def run_sql(data_dir, query):
    """Run a SQL query against a dataset in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row):
    fields = sorted(row.items())
    non_float_values = [
        repr(value) for _, value in fields if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6e}" for _, value in fields if isinstance(value, float)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        sorted(to_records(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _close(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_matches_sql(result, data_dir, query):
    """Assert that the column types and rows match DuckDB's result for the query."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, query)
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark):
    """Force the large-data code paths on small inputs: many partitions and no broadcast joins."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, conf_overrides):
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(joins, "HOT_KEYS", 3)
        patch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
        patch.setattr(ordering, "MAX_ROWS_UNRANGED", 0)
        patch.setattr(graph_steps, "EDGES_AT_ONCE", 50)
        yield


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    """Raise ``SimulatedCrash``. Patch this over the step at which the job should fail."""
    raise SimulatedCrash


def load_standardized_features(data_dir, features):
    """Load flow features indexed by ``flow_id``, zero-imputed and standardized with pandas."""
    flows = pd.read_parquet(f"{data_dir}/flow_features.parquet").set_index("flow_id")
    imputed = (
        flows[list(features)].astype(float).replace([math.inf, -math.inf], 0).fillna(0)
    )
    return ((imputed - imputed.mean()) / imputed.std(ddof=0)).fillna(0)
