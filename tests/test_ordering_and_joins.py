"""Tests that the skew-resistant operators match Spark's built-in window functions and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from wireloom.operators.joins import lookup_join
from wireloom.operators.ordering import add_row_numbers, add_running_totals


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    return spark.range(4000).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 37) AS key",
        "hash(id) % 500 AS value",
        "id % 5 AS n",
    )


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_running_totals_match_window_functions(skewed, like_a_cluster):
    window = Window.partitionBy("key").orderBy("value")
    expected = skewed.withColumns(
        {
            "n_before": F.sum("n").over(window)
            - F.sum("n").over(window.rangeBetween(0, 0)),
            "n_upto": F.sum("n").over(window),
            "n_total": F.sum("n").over(Window.partitionBy("key")),
            "id_peak": F.max("id").over(window),
        }
    )
    assert_same_rows(
        add_running_totals(skewed, ["key"], ["value"], ["n"], peaks=["id"]), expected
    )


def test_row_numbers_support_descending_order(skewed, like_a_cluster):
    numbered_df = add_row_numbers(skewed, [], [F.desc("id")], "place")
    assert numbered_df.filter("place + id = 4000").count() == 4000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_builtin_join(
    spark, skewed, like_a_cluster, how
):
    lookup_df = spark.range(20).selectExpr("id AS key", "string(id) AS name")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, like_a_cluster):
    df = spark.range(8000, numPartitions=8).selectExpr("if(id % 2 = 0, 0, id) AS key")
    joined_df = lookup_join(
        df, spark.range(8000).selectExpr("id AS key", "-id AS x"), ["key"]
    )
    assert joined_df.count() == 8000 and max_partition_size(joined_df) < 1000
