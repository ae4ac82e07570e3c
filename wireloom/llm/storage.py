"""Read corpus tables and stage intermediate results in storage that survives executor loss."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from wireloom.runtime import (
    get_parallelism,
    estimate_size_bytes,
    scratch_scope,
    setting,
    stage,
)

SMALLEST_SPLIT_BYTES = 4 * 2**20
SMALLEST_SHARE_BYTES = 2**18
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, repartitioning across cores if it is too small for Spark to split."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    size_bytes = estimate_size_bytes(df)
    parallelism = get_parallelism(spark)
    n_partitions = min(parallelism, size_bytes // SMALLEST_SHARE_BYTES)
    if size_bytes >= parallelism * SMALLEST_SPLIT_BYTES or n_partitions <= len(
        df.inputFiles()
    ):
        return df
    # Sort within partitions so that a retried task sees its rows in the same order.
    return df.repartition(n_partitions).sortWithinPartitions(df[0])


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    with setting(rows.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        return stage(rows)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it staged."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, build_df())
