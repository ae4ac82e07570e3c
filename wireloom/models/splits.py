"""Prepare labelled flows for training: label encoding, exact stratified splits, class weights."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.labels import MALICIOUS
from wireloom.operators.flows import select_features
from wireloom.operators.joins import lookup_join
from wireloom.runtime import materialize

SEED = 42
TEST_PERCENT = 20
MALICIOUS_WEIGHT_MULTIPLIER = 2

_ROWS_PER_BUCKET = 10_000


def labelled(flows: DataFrame) -> DataFrame:
    """Filter to flows with a non-null label."""
    return flows.filter("label IS NOT NULL")


def compute_class_sizes(flows: DataFrame) -> DataFrame:
    """Count the flows per label as ``class_size``."""
    return labelled(flows).groupBy("label").agg(F.count("*").alias("class_size"))


def encode_labels(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return labelled flows with features as doubles and labels indexed from 0 in byte order."""
    index = F.row_number().over(Window.orderBy("label")) - 1
    label_map = materialize(
        compute_class_sizes(flows).select("label", index.alias("label_index"))
    )
    matrix = select_features(labelled(flows), features, keep=["flow_id", "label"])
    return lookup_join(matrix, label_map, ["label"]).select(
        "flow_id", *features, *label_map.columns
    )


def allocate_test_rows(
    class_sizes: DataFrame, percent: int = TEST_PERCENT
) -> DataFrame:
    """Add ``test_rows`` to ``class_sizes``, allocated with the largest remainder method."""
    all_classes = Window.partitionBy()
    by_remainder = Window.orderBy(F.desc("remainder"), "label")
    unallocated = F.col("places") - F.sum("certain").over(all_classes)
    extra_row = (F.row_number().over(by_remainder) <= unallocated).cast("int")
    numerator = "CAST(class_size AS decimal(18)) * CAST(places AS decimal(18))"
    return (
        class_sizes.withColumn("total", F.sum("class_size").over(all_classes))
        .selectExpr("*", f"(total * {percent} + 99) DIV 100 AS places")
        .selectExpr(
            "*",
            f"{numerator} DIV total AS certain",
            f"{numerator} % total AS remainder",
        )
        .select(*class_sizes.columns, (F.col("certain") + extra_row).alias("test_rows"))
    )


def _assign_stratified_splits(
    flows: DataFrame,
    class_sizes: DataFrame,
    name: str,
    split_fn: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Add column ``name`` as ``split_fn(rank)``, ranking flows within each class by a seeded hash.

    Each split must be a contiguous range of ranks. Bucket counts then assign nearly all flows
    without a shuffle, and only the few buckets that span a split boundary are shuffled and sorted.
    """
    bucket_keys = ["label", "_bucket"]
    bucket_bits = max(1, math.ceil(math.log2(1 + flows.count() / _ROWS_PER_BUCKET)))
    hashed_df = (
        labelled(flows)
        .withColumn("_draw", F.expr(f"xxhash64('{name}:{seed}', flow_id)"))
        .withColumn("_bucket", F.shiftright("_draw", 64 - bucket_bits))
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("label").orderBy("_bucket")
    )
    buckets = hashed_df.groupBy(*bucket_keys).agg(
        F.count("*").alias("_size"), running_count.alias("_last")
    )
    joined_df = lookup_join(hashed_df, buckets.join(class_sizes, "label"), bucket_keys)

    offset = F.col("_last") - F.col("_size")
    last_rank = F.col("_last")
    same_split = split_fn(offset + 1) == split_fn(last_rank)
    local_rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", "flow_id")
    )
    assigned_df = joined_df.filter(same_split).select(
        *flows.columns, split_fn(last_rank).alias(name)
    )
    return assigned_df.union(
        joined_df.filter(~same_split).select(
            *flows.columns, split_fn(offset + local_rank)
        )
    )


def split_train_test(
    flows: DataFrame, percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Assign each labelled flow a ``split_name`` using an exact stratified train/test split."""

    def get_split(rank: Column) -> Column:
        return F.when(rank <= F.col("test_rows"), "test").otherwise("train")

    return _assign_stratified_splits(
        flows,
        allocate_test_rows(compute_class_sizes(flows), percent),
        "split_name",
        get_split,
        seed,
    )


def assign_folds(flows: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Assign each labelled flow a 1-based ``fold``. Per-class fold sizes differ by at most 1."""

    def get_fold(rank: Column) -> Column:
        return F.floor((rank - 1) * folds / F.col("class_size")).cast("int") + 1

    return _assign_stratified_splits(
        flows, compute_class_sizes(flows), "fold", get_fold, seed
    )


def compute_class_weights(class_sizes: DataFrame) -> DataFrame:
    """Add balanced class weights, and boosted weights that double the malicious class's weight."""
    all_classes = Window.partitionBy()
    weight = F.avg("class_size").over(all_classes) / F.col("class_size")
    boost = F.when(F.col("label") == MALICIOUS, MALICIOUS_WEIGHT_MULTIPLIER).otherwise(
        1
    )
    return class_sizes.withColumns(
        {"balanced_weight": weight, "boosted_weight": weight * boost}
    )
