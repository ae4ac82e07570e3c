"""Aggregate flows with identical feature bins into weighted rows before fitting a forest.

A tree split only compares a feature with a bin edge. Flows with the same class and bins therefore
follow the same path through every tree and contribute to the same statistics at every node.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.models.base import TrainingSet

# MLlib rejects missing values. This sentinel is below every real value, so a split can isolate it.
MISSING_SENTINEL = -1e30

EDGE_SAMPLE_ROWS = 50_000

BinEdges = Sequence[Sequence[float]]


def _compute_feature_edges(
    column: np.ndarray, weights: np.ndarray, num_bins: int
) -> list[float]:
    values, inverse_indices = np.unique(column, return_inverse=True)
    edges = values[:-1] / 2 + values[1:] / 2
    if len(values) > num_bins:
        value_weights = np.bincount(inverse_indices, weights)
        mid_ranks = (value_weights.cumsum() - value_weights / 2) / value_weights.sum()
        edges = edges[np.diff(np.floor(mid_ranks * num_bins)) > 0]
    return np.union1d([MISSING_SENTINEL], edges).tolist()


def compute_bin_edges(training: TrainingSet, max_bins: int, seed: int) -> BinEdges:
    """Compute weighted quantile bin edges per feature, plus an edge that isolates missing values.

    As in MLlib, edges come from a bounded sample. Sampling is by id hash, so it is independent of
    partitioning.
    """
    sample_key = F.expr(f"xxhash64('edges:{seed}', flow_id) / pow(2, 64) + 0.5")
    sampled_df = training.rows.filter(sample_key < EDGE_SAMPLE_ROWS / training.size)
    columns = ["weight", *training.features]
    sample = (
        sampled_df.orderBy(sample_key, *columns)
        .select(*columns)
        .limit(2 * EDGE_SAMPLE_ROWS)
        .toArrow()
    )
    weights, *features = (column.to_numpy() for column in sample.columns)
    return [
        _compute_feature_edges(x[~np.isnan(x)], weights[~np.isnan(x)], max_bins - 1)
        for x in features
    ]


def aggregate_binned_rows(
    training: TrainingSet, edges: BinEdges, max_group_rows: int
) -> DataFrame:
    """Aggregate flows into rows of 1-based bin indices, ``class_index``, ``weight`` and ``part``.

    Flows are grouped by class and bins, and each group's total weight is split evenly over
    ``max_group_rows`` rows. Smaller groups keep one row per flow.
    """
    features = training.features
    bin_cols = [f"_bin_{i}" for i in range(len(features))]
    # A value equal to an edge belongs to the lower bin, because it goes left in a tree.
    splits = [
        [-np.inf, *np.nextafter(bin_edges, np.inf).tolist(), np.inf]
        for bin_edges in edges
    ]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=features, outputCols=bin_cols)
    binned_df = bucketizer.transform(training.rows.fillna(MISSING_SENTINEL, features))
    group_rows = F.least("count", F.lit(max_group_rows))
    return (
        binned_df.groupBy(*bin_cols, "class_index", "weight")
        .count()
        .select(
            *(
                (F.col(name) + 1).alias(feature)
                for name, feature in zip(bin_cols, features)
            ),
            "class_index",
            (F.col("weight") * F.col("count") / group_rows).alias("weight"),
            F.explode(F.sequence(F.lit(1), group_rows)).alias("part"),
        )
    )


def restore_split_thresholds(nodes: DataFrame, edges: BinEdges) -> DataFrame:
    """Map each ``threshold`` between bin indices back to the edge that gives the same split."""
    edge_lookup = F.array(*(F.lit(np.array(bin_edges)) for bin_edges in edges))
    edge = F.get(F.get(edge_lookup, "feature"), F.floor("threshold").cast("int") - 1)
    return nodes.withColumn("threshold", edge)
