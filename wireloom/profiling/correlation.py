"""Pearson correlations and correlation-based feature selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wireloom.operators.flows import select_features
from wireloom.profiling import comoments
from wireloom.profiling.descriptive import create_feature_table
from wireloom.runtime import create_local_dataframe, register_pickle_by_value

register_pickle_by_value(comoments.__name__)

REDUNDANCY_THRESHOLD = 0.8


def compute_pairwise_moments(df: DataFrame) -> DataFrame:
    """Compute the count ``n``, ``mean_i`` and the centred sums of products ``ii``, ``jj`` and ``ij``
    for each pair of double columns at positions ``i``, ``j``, using rows that have both values.

    Scans the input once and shuffles only one matrix per partition.
    """
    pair_window = Window.partitionBy("i", "j")
    partials = df.mapInArrow(
        comoments.partition_moments, from_arrow_schema(comoments.COMOMENTS_SCHEMA)
    )
    for suffix in "ij":
        mean = F.col(f"mean_{suffix}")
        delta = F.col(f"gap_{suffix}")
        mean_delta = F.sum(F.col("n") * delta).over(pair_window) / F.sum("n").over(
            pair_window
        )
        partials = partials.withColumn(
            f"gap_{suffix}", mean - F.min(mean).over(pair_window)
        )
        partials = partials.withColumn(f"gap_{suffix}", delta - mean_delta)
    return partials.groupBy("i", "j").agg(
        F.expr("bigint(sum(n)) AS n"),
        F.expr("sum(n * mean_i) / sum(n) AS mean_i"),
        *(
            F.expr(f"sum({a}{b} + n * gap_{a} * gap_{b}) AS {a}{b}")
            for a, b in ("ii", "jj", "ij")
        ),
    )


def compute_correlation_matrix(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered feature pair over flows with both values."""
    pairs = create_local_dataframe(
        flows.sparkSession,
        [
            (a, b, min(i, j), max(i, j))
            for (i, a), (j, b) in product(enumerate(features), repeat=2)
        ],
        "feature1 string, feature2 string, i bigint, j bigint",
    )
    pearson_sql = "if(i = j, 1, greatest(-1, least(1, ij / sqrt(ii) / sqrt(jj))))"
    moments = compute_pairwise_moments(select_features(flows, features))
    return pairs.join(F.broadcast(moments), ["i", "j"], "left").selectExpr(
        "feature1",
        "feature2",
        "coalesce(n, 0) AS pair_count",
        f"CASE WHEN ii > 0 AND jj > 0 THEN {pearson_sql} END AS correlation",
    )


def find_redundant_pairs(
    matrix: DataFrame, features: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Return the unique highly correlated pairs from ``compute_correlation_matrix`` output."""
    feature_names = F.lit(list(features))
    position1, position2 = (
        F.array_position(feature_names, F.col(name))
        for name in ("feature1", "feature2")
    )
    in_upper_triangle = position1 < position2
    return matrix.where(in_upper_triangle & (F.abs("correlation") > threshold)).drop(
        "pair_count"
    )


def prune_redundant(
    pairs: DataFrame, separability: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Mark the feature with lower class separability in each redundant pair as dropped.

    Effect sizes are rounded to nine decimal places. On a tie, the feature listed first is kept.
    """
    candidates = (
        create_feature_table(pairs.sparkSession, features)
        .join(F.broadcast(separability), "feature", "left")
        .fillna(0.0, ["eta_squared"])
        .selectExpr(
            "*", "struct(round(eta_squared, 9), -position, feature) AS strength"
        )
    )
    for suffix in "12":
        scores = candidates.selectExpr(
            f"feature AS feature{suffix}", f"strength AS strength{suffix}"
        )
        pairs = pairs.join(F.broadcast(scores), f"feature{suffix}")
    dropped_features = pairs.groupBy(
        F.expr("least(strength1, strength2).feature AS feature")
    ).agg(F.expr("max(greatest(strength1, strength2)).feature AS dropped_for"))
    return candidates.join(F.broadcast(dropped_features), "feature", "left").selectExpr(
        "feature", "eta_squared", "dropped_for IS NULL AS kept", "dropped_for"
    )
