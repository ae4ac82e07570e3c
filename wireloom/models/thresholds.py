"""Evaluate malicious probabilities: coverage, confidence, ranking and alert trade-offs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.labels import MALICIOUS
from wireloom.functions.numeric import ratio_or_zero
from wireloom.functions.risk import THRESHOLDS
from wireloom.operators.ordering import add_running_totals
from wireloom.operators.quantiles import quantile, rank_values


def _with_probability(predictions: DataFrame) -> DataFrame:
    valid_df = predictions.filter("malicious_probability BETWEEN 0 AND 1")
    return valid_df.withColumn("value", F.col("malicious_probability"))


def _count_labels_by_key(predictions: DataFrame, *keys: str | Column) -> DataFrame:
    """Count predictions with positive (malicious) and negative true labels per key."""
    is_malicious = F.col("label") == MALICIOUS
    return (
        _with_probability(predictions.filter("label IS NOT NULL"))
        .groupBy(*keys)
        .agg(
            F.count_if(is_malicious).alias("pos"),
            F.count_if(~is_malicious).alias("neg"),
        )
    )


def measure_coverage(
    predictions: DataFrame,
    by: Sequence[str],
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Count the predictions at or above each confidence threshold."""
    levels = []
    for level, threshold in thresholds.items():
        covered_count = F.count_if(F.col("value") >= threshold)
        levels.append(
            F.struct(
                F.lit(level).alias("confidence_level"),
                F.lit(float(threshold)).alias("threshold"),
                covered_count.alias("predictions"),
                (100 * covered_count / F.count("*")).alias("percentage"),
            )
        )
    coverage_df = (
        _with_probability(predictions)
        .groupBy(*by)
        .agg(F.array(*levels).alias("levels"))
    )
    return coverage_df.select(*by, F.inline("levels"))


def measure_confidence(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize each model's malicious probabilities for flows labelled malicious."""
    malicious_df = _with_probability(predictions.filter(F.col("label") == MALICIOUS))
    return (
        rank_values(malicious_df, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("malicious_rows"),
            F.expr("sum(n * value) / sum(n) AS mean_probability"),
            quantile(0.5).alias("median_probability"),
            F.expr(f"sum(if(value > {THRESHOLDS['very_high']}D, n, 0)) AS above_90"),
            F.expr(f"sum(if(value > {THRESHOLDS['high']}D, n, 0)) AS above_75"),
        )
    )


def measure_ranking(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and average precision for the malicious class."""
    u_statistic = "sum(pos * (neg_upto - neg / 2))"
    true_pos = "(pos_total - pos_upto + pos)"
    false_pos = "(neg_total - neg_upto + neg)"
    precision = f"{true_pos} / ({true_pos} + {false_pos})"
    return (
        add_running_totals(
            _count_labels_by_key(predictions, *by, "value"),
            by,
            ["value"],
            ["pos", "neg"],
        )
        .groupBy(*by)
        .agg(
            F.sum("pos").alias("positives"),
            F.sum("neg").alias("negatives"),
            F.expr(
                f"try_divide({u_statistic}, double(sum(pos)) * sum(neg)) AS roc_auc"
            ),
            F.expr(
                f"try_divide(sum(pos * ({precision})), sum(pos)) AS average_precision"
            ),
        )
    )


def sweep_thresholds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count true positives, false positives and false negatives at thresholds from 0 to 100%."""
    # Find the highest threshold that a probability meets; value * 100 alone could round across it.
    nearest_pct = "rint(value * 100)"
    max_threshold = F.expr(
        f"int({nearest_pct} - if(value < {nearest_pct} / 100, 1, 0)) AS reached"
    )
    by_level = Window.partitionBy(*by).orderBy("reached")
    at_or_above = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_levels = by_level.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_pos = F.col("caught")
    # Each observed level covers the thresholds down to the previous level. A zero-count level at
    # 100 covers the thresholds that no prediction meets.
    levels = (
        _count_labels_by_key(predictions, *by, max_threshold)
        .selectExpr(
            *by, "stack(2, reached, pos, neg, 100, 0L, 0L) AS (reached, pos, neg)"
        )
        .groupBy(*by, "reached")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        .select(
            *by,
            F.sequence(F.lag("reached", 1, -1).over(by_level) + 1, "reached").alias(
                "thresholds"
            ),
            F.sum("pos").over(at_or_above).alias("caught"),
            F.sum("neg").over(at_or_above).alias("false_alarms"),
            F.sum("pos").over(all_levels).alias("attacks"),
        )
    )
    return levels.select(
        *by,
        F.explode("thresholds").alias("threshold_pct"),
        "caught",
        "false_alarms",
        (F.col("attacks") - true_pos).alias("missed"),
        ratio_or_zero(true_pos, true_pos + F.col("false_alarms")).alias(
            "precision_score"
        ),
        ratio_or_zero(true_pos, "attacks").alias("recall_score"),
    )
