"""Evaluate predicted classes against labels.

Every metric is computed from the confusion matrix, so predictions are aggregated exactly once.
``by`` lists the grouping columns that identify a model, such as the run and the model name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.labels import MALICIOUS
from wireloom.functions.numeric import ratio_or_zero

WEAK_F1_THRESHOLD = 0.85

# Accuracy thresholds for models trained without the leaky features: below the first value the
# verdict is "dropped"; above the second it is "still_high".
DROPPED_BELOW, STILL_HIGH_ABOVE = 0.90, 0.95

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def held_out(predictions: DataFrame) -> DataFrame:
    """Filter predictions to the test split."""
    return predictions.filter("split_name = 'test'")


def compute_confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count predictions per true and predicted class, with each cell's share of its true class."""
    cells = (
        predictions.filter("label IS NOT NULL AND predicted_class IS NOT NULL")
        .groupBy(*by, "label", "predicted_class")
        .agg(F.count("*").alias("predictions"))
    )
    support = F.sum("predictions").over(Window.partitionBy(*by, "label"))
    return cells.withColumn("label_share", F.col("predictions") / support)


def compute_class_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall, F1 and top confusion for each true or predicted class."""
    is_label = "label = class_name"
    is_pred = "predicted_class = class_name"
    error_sql = (
        f"if({is_label} AND NOT {is_pred}, struct(-predictions, predicted_class), NULL)"
    )
    correct = F.col("correct")
    return (
        compute_confusion_matrix(predictions, by)
        .selectExpr(
            "*", "explode(array_distinct(array(label, predicted_class))) AS class_name"
        )
        .groupBy(*by, "class_name")
        .agg(
            F.expr(f"sum(if({is_label} AND {is_pred}, predictions, 0)) AS correct"),
            F.expr(f"sum(if({is_label}, predictions, 0)) AS support"),
            F.expr(f"sum(if({is_pred}, predictions, 0)) AS guesses"),
            F.expr(f"min({error_sql}).predicted_class AS mistaken_for"),
        )
        .withColumns(
            {
                "precision_score": ratio_or_zero(correct, "guesses"),
                "recall_score": ratio_or_zero(correct, "support"),
                "f1_score": 2 * correct / (F.col("support") + F.col("guesses")),
            }
        )
    )


def build_classification_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return per-class metrics plus macro and support-weighted average rows for each model."""
    report_rows_sql = (
        "stack(3, 'class', class_name, 1L, 'macro', 'all', 1L, 'weighted', 'all', support)"
        " AS (row_kind, class_name, weight)"
    )
    return (
        compute_class_metrics(predictions, by)
        .selectExpr(*by, *_METRIC_COLUMNS, "support", report_rows_sql)
        .groupBy(*by, "row_kind", "class_name")
        .agg(
            *(
                F.expr(f"sum({name} * weight) / sum(weight) AS {name}")
                for name in _METRIC_COLUMNS
            ),
            F.sum("support").alias("support"),
        )
    )


def find_weak_classes(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return classes with F1 below ``WEAK_F1_THRESHOLD`` and their top misclassification."""
    weak_df = compute_class_metrics(predictions, by).filter(
        F.col("f1_score") < WEAK_F1_THRESHOLD
    )
    return weak_df.select(*by, "class_name", "f1_score", "support", "mistaken_for")


def compute_model_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row count, accuracy, macro F1, weak class count and malicious metrics per group."""

    def malicious_metric(name: str) -> Column:
        return F.expr(
            f"max(if(class_name = '{MALICIOUS}', {name}_score, 0)) AS malicious_{name}"
        )

    return (
        compute_class_metrics(predictions, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("rows"),
            (F.sum("correct") / F.sum("support")).alias("accuracy"),
            F.avg("f1_score").alias("macro_f1"),
            F.count_if(F.col("f1_score") < WEAK_F1_THRESHOLD)
            .cast("int")
            .alias("weak_class_count"),
            *map(malicious_metric, ("precision", "recall", "f1")),
        )
    )


def compare_splits(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot each model's train and test metrics into one row and add the accuracy gap."""
    splits = ("train", "test")

    def metric(split: str, name: str) -> Column:
        return F.expr(f"max({name}) FILTER (WHERE split_name = '{split}')")

    return (
        compute_model_metrics(
            predictions.filter(F.col("split_name").isin(*splits)), [*by, "split_name"]
        )
        .groupBy(*by)
        .agg(
            *(
                F.coalesce(metric(split, "rows"), F.lit(0)).alias(f"{split}_rows")
                for split in splits
            ),
            *(metric(split, "accuracy").alias(f"{split}_accuracy") for split in splits),
            *(metric(split, "macro_f1").alias(f"{split}_macro_f1") for split in splits),
            (metric("train", "accuracy") - metric("test", "accuracy")).alias(
                "overfitting_gap"
            ),
            metric("test", "weak_class_count").alias("weak_class_count"),
        )
    )


def assess_leakage(by: Sequence[str] = ()) -> Column:
    """Classify the impact of removing leaky features from each group's ``test_accuracy`` range."""
    window = Window.partitionBy(*by)
    worst = F.min("test_accuracy").over(window)
    best = F.max("test_accuracy").over(window)
    return (
        F.when(worst < DROPPED_BELOW, "dropped")
        .when(best > STILL_HIGH_ABOVE, "still_high")
        .when(best.isNotNull(), "middle")
    )


def compare_with_baselines(
    predictions: DataFrame,
    by: Sequence[str],
    models: Sequence[str] = ("forest", "boosted"),
) -> DataFrame:
    """Compare each model with its ``<name>_baseline``, which was trained with leaky features."""
    baselines = [f"{name}_baseline" for name in models]
    model_name = F.col("model_name")
    pair_window = Window.partitionBy(
        *by, F.regexp_replace(model_name, "_baseline$", "")
    )
    baseline_aliases = {
        "test_accuracy": "baseline_accuracy",
        "test_macro_f1": "baseline_macro_f1",
        "overfitting_gap": "baseline_gap",
    }
    baseline_metrics = [
        F.max(F.when(model_name.isin(*baselines), F.col(metric)))
        .over(pair_window)
        .alias(alias)
        for metric, alias in baseline_aliases.items()
    ]
    return (
        compare_splits(
            predictions.filter(model_name.isin(*models, *baselines)),
            [*by, "model_name"],
        )
        .select(*by, "model_name", *baseline_aliases, *baseline_metrics)
        .filter(model_name.isin(*models))
        .withColumn(
            "accuracy_drop", F.col("baseline_accuracy") - F.col("test_accuracy")
        )
        .withColumn("verdict", assess_leakage(by))
    )


def select_best_detector(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute model metrics for both detector configurations and flag the best as ``chosen``.

    Detectors are ranked by malicious F1, with ties broken in favour of the balanced one.
    """
    candidates = predictions.filter("model_name IN ('aggressive', 'balanced')")
    rank_window = Window.partitionBy(*by).orderBy(
        F.desc("malicious_f1"), F.col("model_name") != "balanced"
    )
    metrics = compute_model_metrics(candidates, [*by, "model_name"])
    return metrics.withColumn("chosen", F.row_number().over(rank_window) == 1)


def compare_model_errors(latest_predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count flows per true class by whether the forest and boosted models predicted correctly.

    ``latest_predictions`` must have at most one prediction per model and flow within ``by``.
    """

    def model_value(model: str, column: str) -> Column:
        return F.expr(f"max({column}) FILTER (WHERE model_name = '{model}')")

    return (
        latest_predictions.groupBy("flow_id", *by)
        .agg(
            model_value("forest", "label").alias("label"),
            model_value("forest", "predicted_class").alias("forest"),
            model_value("boosted", "predicted_class").alias("boosted"),
        )
        .filter("forest IS NOT NULL AND boosted IS NOT NULL")
        .groupBy(*by, "label")
        .agg(
            F.expr("count(*) AS flows"),
            F.expr("count_if(forest = label AND boosted = label) AS both_right"),
            F.expr("count_if(forest = label AND boosted != label) AS only_forest"),
            F.expr("count_if(forest != label AND boosted = label) AS only_boosted"),
            F.expr("count_if(forest != label AND boosted != label) AS both_wrong"),
            F.expr("count_if(forest != boosted) AS disagreements"),
        )
    )
