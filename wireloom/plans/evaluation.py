"""Queries that evaluate, triage and review logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.functions.risk import risk_tier
from wireloom.jobs.reviews import ReviewedFlowStore
from wireloom.models import evaluation, thresholds
from wireloom.operators import reviews
from wireloom.runtime import new_workspace
from wireloom.sources.datasets import load

_RUN_KEY = ["run_name"]
_MODEL_KEY = ["run_name", "model_name"]


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "prediction_log")


def _load_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.held_out(_load_predictions(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run, model and split."""
    return evaluation.compute_confusion_matrix(
        _load_predictions(spark, data_dir), [*_MODEL_KEY, "split_name"]
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test precision, recall, F1 and support per class, with macro and weighted averages."""
    return evaluation.build_classification_report(
        _load_test_predictions(spark, data_dir), _MODEL_KEY
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's train and test accuracy, macro F1 and overfitting gap."""
    return evaluation.compare_splits(
        _load_predictions(spark, data_dir), _MODEL_KEY
    ).drop("weak_class_count")


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess label leakage by comparing each run's models with and without the leaky features."""
    return evaluation.compare_with_baselines(
        _load_predictions(spark, data_dir), _RUN_KEY
    )


def weak_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's underperforming classes and what they are misclassified as."""
    return evaluation.find_weak_classes(
        _load_test_predictions(spark, data_dir), _MODEL_KEY
    )


def best_malicious_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best detector configuration by F1 on the malicious class."""
    return evaluation.select_best_detector(
        _load_test_predictions(spark, data_dir), _RUN_KEY
    ).select(*_MODEL_KEY, "malicious_f1", "malicious_recall", "accuracy", "chosen")


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest and boosted tree errors to assess whether an ensemble would help."""
    valid = _load_test_predictions(spark, data_dir).filter(
        "model_name IN ('forest', 'boosted') AND label IS NOT NULL AND predicted_class IS NOT NULL"
    )
    latest = reviews.get_latest_predictions(
        valid, _MODEL_KEY, "label", "predicted_class"
    )
    return evaluation.compare_model_errors(latest, _RUN_KEY)


def threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test flows that meet each confidence threshold."""
    return thresholds.measure_coverage(
        _load_test_predictions(spark, data_dir), _MODEL_KEY
    )


def malicious_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's confidence on test flows whose true label is malicious."""
    return thresholds.measure_confidence(
        _load_test_predictions(spark, data_dir), _MODEL_KEY
    )


def malicious_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC and average precision for the malicious class."""
    return thresholds.measure_ranking(
        _load_test_predictions(spark, data_dir), _MODEL_KEY
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false negatives and false positives at each alert threshold."""
    return thresholds.sweep_thresholds(
        _load_test_predictions(spark, data_dir), _MODEL_KEY
    )


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a confidence level and recommended action to each prediction."""
    tier_columns = risk_tier()
    return (
        _load_predictions(spark, data_dir)
        .withColumns(tier_columns)
        .select("prediction_id", "flow_id", *tier_columns)
    )


def verdict_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's final class after applying the allowlist and volume overrides."""
    trusted_hosts = load(spark, data_dir, "trusted_hosts")
    return reviews.override_verdicts(_load_predictions(spark, data_dir), trusted_hosts)


def analyst_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the uncertain live predictions awaiting analyst review, highest risk first."""
    live_predictions = _load_predictions(spark, data_dir).filter("split_name = 'live'")
    latest = reviews.get_latest_predictions(
        live_predictions, _MODEL_KEY, "malicious_probability"
    )
    return reviews.build_review_queue(
        latest, load(spark, data_dir, "analyst_reviews"), _MODEL_KEY
    )


def review_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge analyst verdicts into a stored copy of the flow table and return each flow's label."""
    merged = ReviewedFlowStore(spark, new_workspace(spark, "reviews")).merge(
        load(spark, data_dir, "flow_features"),
        load(spark, data_dir, "analyst_reviews"),
        load(spark, data_dir, "verdict_classes"),
    )
    changed_expr = "label IS DISTINCT FROM original_label AS changed"
    return merged.selectExpr("flow_id", "label", "review_id", changed_expr)
