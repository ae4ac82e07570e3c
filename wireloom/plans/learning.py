"""Queries for training data preparation, model training and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.functions.features import BEHAVIOURAL_FEATURES
from wireloom.jobs import scoring, training
from wireloom.jobs.learning_loop import Evidence, LearningLoop
from wireloom.jobs.retraining import retrain_monthly
from wireloom.jobs.training import Experiment
from wireloom.models import presets, splits
from wireloom.models.clustering import cluster_flows
from wireloom.models.ensembles import StackedClassifier, self_train
from wireloom.models.neighbours import find_similar_attacks
from wireloom.profiling.descriptive import count_classes
from wireloom.runtime import new_workspace
from wireloom.sources.datasets import load, load_captures

_PREDICTION_COLUMNS = (
    "flow_id",
    "label",
    "split_name",
    "predicted_class",
    "all_probabilities",
)


def _load_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flow_features")


def _fit_and_predict(flows: DataFrame, settings: presets.ModelSettings) -> DataFrame:
    experiment = Experiment.on(flows)
    model = settings.fit(experiment.train, experiment.features)
    return model.predict(experiment.flows).select(*_PREDICTION_COLUMNS)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behavioural features and encoded label of each labelled flow."""
    return splits.encode_labels(_load_flows(spark, data_dir), BEHAVIOURAL_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, stratified 80/20 train/test split of the labelled flows."""
    return splits.split_train_test(
        _load_flows(spark, data_dir).select("flow_id", "label")
    )


def split_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by split and class to verify the stratification."""
    return count_classes(stratified_split(spark, data_dir), by=["split_name"])


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights and a variant that upweights malicious flows."""
    allocation = splits.allocate_test_rows(
        splits.compute_class_sizes(_load_flows(spark, data_dir))
    )
    train_sizes = allocation.selectExpr("label", "class_size - test_rows AS class_size")
    weights = splits.compute_class_weights(train_sizes.filter("class_size > 0"))
    return weights.withColumnRenamed("class_size", "train_rows")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled flows with a class-weighted random forest on behavioural features."""
    return _fit_and_predict(_load_flows(spark, data_dir), presets.FOREST)


def boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled flows with early-stopped boosted trees on behavioural features."""
    return _fit_and_predict(_load_flows(spark, data_dir), presets.BOOSTED)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank behavioural features by importance in the random forest and the boosted trees."""
    models = Experiment.on(_load_flows(spark, data_dir)).fit(
        training.BEHAVIOURAL_MODELS
    )
    return training.rank_importances(spark, models)


def behavioural_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest and boosted trees, excluding features that leak the label."""
    output_dir = new_workspace(spark, "behavioural")
    return training.run_behavioural_experiment(_load_flows(spark, data_dir), output_dir)


def leaky_baseline_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both baselines on all reduced features to measure label leakage from the flags."""
    output_dir = new_workspace(spark, "baseline")
    return training.run_baseline_experiment(_load_flows(spark, data_dir), output_dir)


def malicious_detector_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two boosted-tree configurations on malicious flows and save the better model."""
    return training.train_detector(
        _load_flows(spark, data_dir), new_workspace(spark, "detector")
    )


def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's class, probabilities, risk tier and action from a saved, reloaded forest."""
    flows = _load_flows(spark, data_dir)
    output_dir = new_workspace(spark, "scoring")
    bundle = training.train_forest_bundle(flows, f"{output_dir}/bundle")
    return scoring.score_table(flows, bundle, output_dir)


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an action for each capture file based on its flow scores."""
    output_dir = new_workspace(spark, "verdicts")
    bundle = training.train_forest_bundle(
        _load_flows(spark, data_dir), f"{output_dir}/bundle"
    )
    return scoring.judge_captures(load_captures(spark, data_dir), bundle, output_dir)


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for labelled flows from stratified 5-fold cross-validation."""
    return training.cross_validate(
        _load_flows(spark, data_dir), new_workspace(spark, "folds")
    )


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled flows with boosted trees stacked on random forest probabilities."""
    experiment = Experiment.on(_load_flows(spark, data_dir))
    model = StackedClassifier.fit(experiment.train, experiment.features)
    return model.predict(experiment.flows).select(*_PREDICTION_COLUMNS, "forest_class")


def monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month's flows with a random forest retrained on all earlier months."""
    return retrain_monthly(
        _load_flows(spark, data_dir), new_workspace(spark, "monthly")
    )


def self_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate high-confidence pseudo-labels for unlabelled flows by self-training."""
    return self_train(_load_flows(spark, data_dir), BEHAVIOURAL_FEATURES)


def flow_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's behaviour cluster and its distance from the cluster centroid."""
    return cluster_flows(_load_flows(spark, data_dir), BEHAVIOURAL_FEATURES)


def similar_malicious_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unlabelled flow's three nearest neighbours among known malicious flows."""
    return find_similar_attacks(_load_flows(spark, data_dir), BEHAVIOURAL_FEATURES)


def case_memory_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled flows using distance to known attacks as an additional input."""
    output_dir = new_workspace(spark, "case-memory")
    predictions = training.train_with_case_memory(
        _load_flows(spark, data_dir), output_dir
    )
    return predictions.select(
        *_PREDICTION_COLUMNS[:3], "case_distance", *_PREDICTION_COLUMNS[3:]
    )


def continuous_learning_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the production loop over archived captures, returning one log row per weekly cycle."""
    past_reviews, new_reviews = (
        load(spark, data_dir, name) for name in ("analyst_reviews", "capture_reviews")
    )
    inputs = Evidence(
        captures=load_captures(spark, data_dir),
        history=_load_flows(spark, data_dir),
        reviews=past_reviews.union(new_reviews),
        verdict_classes=load(spark, data_dir, "verdict_classes"),
    )
    return LearningLoop(spark, new_workspace(spark, "loop")).replay_weekly(inputs)
