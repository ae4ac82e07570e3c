"""Training strategies that fit multiple models: cross-validation, stacking and self-training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.models.base import Classifier
from wireloom.models.presets import (
    LIGHT_FOREST,
    META_LEARNER,
    SELF_TRAINING,
    ModelSettings,
)
from wireloom.models.splits import assign_folds, labelled
from wireloom.operators.flows import select_features
from wireloom.runtime import run_concurrently, materialize, collect_scalar

MIN_PSEUDO_LABEL_CONFIDENCE = 0.90
SELF_TRAINING_ROUNDS = 5


def predict_out_of_fold(
    flows: DataFrame,
    features: Sequence[str],
    n_folds: int = 5,
    settings: ModelSettings = LIGHT_FOREST,
) -> DataFrame:
    """Assign each labelled flow a ``fold`` and score it with a model trained on the other folds."""
    features_df = select_features(flows, features, keep=["flow_id", "label"])
    folds_df = materialize(assign_folds(features_df, n_folds))

    def predict_fold(fold: int) -> DataFrame:
        model = settings.fit(folds_df.filter(F.col("fold") != fold), features)
        return model.predict(folds_df.filter(F.col("fold") == fold))

    fold_jobs = [partial(predict_fold, fold) for fold in range(1, n_folds + 1)]
    return reduce(DataFrame.union, run_concurrently(flows.sparkSession, *fold_jobs))


def _with_meta_features(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Convert base model predictions to ``forest_class`` and one probability feature per class."""
    meta_features = {
        f"forest_probability_{index}": F.coalesce(
            F.col("all_probabilities")[name], F.lit(0.0)
        )
        for index, name in enumerate(classes)
    }
    return (
        predictions.withColumns(meta_features)
        .withColumnRenamed("predicted_class", "forest_class")
        .drop("all_probabilities", "malicious_probability")
    )


@dataclass(frozen=True)
class StackedClassifier:
    """A boosted-tree meta-learner trained on the features and a base forest's class probabilities."""

    forest: Classifier
    second_level: Classifier

    @classmethod
    def fit(
        cls, flows: DataFrame, features: Sequence[str], n_folds: int = 3
    ) -> StackedClassifier:
        """Fit both models. The meta-learner uses out-of-fold probabilities to avoid label leakage."""
        forest, oof_predictions = run_concurrently(
            flows.sparkSession,
            lambda: LIGHT_FOREST.fit(flows, features),
            lambda: materialize(predict_out_of_fold(flows, features, n_folds)),
        )
        train_df = _with_meta_features(oof_predictions, forest.card.classes)
        meta_features = [
            name for name in train_df.columns if name.startswith("forest_probability_")
        ]
        return cls(forest, META_LEARNER.fit(train_df, [*features, *meta_features]))

    def predict(self, flows: DataFrame) -> DataFrame:
        """Add the meta-learner's prediction, and the base model's as ``forest_class``."""
        base_predictions = _with_meta_features(
            self.forest.predict(flows), self.forest.card.classes
        )
        return self.second_level.predict(base_predictions)


def self_train(
    flows: DataFrame,
    features: Sequence[str],
    settings: ModelSettings = SELF_TRAINING,
    max_rounds: int = SELF_TRAINING_ROUNDS,
) -> DataFrame:
    """Pseudo-label unlabelled flows by accepting high-confidence predictions and retraining on them.

    Returns one row per unlabelled flow, with its ``pseudo_label``, ``probability`` and the
    ``round_no`` in which the label was accepted.
    """
    features_df = select_features(flows, features, keep=["flow_id", "label"])
    unlabelled = features_df.filter("label IS NULL").selectExpr(
        "*", "double(NULL) AS probability", "int(NULL) AS round_no"
    )
    confidence = F.array_max(F.map_values("all_probabilities"))
    pseudo_labelled = unlabelled.limit(0)
    should_train = not (unlabelled.isEmpty() or labelled(features_df).isEmpty())
    for round_no in range(1, max_rounds + 1):
        if not should_train:
            break
        train_df = labelled(features_df).union(
            pseudo_labelled.select(*features_df.columns)
        )
        predictions = settings.fit(train_df, features).predict(unlabelled)
        pseudo_label_cols = {
            name: F.when(confidence >= MIN_PSEUDO_LABEL_CONFIDENCE, value)
            for name, value in (
                ("label", F.col("predicted_class")),
                ("probability", confidence),
                ("round_no", round_no),
            )
        }
        scored = materialize(
            predictions.withColumns(pseudo_label_cols).select(*unlabelled.columns)
        )
        pseudo_labelled = pseudo_labelled.union(labelled(scored))
        unlabelled = scored.filter("label IS NULL")
        should_train = collect_scalar(
            scored, "bool_or(label IS NOT NULL) AND bool_or(label IS NULL)"
        )
    results = pseudo_labelled.union(unlabelled)
    return results.selectExpr(
        "flow_id", "label AS pseudo_label", "probability", "round_no"
    )
