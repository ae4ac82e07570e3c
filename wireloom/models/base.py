"""Shared classifier types: the training set, model metadata and prediction interface."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.labels import MALICIOUS
from wireloom.models.splits import compute_class_sizes, labelled, compute_class_weights
from wireloom.operators.flows import select_features
from wireloom.runtime import collect_bounded

MAX_CLASSES = 100

Weighting = Literal["balanced_weight", "boosted_weight"] | None


@dataclass(frozen=True)
class TrainingSet:
    """Labelled flows with ``flow_id``, features cast to double, ``class_index`` and ``weight``."""

    rows: DataFrame
    features: list[str]
    classes: list[str]
    size: int

    @classmethod
    def of(
        cls, flows: DataFrame, features: Sequence[str], weighting: Weighting
    ) -> TrainingSet:
        """Build a training set by indexing the classes in ``flows`` and assigning class weights."""
        class_stats = sorted(
            collect_bounded(
                compute_class_weights(compute_class_sizes(flows)),
                MAX_CLASSES,
                "classes",
            )
        )
        if not class_stats:
            raise ValueError("There are no labelled flows to train on.")
        class_names = [row.label for row in class_stats]
        weights = [row[weighting] if weighting else 1.0 for row in class_stats]
        class_index = (
            F.array_position(F.lit(class_names), F.col("label")).cast("int") - 1
        )
        rows = (
            select_features(labelled(flows), features, keep=["flow_id", "label"])
            .withColumn("class_index", class_index)
            .withColumn("weight", F.lit(weights)[F.col("class_index")])
        )
        return cls(
            rows.drop("label"),
            list(features),
            class_names,
            sum(r.class_size for r in class_stats),
        )


@dataclass(frozen=True)
class ModelCard:
    """Training metadata for a fitted model. Feature importances are in descending order."""

    features: list[str]
    classes: list[str]
    settings: dict[str, Any]
    importances: dict[str, float]
    train_rows: int
    fit_seconds: float
    rounds_used: int | None = None


def normalize_importances(
    features: Sequence[str], gains: Sequence[float]
) -> dict[str, float]:
    """Return each feature's fraction of the total gain, sorted descending with ties broken by name."""
    total = float(sum(gains)) or 1.0
    ranked = sorted(
        zip(features, gains, strict=True), key=lambda pair: (-pair[1], pair[0])
    )
    return {name: float(gain) / total for name, gain in ranked}


class Classifier(ABC):
    """A fitted model. Inference requires no shuffle and supports streaming DataFrames."""

    kind: ClassVar[str]
    card: ModelCard

    @abstractmethod
    def with_probabilities(self, flows: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array in the order of ``card.classes``."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str, card: ModelCard) -> Classifier:
        """Load the trees written by ``save``."""

    def predict(self, flows: DataFrame) -> DataFrame:
        """Add ``predicted_class``, ``all_probabilities`` and ``malicious_probability``."""
        missing_features = [
            name for name in self.card.features if name not in flows.columns
        ]
        if missing_features:
            raise ValueError(
                f"The input lacks model features: {', '.join(missing_features)}"
            )
        classes = F.lit(self.card.classes)
        probabilities = F.col("probabilities")
        argmax_position = F.array_position(
            probabilities, F.array_max(probabilities)
        ).cast("int")
        if MALICIOUS in self.card.classes:
            malicious_probability = probabilities[self.card.classes.index(MALICIOUS)]
        else:
            malicious_probability = F.lit(0.0)
        return self.with_probabilities(flows).select(
            *flows.columns,
            F.element_at(classes, argmax_position).alias("predicted_class"),
            F.map_from_arrays(classes, probabilities).alias("all_probabilities"),
            malicious_probability.alias("malicious_probability"),
        )
