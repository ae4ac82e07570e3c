"""Training jobs: fit on the train split, save predictions and evaluate the saved predictions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.features import (
    BEHAVIOURAL_FEATURES,
    LEAKING_FEATURES,
    REDUCED_FEATURES,
)
from wireloom.models import evaluation, presets
from wireloom.models.base import Classifier
from wireloom.models.bundle import Bundle
from wireloom.models.case_memory import CaseMemory, CaseMemoryBundle
from wireloom.models.ensembles import predict_out_of_fold
from wireloom.models.presets import ModelSettings
from wireloom.models.splits import (
    compute_class_sizes,
    split_train_test,
    compute_class_weights,
)
from wireloom.models.thresholds import measure_confidence, measure_coverage
from wireloom.operators.flows import select_features
from wireloom.profiling.descriptive import count_classes
from wireloom.runtime import (
    run_concurrently,
    get_parallelism,
    is_underpartitioned,
    create_local_dataframe,
    materialize,
)
from wireloom.sources.exports import write_json, write_report
from wireloom.sources.tables import Table

log = logging.getLogger(__name__)

BEHAVIOURAL_MODELS = {"forest": presets.FOREST, "boosted": presets.BOOSTED}
BASELINE_MODELS = {
    "forest_baseline": presets.FOREST_BASELINE,
    "boosted_baseline": presets.BOOSTED_BASELINE,
}
DETECTOR_MODELS = {
    "aggressive": presets.AGGRESSIVE_DETECTOR,
    "balanced": presets.BALANCED_DETECTOR,
}

# Above this, one fit saturates all cores, and a concurrent fit would only compete for cache memory.
_MAX_FLOWS_PER_SHARED_CORE = 100_000

_MODEL_KEY_COLUMNS = ["model_name"]


@dataclass(frozen=True)
class Experiment:
    """A train/test split of the labelled flows, computed once and shared across models."""

    flows: DataFrame
    features: Sequence[str]

    @classmethod
    def on(
        cls, flows: DataFrame, features: Sequence[str] = BEHAVIOURAL_FEATURES
    ) -> Experiment:
        """Create an experiment with an 80/20 train/test split of the labelled flows."""
        split_flows = split_train_test(
            select_features(flows, features, keep=["flow_id", "label"])
        )
        if is_underpartitioned(flows):
            split_flows = split_flows.repartition(
                get_parallelism(flows.sparkSession), "flow_id"
            )
        return cls(materialize(split_flows), features)

    @property
    def train(self) -> DataFrame:
        """The train split. Models must be fitted only on these flows."""
        return self.flows.filter("split_name = 'train'")

    def fit(self, settings: Mapping[str, ModelSettings]) -> dict[str, Classifier]:
        """Fit the named models, concurrently for small datasets and sequentially for large ones."""
        spark = self.flows.sparkSession
        fit_tasks = [
            partial(config.fit, self.train, self.features)
            for config in settings.values()
        ]
        is_large = self.flows.count() > _MAX_FLOWS_PER_SHARED_CORE * get_parallelism(
            spark
        )
        models = (
            [task() for task in fit_tasks]
            if is_large
            else run_concurrently(spark, *fit_tasks)
        )
        return dict(zip(settings, models, strict=True))

    def save_predictions(
        self, models: Mapping[str, Classifier], output: str
    ) -> DataFrame:
        """Write every model's train and test ``predictions`` and return the stored rows."""
        prediction_dfs = [
            model.predict(self.flows)
            .withColumn("model_name", F.lit(name))
            .drop(*self.features)
            for name, model in models.items()
        ]
        table = Table(self.flows.sparkSession, f"{output}/predictions")
        return table.replace(reduce(DataFrame.union, prediction_dfs))


def rank_importances(
    spark: SparkSession, models: Mapping[str, Classifier]
) -> DataFrame:
    """Return one row per model and feature, with its normalized gain importance and rank."""
    rows = [
        (name, feature, importance, rank)
        for name, model in models.items()
        for rank, (feature, importance) in enumerate(model.card.importances.items(), 1)
    ]
    schema = "model_name string, feature string, importance double, importance_rank int"
    return create_local_dataframe(spark, rows, schema)


def _write_reports(spark: SparkSession, output: str, **reports: DataFrame) -> None:
    write_tasks = (
        partial(write_report, reports[name], f"{output}/reports/{name}")
        for name in reports
    )
    run_concurrently(spark, *write_tasks)


def _run_models(
    flows: DataFrame,
    features: Sequence[str],
    settings: Mapping[str, ModelSettings],
    output: str,
) -> tuple[DataFrame, dict[str, dict]]:
    """Fit, predict and evaluate. Returns the metrics and a summary of each model."""
    experiment = Experiment.on(flows, features)
    models = experiment.fit(settings)
    predictions = experiment.save_predictions(models, output)
    test_predictions = evaluation.held_out(predictions)
    _write_reports(
        flows.sparkSession,
        output,
        classes=evaluation.build_classification_report(
            test_predictions, _MODEL_KEY_COLUMNS
        ),
        confusions=evaluation.compute_confusion_matrix(
            test_predictions, _MODEL_KEY_COLUMNS
        ),
    )
    metrics = materialize(evaluation.compare_splits(predictions, _MODEL_KEY_COLUMNS))
    model_summaries = {
        row.model_name: row.asDict() | asdict(models[row.model_name].card)
        for row in metrics.collect()
    }
    return metrics, model_summaries


def run_behavioural_experiment(
    flows: DataFrame,
    output: str,
    settings: Mapping[str, ModelSettings] = BEHAVIOURAL_MODELS,
) -> DataFrame:
    """Compare models trained without label-leaking features and save the ``experiment`` summary."""
    metrics, model_summaries = _run_models(
        flows, BEHAVIOURAL_FEATURES, settings, output
    )
    experiment_summary = {
        "features_used": BEHAVIOURAL_FEATURES,
        "features_removed": LEAKING_FEATURES,
        "models": model_summaries,
    }
    write_json(flows.sparkSession, experiment_summary, f"{output}/experiment")
    return metrics.withColumn("verdict", evaluation.assess_leakage())


def run_baseline_experiment(
    flows: DataFrame,
    output: str,
    settings: Mapping[str, ModelSettings] = BASELINE_MODELS,
) -> DataFrame:
    """Evaluate baselines that include the label-leaking features; save one summary per model."""
    metrics, model_summaries = _run_models(flows, REDUCED_FEATURES, settings, output)
    for name, summary in model_summaries.items():
        write_json(flows.sparkSession, summary, f"{output}/{name}")
    return metrics.drop("weak_class_count")


def train_detector(
    flows: DataFrame,
    output: str,
    settings: Mapping[str, ModelSettings] = DETECTOR_MODELS,
) -> DataFrame:
    """Fit the detector configurations and save the best on the malicious class as ``bundle``."""
    spark = flows.sparkSession
    experiment = Experiment.on(flows)
    models = experiment.fit(settings)
    test_predictions = evaluation.held_out(experiment.save_predictions(models, output))
    results = materialize(
        evaluation.select_best_detector(test_predictions).selectExpr(
            "model_name AS config_name",
            *(f"{name} AS test_{name}" for name in ("rows", "accuracy", "macro_f1")),
            *(f"malicious_{name}" for name in ("precision", "recall", "f1")),
            "chosen",
        )
    )
    performance = results.filter("chosen").drop("chosen").first().asDict()
    best_model_name = performance.pop("config_name")
    best_model_predictions = test_predictions.filter(
        F.col("model_name") == best_model_name
    )
    _write_reports(
        spark,
        output,
        test_classes=count_classes(evaluation.held_out(experiment.flows)),
        class_weights=compute_class_weights(compute_class_sizes(experiment.train)),
        classes=evaluation.build_classification_report(
            test_predictions, _MODEL_KEY_COLUMNS
        ),
        threshold_coverage=measure_coverage(best_model_predictions, _MODEL_KEY_COLUMNS),
        malicious_confidence=measure_confidence(
            best_model_predictions, _MODEL_KEY_COLUMNS
        ),
    )
    Bundle(models[best_model_name], best_model_name, performance).save(
        spark, f"{output}/bundle"
    )
    log.info("Chose the %s detector: %s", best_model_name, performance)
    return results


def train_forest_bundle(
    flows: DataFrame, path: str, settings: ModelSettings = presets.FOREST
) -> str:
    """Fit the behavioural forest on the train split and save it as a bundle at ``path``."""
    experiment = Experiment.on(flows)
    model = settings.fit(experiment.train, experiment.features)
    Bundle(model, "forest").save(flows.sparkSession, path)
    return path


def train_with_case_memory(flows: DataFrame, path: str) -> DataFrame:
    """Fit a forest with ``case_distance`` added, save it with its case memory, and predict."""
    experiment = Experiment.on(flows)
    case_memory = CaseMemory.of(experiment.train, flows, experiment.features)
    enriched_experiment = Experiment(
        materialize(case_memory.with_distance(experiment.flows)),
        [*experiment.features, "case_distance"],
    )
    model = presets.CASE_MEMORY_FOREST.fit(
        enriched_experiment.train, enriched_experiment.features
    )
    CaseMemoryBundle(case_memory, Bundle(model, "case_memory")).save(
        flows.sparkSession, path
    )
    return model.predict(enriched_experiment.flows)


def cross_validate(flows: DataFrame, output: str, num_folds: int = 5) -> DataFrame:
    """Save and return out-of-fold predictions; report per-fold metrics with their mean and std."""
    spark = flows.sparkSession
    oof_predictions = predict_out_of_fold(flows, BEHAVIOURAL_FEATURES, num_folds)
    predictions = Table(spark, f"{output}/predictions").replace(
        oof_predictions.select(
            "flow_id", "label", "fold", "predicted_class", "malicious_probability"
        )
    )
    fold_metrics = materialize(evaluation.compute_model_metrics(predictions, ["fold"]))
    summary = fold_metrics.selectExpr(
        "mean(accuracy) AS accuracy_mean",
        "std(accuracy) AS accuracy_std",
        "mean(macro_f1) AS macro_f1_mean",
        "std(macro_f1) AS macro_f1_std",
    )
    _write_reports(spark, output, folds=fold_metrics, summary=summary)
    return predictions
