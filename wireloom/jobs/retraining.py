"""Monthly walk-forward retraining: train on all earlier months, then score the current month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wireloom.functions.features import BEHAVIOURAL_FEATURES
from wireloom.functions.times import month_key
from wireloom.models.base import ModelCard
from wireloom.models.bundle import Bundle
from wireloom.models.evaluation import compute_model_metrics
from wireloom.models.presets import LIGHT_FOREST, ModelSettings
from wireloom.operators.flows import select_features
from wireloom.runtime import collect_bounded, run_concurrently, create_local_dataframe
from wireloom.schemas import to_ddl
from wireloom.sources.exports import write_report
from wireloom.sources.tables import Table

MAX_MONTHS = 10_000

MONTH_PREDICTIONS_SCHEMA = {
    "flow_id": "string",
    "month_key": "string",
    "label": "string",
    "train_rows": "bigint",
    "predicted_class": "string",
    "malicious_probability": "double",
}


def _get_months_with_history(dated_flows: DataFrame) -> list[str]:
    label_counts = collect_bounded(
        dated_flows.groupBy("month_key").agg(F.count("label")), MAX_MONTHS, "months"
    )
    first_labelled_month = min(
        (month for month, label_count in label_counts if label_count), default=None
    )
    return sorted(
        month
        for month, _ in label_counts
        if first_labelled_month and month > first_labelled_month
    )


def _compute_importance_changes(
    spark: SparkSession, model_cards: Mapping[str, ModelCard]
) -> DataFrame:
    rows = [
        (month, *pair)
        for month, card in model_cards.items()
        for pair in card.importances.items()
    ]
    previous_importance = F.lag("importance").over(
        Window.partitionBy("feature").orderBy("month_key")
    )
    importances = create_local_dataframe(
        spark, rows, "month_key string, feature string, importance double"
    )
    return importances.withColumn("change", F.col("importance") - previous_importance)


def retrain_monthly(
    flows: DataFrame,
    output: str,
    features: Sequence[str] = BEHAVIOURAL_FEATURES,
    settings: ModelSettings = LIGHT_FOREST,
) -> DataFrame:
    """Score each month with a new model trained on all earlier labelled flows.

    Each month's ``bundle`` and ``predictions`` are written to ``months/<month>``; a restart skips
    completed months. ``reports`` tracks the metrics and feature importances over time.
    """
    spark = flows.sparkSession
    dated_flows = select_features(
        flows.filter("created_at IS NOT NULL").withColumn(
            "month_key", month_key("created_at")
        ),
        features,
        keep=["flow_id", "label", "month_key"],
    )

    def run_month(month: str) -> tuple[DataFrame, ModelCard]:
        bundle_path = f"{output}/months/{month}/bundle"
        table = Table(
            spark, f"{output}/months/{month}/predictions", MONTH_PREDICTIONS_SCHEMA
        )
        if table.current():
            return table.read(), Bundle.load_card(spark, bundle_path)
        model = settings.fit(dated_flows.filter(F.col("month_key") < month), features)
        Bundle(model, f"before-{month}").save(spark, bundle_path)
        month_predictions = model.predict(
            dated_flows.filter(F.col("month_key") == month)
        )
        stored_predictions = table.replace(
            month_predictions.withColumn("train_rows", F.lit(model.card.train_rows))
        )
        return stored_predictions, model.card

    months = _get_months_with_history(dated_flows)
    results = run_concurrently(spark, *(partial(run_month, month) for month in months))
    empty_df = create_local_dataframe(spark, [], to_ddl(MONTH_PREDICTIONS_SCHEMA))
    predictions = reduce(DataFrame.union, (df for df, _ in results), empty_df)
    model_cards = {
        month: card for month, (_, card) in zip(months, results, strict=True)
    }
    run_concurrently(
        spark,
        lambda: write_report(
            compute_model_metrics(predictions, ["month_key"]),
            f"{output}/reports/scores",
        ),
        lambda: write_report(
            _compute_importance_changes(spark, model_cards),
            f"{output}/reports/importances",
        ),
    )
    return predictions
