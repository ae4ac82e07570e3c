"""Tests that a forest trains on every flow of a large table via far fewer, weighted rows."""

from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier

from tests.helpers import assert_same_rows
from wireloom.jobs.scoring import score_table
from wireloom.models import forest, presets
from wireloom.models.base import TrainingSet
from wireloom.models.ensembles import self_train
from wireloom.models.forest_bins import MISSING_SENTINEL, aggregate_binned_rows

SMALL_FOREST = replace(presets.FOREST, trees=4, trees_per_grove=2, max_depth=3)


@pytest.fixture
def fitted_on(monkeypatch):
    """Treat every table as large and record each sub-forest's input row count and total weight."""
    fit_calls = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        fit_calls.append(tuple(df.selectExpr("count(*)", "round(sum(weight))").first()))
        return original_fit(estimator, df)

    monkeypatch.setattr(forest, "_MAX_UNMERGED_FLOWS", 0)
    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    return fit_calls


@pytest.fixture
def flows(spark):
    """Return flows in three classes, determined by one feature with five values, including null."""
    return spark.range(3000, numPartitions=2).selectExpr(
        "string(id) AS flow_id",
        "nullif(id % 5, 0) * 1000D - 2500 AS x",
        "CASE WHEN x < 0 THEN 'benign' WHEN x > 0 THEN 'malicious' ELSE 'background' END AS label",
    )


def test_aggregates_flows_with_identical_bins_and_preserves_total_weight(
    flows, fitted_on
):
    model = SMALL_FOREST.fit(flows, ["x"])
    assert fitted_on == [(100, 3000)] * 2
    assert model.predict(flows).filter("predicted_class = label").count() == 3000


def test_rare_flows_are_not_aggregated_and_bins_are_right_inclusive(flows):
    training_set = TrainingSet.of(flows.filter("int(flow_id) < 5"), ["x"], None)
    aggregated_rows = (
        aggregate_binned_rows(training_set, [[MISSING_SENTINEL, -500.0]], 20)
        .select("x", "weight")
        .collect()
    )
    assert sorted(aggregated_rows) == [(1, 1), (2, 1), (2, 1), (3, 1), (3, 1)]


def test_forest_on_aggregated_rows_is_independent_of_parallelism(
    flows, fitted_on, monkeypatch
):
    flows = flows.selectExpr("*", "hash(flow_id) AS y", "double(NULL) AS absent")
    estimator = replace(SMALL_FOREST, trees=2, rows_per_task=1000)

    def fit_nodes(cores, partitions):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        return estimator.fit(flows.repartition(partitions), ["x", "y", "absent"]).nodes

    assert_same_rows(fit_nodes(cores=1, partitions=2), fit_nodes(cores=8, partitions=5))


def test_self_training_fits_on_aggregated_rows(flows, fitted_on):
    partially_labelled_df = flows.selectExpr(
        "flow_id", "x", "if(int(flow_id) < 2500, label, NULL) AS label"
    )
    result_df = self_train(partially_labelled_df, ["x"]).join(flows, "flow_id")
    assert result_df.filter("pseudo_label = label AND round_no = 1").count() == 500
    assert fitted_on == [(100, 2500)]
