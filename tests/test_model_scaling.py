"""Tests that training and search avoid unnecessary memory use, data transfer and recomputation."""

import pickle
import threading
import time
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier

from tests.helpers import assert_same_rows
from wireloom.jobs import training
from wireloom.models import boosting, presets
from wireloom.models.base import TrainingSet
from wireloom.models.ensembles import self_train


def create_flows_df(spark, num_rows, cardinality):
    """Create flows with one feature of the given cardinality that determines a binary label."""
    return spark.range(num_rows).selectExpr(
        "string(id) AS flow_id",
        f"id % {cardinality} AS x",
        f"string(2 * x < {cardinality}) AS label",
    )


def test_boosting_deduplicates_identical_flows(spark):
    training_set = TrainingSet.of(create_flows_df(spark, 30_000, 10), ["x"], None)
    blocks = presets.BOOSTED._blocks(training_set, [list(range(10))]).collect()
    assert sum(len(block.labels) for block in blocks) == 10
    assert sum(len(block.draws) + block.held_out.sum() for block in blocks) == 30_000


def test_models_are_fitted_sequentially_on_large_tables(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    events = []

    def fake_fit(*_):
        events.append("start")
        time.sleep(0.5)
        events.append("end")

    flows = spark.range(200_000).selectExpr("'train' AS split_name")
    training.Experiment(flows, []).fit(
        dict.fromkeys("ab", SimpleNamespace(fit=fake_fit))
    )
    assert events == ["start", "end"] * 2


def test_boosting_collects_splits_instead_of_histograms(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 1000)
    result_sizes = []
    original_total = boosting._TrainingState.total

    def record_result_size(state, request):
        result = original_total(state, request)
        result_sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(boosting._TrainingState, "total", record_result_size)
    replace(presets.BOOSTED, max_rounds=3, max_depth=3).fit(
        create_flows_df(spark, 2000, 500), ["x"]
    )
    assert max(result_sizes) < 2000


def test_subforests_fit_sequentially_with_same_result_when_cores_are_saturated(
    spark, monkeypatch
):
    settings = replace(
        presets.FOREST, trees=4, trees_per_grove=2, max_depth=3, rows_per_task=100
    )
    flows = create_flows_df(spark, 500, 50).selectExpr("*", "hash(flow_id) AS y")
    expected = settings.fit(flows, ["x", "y"]).nodes
    lock = threading.Lock()
    original_fit = RandomForestClassifier.fit

    def fit_with_lock(*args):
        assert lock.acquire(blocking=False)
        subforest = original_fit(*args)
        lock.release()
        return subforest

    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(RandomForestClassifier, "fit", fit_with_lock)
    assert_same_rows(settings.fit(flows, ["x", "y"]).nodes, expected)


def test_self_training_disables_node_id_cache_with_many_rows_per_core(
    spark, monkeypatch
):
    cache_flags = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda estimator, df: cache_flags.append(estimator.getCacheNodeIds())
        or original_fit(estimator, df),
    )
    flows = create_flows_df(spark, 510, 2).selectExpr(
        "flow_id", "x", "if(int(flow_id) < 500, label, NULL) AS label"
    )
    pseudo_labels = self_train(
        flows, ["x"], replace(presets.SELF_TRAINING, rows_per_task=100)
    )
    assert pseudo_labels.filter("round_no = 1").count() == 10 and cache_flags == [False]


def test_self_training_scores_only_unlabelled_flows(spark):
    row_counts = []

    def fake_fit(labelled_df, _):
        def fake_predict(unlabelled_df):
            row_counts.append((labelled_df.count(), unlabelled_df.count()))
            probabilities_expr = f"map('a', if(x <= {min(len(row_counts), 2)}, 0.9D, 0.5D)) AS all_probabilities"
            return unlabelled_df.selectExpr(
                "*", "'a' AS predicted_class", probabilities_expr
            )

        return SimpleNamespace(predict=fake_predict)

    flows = create_flows_df(spark, 40, 4).selectExpr(
        "flow_id", "x", "if(x = 0, 'a', NULL) AS label"
    )
    pseudo_labels = self_train(flows, ["x"], SimpleNamespace(fit=fake_fit)).collect()
    expected = {1: ("a", 0.9, 1), 2: ("a", 0.9, 2), 3: (None, None, None)}
    assert len(pseudo_labels) == 30 and all(
        row[1:] == expected[int(row.flow_id) % 4] for row in pseudo_labels
    )
    assert row_counts == [(10, 30), (20, 20), (30, 10)]
