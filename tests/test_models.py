"""Tests for data splits, random forest and gradient boosting classifiers, and clustering."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.helpers import index_by_key, load_standardized_features
from wireloom.functions.features import BEHAVIOURAL_FEATURES
from wireloom.models import boosting, presets, splits
from wireloom.plans import learning
from wireloom.runtime import create_local_dataframe
from wireloom.sources.datasets import load

FAST_MODEL_SETTINGS = {
    "forest": replace(presets.FOREST, trees=60, max_depth=4),
    "boosted": replace(presets.BOOSTED, max_rounds=8, max_depth=3, rate=0.5),
}
parametrize_models = pytest.mark.parametrize(
    "settings", FAST_MODEL_SETTINGS.values(), ids=FAST_MODEL_SETTINGS
)


def create_labelled_flows(spark, label_expr, size=3000):
    """Create flows with two uniform features and a constant one, labelled by a SQL expression."""
    return spark.range(size).selectExpr(
        "string(id) AS flow_id",
        "pmod(hash(id, 1), 100) AS x",
        "pmod(hash(id, 2), 100) AS y",
        "1 AS constant",
        f"{label_expr} AS label",
    )


def test_train_test_split_is_order_independent_and_unbiased(spark, monkeypatch):
    flows = create_labelled_flows(spark, "if(x < 10, 'rare', 'common')", 50_001)
    split = splits.split_train_test(flows)
    monkeypatch.setattr(splits, "_ROWS_PER_BUCKET", 3)
    shuffled_split = splits.split_train_test(flows.repartition(5, "y"))
    assert split.exceptAll(shuffled_split).isEmpty()
    agg_exprs = ["count(*)", "avg(y)", "avg(int(flow_id))"]
    test_stats = split.where("split_name = 'test'").selectExpr(*agg_exprs)
    assert test_stats.first()[0] == 10_001
    assert test_stats.first()[1:] == pytest.approx((49.5, 25_000), rel=0.03)


def test_fold_sizes_differ_by_at_most_one_per_class(spark, awkward_dir):
    flows = load(spark, awkward_dir, "flow_features").select("flow_id", "label")
    folds = splits.assign_folds(flows, 5).toPandas()
    fold_sizes = pd.crosstab(folds.label, folds.fold)
    assert (
        list(fold_sizes.columns) == [1, 2, 3, 4, 5]
        and (np.ptp(fold_sizes, axis=1) <= 1).all()
    )
    assert len(folds) == folds.flow_id.nunique() == splits.labelled(flows).count()


@parametrize_models
def test_nulls_are_predictive_and_unused_feature_has_zero_importance(spark, settings):
    flows = create_labelled_flows(spark, "if(x < 30, 'a', 'b')").withColumn(
        "y", F.expr("if(x < 30, NULL, -y)")
    )
    model = settings.fit(flows, ["constant", "y"])
    assert model.predict(flows).where("predicted_class = label").count() == 3000
    assert model.card.importances == {"y": 1, "constant": 0}


@parametrize_models
def test_model_trains_on_single_flow(spark, settings):
    flows = create_labelled_flows(spark, "'benign'", size=1)
    (row,) = settings.fit(flows, ["x", "y"]).predict(flows).collect()
    assert (row.all_probabilities, row.malicious_probability) == ({"benign": 1}, 0)


@parametrize_models
def test_model_is_independent_of_partitioning_and_parallelism(
    spark, monkeypatch, settings
):
    flows = create_labelled_flows(spark, "string((x + y + pmod(hash(id), 40)) DIV 80)")
    flows = flows.withColumn("x", F.expr("x + xxhash64(flow_id) / 1e19"))
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 100)

    def fit_predict(cores, partitions):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = settings.fit(flows.repartition(partitions), ["x", "y"])
        return index_by_key(model.predict(flows), "flow_id")

    assert fit_predict(cores=2, partitions=2) == fit_predict(cores=8, partitions=5)


def test_flattened_forest_matches_mllib_probabilities(spark, monkeypatch):
    mllib_models = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: mllib_models.append(original_fit(*args)) or mllib_models[0],
    )
    flows = create_labelled_flows(spark, "string((x + y + pmod(hash(id), 40)) DIV 80)")
    for row in presets.LIGHT_FOREST.fit(flows, ["x", "y"]).predict(flows).take(100):
        expected = mllib_models[0].predictProbability(Vectors.dense(row.x, row.y))
        assert [
            probability for _, probability in sorted(row.all_probabilities.items())
        ] == pytest.approx(expected)


def test_boosting_round_subsamples_individual_flows_once_for_all_levels(
    spark, monkeypatch
):
    flows = create_labelled_flows(spark, "if(id % 2 = 0, 'a', 'b')", 1000)
    settings = replace(
        FAST_MODEL_SETTINGS["boosted"], max_rounds=4, rate=0, held_out_share=0
    )
    sample_sizes = {}
    original_deepen = boosting.BoostingSettings._deepen

    def record_sample_size(self, trees, histogram):
        # At p = 0.5, each sampled flow contributes a Hessian of 0.5 for each of the two classes.
        sample_sizes.setdefault(trees.multiplier, []).append(histogram[..., 1].sum())
        return original_deepen(self, trees, histogram)

    monkeypatch.setattr(boosting.BoostingSettings, "_deepen", record_sample_size)
    settings.fit(flows, ["constant"])
    assert all(
        sizes == sizes[:1] * 3 and 750 < sizes[0] < 850
        for sizes in sample_sizes.values()
    )
    assert (
        len(sample_sizes) == 4
        and len({sizes[0] for sizes in sample_sizes.values()}) > 1
    )


def test_any_improvement_resets_early_stopping_patience(spark):
    settings = replace(
        FAST_MODEL_SETTINGS["boosted"], max_rounds=6, rate=1e-5, patience=2
    )
    assert (
        settings.fit(
            create_labelled_flows(spark, "string(x DIV 50)"), ["x"]
        ).card.rounds_used
        == 6
    )


def test_first_boosting_round_matches_newton_step(spark):
    flows = create_labelled_flows(spark, "if(id < 100, 'a', 'b')", 400).withColumn(
        "x", F.expr("label = 'a'")
    )
    settings = replace(
        FAST_MODEL_SETTINGS["boosted"],
        max_rounds=1,
        row_share=1,
        held_out_share=0,
        l1=0,
    )
    predictions = settings.fit(flows, ["x"]).predict(flows)
    for label, num_rows in {"a": 100, "b": 300}.items():
        step = settings.rate * (num_rows / 2) / (num_rows / 2 + settings.l2)
        probability = (
            predictions.where(F.col("label") == label).first().all_probabilities[label]
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-2 * step)))


def test_boosting_stops_early_on_noise_but_not_on_signal(spark):
    settings = replace(presets.BOOSTED, max_rounds=35, max_depth=3, patience=5)
    noise_model = settings.fit(
        create_labelled_flows(spark, "string(pmod(hash(id, 3), 3))"), ["x", "y"]
    )
    signal_model = settings.fit(
        create_labelled_flows(spark, "string((x + y) DIV 70)"), ["x", "y"]
    )
    assert noise_model.card.rounds_used < 15 and signal_model.card.rounds_used == 35


def test_boosting_recovers_from_cache_loss_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    flows = create_labelled_flows(spark, "string((x + y) DIV 70)")
    expected = (
        FAST_MODEL_SETTINGS["boosted"]
        .fit(flows, ["x", "y"])
        .predict(flows)
        .orderBy("flow_id")
        .collect()
    )
    original_total = boosting._TrainingState.total

    def aggregate_and_evict_cache(state, request):
        result = original_total(state, request)
        block_manager_master = (
            spark.sparkContext._jsc.sc().env().blockManager().master()
        )
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        return result

    monkeypatch.setattr(boosting._TrainingState, "total", aggregate_and_evict_cache)
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(boosting, "_CACHES_PER_CHECKPOINT", 2)
    actual = (
        FAST_MODEL_SETTINGS["boosted"]
        .fit(flows, ["x", "y"])
        .predict(flows)
        .orderBy("flow_id")
        .collect()
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.all_probabilities == pytest.approx(
            expected_row.all_probabilities, abs=1e-4
        )


def test_clusters_are_converged_and_compact(spark, small_dir):
    features = load_standardized_features(small_dir, BEHAVIOURAL_FEATURES)
    result = (
        learning.flow_behaviour_clusters(spark, small_dir)
        .toPandas()
        .set_index("flow_id")
    )
    result = result.loc[features.index]
    centroids = features.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(features)), centroids.index.get_indexer(result.cluster_id)
    ]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-8)
    assert (
        result.cluster_size == result.groupby("cluster_id").distance.transform("size")
    ).all()
    assert (
        set(centroids.index) <= set(range(8))
        and (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    )
    assert (assigned_distances**2).sum() <= 0.65 * (features.to_numpy() ** 2).sum()
