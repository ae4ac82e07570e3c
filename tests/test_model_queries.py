"""Tests for the built-in classifier training queries on the sample data."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import to_records, load_standardized_features
from wireloom.functions.features import BEHAVIOURAL_FEATURES
from wireloom.jobs.training import train_with_case_memory
from wireloom.plans import learning, streams
from wireloom.sources.datasets import load


def index_by_flow_id(df):
    pdf = pd.DataFrame(to_records(df)).set_index("flow_id", verify_integrity=True)
    for probabilities, predicted_class in zip(
        pdf.get("all_probabilities", []), pdf.predicted_class
    ):
        assert sum(probabilities.values()) == pytest.approx(1)
        assert predicted_class == max(sorted(probabilities), key=probabilities.get)
    return pdf.sort_index()


def assert_learned(predictions, split, malicious_recall):
    assert predictions[["label", "split_name"]].equals(split[["label", "split_name"]])
    test_set = predictions[predictions.split_name == "test"]
    is_correct = test_set.predicted_class == test_set.label
    assert (
        is_correct.mean() >= 0.8
        and is_correct[test_set.label == "malicious"].mean() >= malicious_recall
    )
    assert set(predictions.predicted_class) == set(predictions.label)


@pytest.fixture(scope="module")
def split(spark, small_dir):
    return (
        learning.stratified_split(spark, small_dir)
        .toPandas()
        .set_index("flow_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def forest(spark, small_dir):
    return index_by_flow_id(learning.forest_predictions(spark, small_dir))


@pytest.fixture(scope="module")
def scores(spark, small_dir):
    return index_by_flow_id(learning.score_flows(spark, small_dir))


def test_forest_predictions(forest, split):
    assert_learned(forest, split, malicious_recall=0.75)


def test_boosted_predictions(spark, small_dir, split):
    assert_learned(
        index_by_flow_id(learning.boosted_predictions(spark, small_dir)), split, 0
    )


def test_feature_importance(spark, small_dir):
    importances = learning.feature_importance(spark, small_dir).toPandas()
    assert set(importances.model_name) == {"forest", "boosted"}
    for _, model_pdf in importances.groupby("model_name"):
        model_pdf = model_pdf.sort_values(
            ["importance", "feature"], ascending=[False, True]
        ).set_index("feature")
        assert set(model_pdf.index) == set(BEHAVIOURAL_FEATURES)
        assert list(model_pdf.importance_rank) == list(range(1, 8))
        assert (
            model_pdf.importance.sum() == pytest.approx(1)
            and model_pdf.importance.min() >= 0
        )
        assert model_pdf.importance.log_packet_count > model_pdf.importance.is_burst


def test_stream_flow_scoring_matches_batch_scoring(spark, small_dir, scores):
    stream_scores = index_by_flow_id(streams.stream_flow_scoring(spark, small_dir))
    assert stream_scores.equals(scores.drop(columns="all_probabilities"))


def test_case_memory_predictions(spark, small_dir, split):
    predictions = index_by_flow_id(learning.case_memory_predictions(spark, small_dir))
    assert_learned(predictions, split, malicious_recall=0.75)

    features = (
        load_standardized_features(small_dir, BEHAVIOURAL_FEATURES)
        .loc[split.index]
        .to_numpy()
    )
    case_indices = np.flatnonzero(
        (split.label == "malicious") & (split.split_name == "train")
    )
    distances = np.linalg.norm(features[:, None] - features[case_indices], axis=2)
    distances[case_indices, np.arange(len(case_indices))] = np.inf
    exact_distances = np.sort(distances, axis=1)[:, :3].mean(axis=1)
    assert predictions.case_distance.between(
        exact_distances - 1e-9, 1.1 * exact_distances + 1e-9
    ).all()
