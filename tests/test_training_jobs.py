"""Tests for the training and scoring jobs, using production settings and held-out flows."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    index_by_key,
    to_records,
    stop,
)
from wireloom import schemas
from wireloom.functions.features import BEHAVIOURAL_FEATURES, LEAKING_FEATURES
from wireloom.jobs import scoring, training
from wireloom.jobs.learning_loop import Evidence, LearningLoop
from wireloom.jobs.retraining import retrain_monthly
from wireloom.models import presets
from wireloom.models.ensembles import self_train
from wireloom.models.forest import ForestSettings
from wireloom.plans import learning
from wireloom.sources.datasets import load, load_captures
from wireloom.sources.exports import get_latest_export_path, read_json
from wireloom.sources.tables import read_table


@pytest.fixture(scope="module")
def flows(spark, small_dir):
    return load(spark, small_dir, "flow_features")


@pytest.fixture(scope="module")
def detector(flows, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("detector"))
    return (
        index_by_key(training.train_detector(flows, output_dir), "config_name"),
        output_dir,
    )


def accuracy(predictions, column="predicted_class"):
    return predictions.agg(
        F.avg((F.col(column) == F.col("label")).cast("int"))
    ).first()[0]


def report(spark, output_dir, name):
    path = get_latest_export_path(spark, f"{output_dir}/reports/{name}")
    return spark.read.csv(path, header=True, inferSchema=True).toPandas()


def test_behavioural_experiment_metrics_match_saved_outputs(spark, flows, tmp_path):
    results = index_by_key(
        training.run_behavioural_experiment(flows, str(tmp_path)), "model_name"
    )
    metadata = read_json(spark, f"{tmp_path}/experiment")
    saved_df = read_table(spark, f"{tmp_path}/predictions").where("split_name = 'test'")
    assert results.keys() == {"forest", "boosted"}
    assert metadata["features_removed"] == list(LEAKING_FEATURES)
    for name, row in results.items():
        assert row["test_accuracy"] >= 0.8 and row["test_macro_f1"] >= 0.7
        model_df = saved_df.where(F.col("model_name") == name)
        assert row["test_accuracy"] == pytest.approx(accuracy(model_df))
        confusion = pd.crosstab(
            *model_df.select("label", "predicted_class").toPandas().to_numpy().T
        )
        f1 = (
            2
            * confusion.to_numpy().diagonal()
            / (confusion.sum(axis=0) + confusion.sum(axis=1))
        )
        assert row["weak_class_count"] == (f1 < 0.85).sum()
        importances = metadata["models"][name]["importances"]
        assert sum(importances.values()) == pytest.approx(1)
        assert list(importances.values()) == sorted(importances.values(), reverse=True)
        assert importances["log_packet_count"] > importances["is_burst"]
    assert (
        accuracy(saved_df.where("model_name = 'forest' AND label = 'malicious'"))
        >= 0.75
    )


def test_flag_features_leak_label(spark, flows, tmp_path):
    results = to_records(training.run_baseline_experiment(flows, str(tmp_path)))
    assert len(results) == 2
    for row in results:
        metadata = read_json(spark, f"{tmp_path}/{row['model_name']}")
        assert metadata["test_accuracy"] == row["test_accuracy"] >= 0.93
        assert len(metadata["importances"]) == 12 and metadata["fit_seconds"] > 0


def test_held_out_flows_do_not_affect_training(flows):
    experiment = training.Experiment.on(flows)
    corrupted_duration = F.expr("if(split_name = 'test', 7, duration)")
    corrupted_df = experiment.flows.withColumn("duration", corrupted_duration)
    corrupted_experiment = training.Experiment.on(corrupted_df.drop("split_name"))
    model = presets.LIGHT_FOREST.fit(experiment.train, experiment.features)
    refit_model = presets.LIGHT_FOREST.fit(
        corrupted_experiment.train, corrupted_experiment.features
    )
    assert model.card.importances == pytest.approx(
        refit_model.card.importances, rel=1e-12
    )


def test_every_flow_is_scored(flows, detector, tmp_path):
    scored_df = scoring.score_table(flows, f"{detector[1]}/bundle", str(tmp_path))
    assert scored_df.dropna().count() == flows.count()
    assert accuracy(scored_df.join(flows, "flow_id")) >= 0.8


def test_captures_are_scored_independently_and_copies_match(
    spark, small_dir, detector, tmp_path
):
    captures = load_captures(spark, small_dir)
    copies = captures.withColumn("file_path", F.concat(F.lit("copy of "), "file_path"))
    verdicts_df = scoring.judge_captures(
        captures.union(copies), f"{detector[1]}/bundle", str(tmp_path)
    )
    verdicts = verdicts_df.toPandas().set_index("file_path")
    for path in verdicts.index[~verdicts.index.str.startswith("copy")]:
        assert verdicts.loc[path].equals(verdicts.loc[f"copy of {path}"])
    assert (verdicts.recommendation.isna() == (verdicts.flows == 0)).all()
    assert not verdicts.ok.all() and verdicts.flows[~verdicts.ok].sum() == 0
    assert (
        0.5 <= verdicts.predicted_malicious.sum() / verdicts.rule_malicious.sum() <= 3
    )


def test_cross_validation_meets_accuracy_threshold_on_every_fold(
    spark, flows, tmp_path
):
    predictions = training.cross_validate(flows, str(tmp_path))
    assert (
        len(index_by_key(predictions, "flow_id"))
        == flows.where("label IS NOT NULL").count()
    )
    folds = report(spark, tmp_path, "folds")
    assert len(folds) == 5 and folds.accuracy.min() >= 0.8
    assert report(spark, tmp_path, "summary").accuracy_std[0] == pytest.approx(
        folds.accuracy.std()
    )


def test_stacking_accuracy_is_comparable_to_base_forest(spark, small_dir):
    test_df = learning.stacked_ensemble(spark, small_dir).where("split_name = 'test'")
    assert accuracy(test_df) >= max(0.8, accuracy(test_df, "forest_class") - 0.03)


def test_self_training_recovers_masked_labels(flows):
    masked_df = flows.withColumn(
        "label", F.expr("if(pmod(hash(flow_id), 5) = 0, NULL, label)")
    )
    result = self_train(masked_df, BEHAVIOURAL_FEATURES)
    accepted_df = result.where("probability >= 0.9 AND round_no BETWEEN 1 AND 5")
    assert result.count() == masked_df.where("label IS NULL").count()
    assert (
        accepted_df.count() == result.dropna(thresh=2).count() >= 0.3 * result.count()
    )
    assert accuracy(accepted_df.join(flows, "flow_id"), "pseudo_label") >= 0.85


def test_retraining_uses_prior_months_and_skips_completed_ones(
    spark, flows, tmp_path, monkeypatch
):
    predictions = retrain_monthly(flows, str(tmp_path))
    flows_pdf = flows.select("label", "created_at").toPandas()
    monthly_counts = flows_pdf.groupby(
        flows_pdf.created_at.dt.strftime("%Y-%m")
    ).label.count()
    expected = monthly_counts.cumsum().shift().dropna().to_dict()
    assert (
        dict(predictions.select("month_key", "train_rows").distinct().collect())
        == expected
    )
    assert accuracy(predictions) >= 0.75
    assert report(spark, tmp_path, "importances").change.count() == 7 * (
        len(expected) - 1
    )

    monkeypatch.setattr(ForestSettings, "fit", stop)
    assert_same_rows(retrain_monthly(flows, str(tmp_path)), predictions)


def test_learning_loop_resumes_and_retrains_on_reviews(
    spark, small_dir, tmp_path, monkeypatch
):
    captures = load_captures(spark, small_dir)
    table_names = ("flow_features", "analyst_reviews", "verdict_classes")
    inputs = Evidence(captures, *(load(spark, small_dir, name) for name in table_names))
    initial_captures = captures.where("file_path LIKE 'data/raw/%'")
    loop = LearningLoop(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loop.scores, "append", stop)
        loop.run_cycle(inputs._replace(captures=initial_captures))
    loop.run_cycle(inputs)
    loop.run_cycle(inputs)

    queued_flow_id = loop.queue.read().where("queue_position = 1").first().flow_id
    review = {"review_id": -1, "flow_id": queued_flow_id, "verdict": "scan"}
    review = create_df(
        spark, schemas.REVIEWS, [review | {"reviewed_at": pd.Timestamp("2025-08-01")}]
    )
    loop.run_cycle(inputs._replace(reviews=inputs.reviews.union(review)))

    first, second, third = loop.cycles.read().orderBy("cycle_no").collect()
    assert (first.files, first.files + second.files) == (
        initial_captures.count(),
        captures.count(),
    )
    assert (
        loop.scores.read().count()
        == loop.flows.read().count()
        == first.flows + second.flows
    )
    assert [cycle.model_cycle for cycle in (first, second, third)] == [1, 1, 3]
    assert (third.files, third.reviewed_flows - second.reviewed_flows) == (0, 1)
    assert third.queued_flows == second.queued_flows - 1 and third.test_accuracy >= 0.8


def test_weekly_replay_records_drift_and_retrains_on_changed_features(
    spark, tiny_dir, tmp_path
):
    table_names = ("flow_features", "capture_reviews", "verdict_classes")
    inputs = Evidence(
        load_captures(spark, tiny_dir), *(load(spark, tiny_dir, t) for t in table_names)
    )
    loop = LearningLoop(spark, str(tmp_path))
    cycles = loop.replay_weekly(inputs).orderBy("cycle_no").collect()

    weeks = (
        inputs.captures.select("modified_at").toPandas().modified_at.dt.to_period("W")
    )
    assert [cycle.files for cycle in cycles] == list(weeks.value_counts().sort_index())
    assert (
        loop.replay_weekly(inputs).count() == len(cycles)
        and cycles[-1].reviewed_flows > 0
    )
    drift = loop.drift.read_tagged(["cycle-1"]).toPandas()
    assert sorted(drift.feature) == sorted(BEHAVIOURAL_FEATURES)
    assert set(drift.flows) == {cycles[0].flows} and cycles[0].flows < 200
    assert (cycles[0].max_psi, cycles[0].drifted_features) == (
        drift.psi.max(),
        drift.drifted.sum(),
    )

    modified_history = inputs.history.withColumn("duration", 2 * F.col("duration"))
    loop.run_cycle(inputs._replace(history=modified_history))
    assert loop.cycles.read().agg(F.max("model_cycle")).first()[0] == len(cycles) + 1
