"""Tests for reruns and crash recovery of the jobs that maintain the layer tables."""

from collections import Counter
from datetime import datetime

import pytest

from tests.helpers import SimulatedCrash, assert_same_rows, create_df, settings, stop
from wireloom import schemas
from wireloom.jobs import incremental
from wireloom.jobs.incremental import IncrementalLayers
from wireloom.jobs.layers import LayerStore, report_stored_labels
from wireloom.jobs.reviews import ReviewedFlowStore
from wireloom.operators.constraints import ConstraintViolation
from wireloom.operators.flows import build_flows
from wireloom.operators.sessions import sessionize
from wireloom.sources.datasets import load
from wireloom.sources.exports import get_latest_export_path, read_csv
from wireloom.sources.tables import read_table


def test_interrupted_rebuild_leaves_complete_layers_and_can_be_rerun(
    spark, tiny_dir, tmp_path, monkeypatch
):
    packets_df = load(spark, tiny_dir, "bronze_packets")
    layers = LayerStore(spark, str(tmp_path))
    summary_df = layers.rebuild(packets_df)
    gold_df = layers.gold.read()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(layers.gold, "replace", stop)
        layers.rebuild(packets_df.filter("ip_proto = 17"))
    assert_same_rows(layers.gold.read(), gold_df)

    assert_same_rows(layers.rebuild(packets_df), summary_df)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/gold_csv", schemas.GOLD), layers.gold.read()
    )
    for report, expected_count in {
        "handshakes": 1,
        "top_syn": 10,
        "borderline": 2,
    }.items():
        path = get_latest_export_path(spark, f"{tmp_path}/reports/{report}")
        assert spark.read.csv(path, header=True).count() == expected_count


def test_duplicate_session_ids_are_reported_and_kept_or_rejected_by_refresh_and_rebuild(
    spark, tmp_path
):
    endpoints = {"ip_src": "a", "ip_dst": "b"}
    colliding_rows = [
        endpoints | {"id": 1, "ip_proto": 0},
        endpoints | {"id": 2, "ip_proto": None},
    ]
    packets_df = create_df(spark, schemas.BRONZE, colliding_rows)
    strict_store = LayerStore(spark, str(tmp_path), shared_ids="refuse")
    sessions_df = strict_store.refresh_silver(packets_df)
    assert read_table(spark, f"{tmp_path}/shared_session_ids").collect() == [
        ("a:0-b:0-0", 2)
    ]
    for build_gold, source_df in (
        (strict_store.refresh_gold, sessions_df),
        (strict_store.rebuild, packets_df),
    ):
        with pytest.raises(ConstraintViolation, match="flow_id unique"):
            build_gold(source_df)
    assert not strict_store.gold.current()

    lenient_store = LayerStore(spark, str(tmp_path))
    refreshed_df = lenient_store.refresh_gold(sessions_df)
    lenient_store.rebuild(packets_df)
    assert refreshed_df.count() == lenient_store.gold.read().count() == 2


def test_daily_merges_match_full_rebuild_after_crashes_and_replays(
    spark, awkward_dir, tmp_path, monkeypatch
):
    packets_df = load(spark, awkward_dir, "bronze_packets")
    # The late-arriving packets for a load date have the smaller ids.
    early_df = packets_df.filter(
        "loaded_at < '2025-03-09' OR loaded_at < '2025-03-10' AND id > 5e6"
    )
    layers = IncrementalLayers(spark, str(tmp_path))
    layers.merge_daily(early_df)
    assert_same_rows(
        layers.silver.read().select(*schemas.SESSION), sessionize(early_df)
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(layers.gold, "upsert", stop)
        layers.merge_daily(packets_df)
    layers.merge_daily(packets_df)
    layers.merge_batch(early_df, layers.applied_batches()[0])
    batch_dates = [batch.split("+")[0] for batch in layers.applied_batches()]
    assert batch_dates == [
        "2025-03-08",
        "2025-03-09",
        "2025-03-09",
        "2025-03-10",
        "undated",
    ]
    assert_same_rows(
        layers.silver.read().select(*schemas.SESSION), sessionize(packets_df)
    )
    assert_same_rows(
        layers.gold.read().select(*schemas.FLOW), build_flows(sessionize(packets_df))
    )
    affected_count = sessionize(packets_df.filter("loaded_at IS NULL")).count()
    assert (
        layers.silver.read_tagged(layers.applied_batches()[-1:]).count()
        == affected_count
    )


def test_merge_partitions_packets_using_small_input_splits(
    spark, small_dir, tmp_path, monkeypatch
):
    split_counts = []
    original_stage = incremental.stage

    def count_splits(df, partition_by=()):
        if partition_by:
            split_counts.append(
                load(spark, small_dir, "bronze_packets").rdd.getNumPartitions()
            )
            stop()
        return original_stage(df)

    monkeypatch.setattr(incremental, "stage", count_splits)
    monkeypatch.setattr(incremental, "MAX_SPLIT_BYTES", 50_000)
    large_split_conf = {"spark.sql.files.maxPartitionBytes": "1g"}
    with settings(spark, large_split_conf):
        layers = IncrementalLayers(spark, str(tmp_path))
        with pytest.raises(SimulatedCrash):
            layers.merge_daily(load(spark, small_dir, "bronze_packets"))
        assert (
            split_counts[0] > 4
            and {key: spark.conf.get(key) for key in large_split_conf}
            == large_split_conf
        )


def test_merging_reviews_is_order_independent_and_idempotent(
    spark, small_dir, tmp_path
):
    flows_df, reviews_df, classes_df = (
        load(spark, small_dir, name)
        for name in ("flow_features", "analyst_reviews", "verdict_classes")
    )
    single_batch_store = ReviewedFlowStore(spark, str(tmp_path / "once"))
    expected_df = single_batch_store.merge(flows_df, reviews_df, classes_df)
    incremental_store = ReviewedFlowStore(spark, str(tmp_path / "steps"))
    for predicate in ("review_id % 2 = 0", "review_id % 2 = 1", "true"):
        merged_df = incremental_store.merge(
            flows_df, reviews_df.filter(predicate), classes_df
        )

    assert_same_rows(merged_df, expected_df)
    assert_same_rows(
        merged_df.select("flow_id", *schemas.FEATURES),
        flows_df.drop("label", "created_at"),
    )
    assert (
        incremental_store.flows.read_tagged(
            [incremental_store.flows.history()[-1].tag]
        ).count()
        == 0
    )
    assert_same_rows(
        incremental_store.unusable.read(), single_batch_store.unusable.read()
    )
    reasons = {row.reason for row in incremental_store.unusable.read().collect()}
    assert reasons == {"unknown_flow", "unknown_verdict", "missing_verdict"}


def test_class_reports_reflect_reviewed_labels(spark, tiny_dir, tmp_path):
    sessions_df = load(spark, tiny_dir, "session_archive")
    output_dir = str(tmp_path)
    gold_df = LayerStore(spark, output_dir).refresh_gold(sessions_df)
    review = {
        "review_id": 1,
        "flow_id": gold_df.filter("label = 'benign'").first().flow_id,
        "verdict": "scan",
        "reviewed_at": datetime(2025, 8, 1),
    }
    reviewed_df = ReviewedFlowStore(spark, output_dir).merge(
        gold_df,
        create_df(spark, schemas.REVIEWS, [review]),
        load(spark, tiny_dir, "verdict_classes"),
    )
    expected = Counter(dict(gold_df.groupBy("label").count().collect()))
    expected.update(benign=-1, malicious=1)

    summary_df = report_stored_labels(sessions_df, reviewed_df, output_dir)
    assert dict(summary_df.select("label", "sessions").collect()) == expected
    borderline_row = spark.read.csv(
        f"{output_dir}/borderline/current", header=True
    ).first()
    assert borderline_row[:2] == ("benign_stats", str(expected["benign"]))
