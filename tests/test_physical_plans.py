"""Tests that physical plans for large tables have few shuffles, pruned scans and no Python UDFs."""

import re

import pytest

from wireloom.operators.flows import build_flows
from wireloom.operators.sessions import sessionize
from wireloom.plans.catalog import QUERIES
from wireloom.sources.datasets import load


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_building_flows_uses_single_shuffle_with_partial_aggregation(
    spark, tiny_dir, explain
):
    plan = explain(build_flows(sessionize(load(spark, tiny_dir, "bronze_packets"))))
    assert (
        count_shuffles(plan) == 1 and "partial_count" in plan and "Python" not in plan
    )
    assert "IsNotNull(ip_src), IsNotNull(ip_dst)" in plan and "tcp_seq" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "label_rule_trace",
        "risk_tiers",
        "verdict_overrides",
        "standardize_features",
        "pca_anomaly_scores",
        "training_matrix",
        "top_syn_sessions",
    ],
)
def test_large_table_is_not_shuffled(spark, tiny_dir, explain, name):
    plan = explain(QUERIES[name](spark, tiny_dir))
    assert count_shuffles(plan) == 0
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_evaluation_pushes_down_test_filter_and_prunes_columns(
    spark, tiny_dir, explain
):
    plan = explain(QUERIES["class_report"](spark, tiny_dir))
    assert plan.count("ReadSchema") == 1
    assert "EqualTo(split_name,test)" in plan and "flow_id" not in plan
