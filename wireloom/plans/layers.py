"""Queries that build, merge, export and validate the layer tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wireloom.jobs.incremental import LABEL_HISTORY_SCHEMA, IncrementalLayers
from wireloom.jobs.layers import (
    LayerStore,
    export_gold,
    report_stored_labels,
    store_evidence,
)
from wireloom.operators import constraints
from wireloom.operators.flows import with_stored_label
from wireloom.operators.session_reports import summarize_services
from wireloom.runtime import new_workspace
from wireloom.sources.datasets import load

_LAYER_CONSTRAINTS = {
    "bronze_packets": constraints.BRONZE_CONSTRAINTS,
    "session_archive": constraints.SILVER_CONSTRAINTS,
    "flow_features": constraints.GOLD_CONSTRAINTS,
    "anomaly_findings": constraints.ANOMALY_CONSTRAINTS,
}


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize packets into a new silver layer and return its bidirectional sessions."""
    store = LayerStore(spark, new_workspace(spark, "silver"))
    return store.refresh_silver(load(spark, data_dir, "bronze_packets")).drop(
        "created_at"
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a new gold layer with each archived session's 18 features and rule label."""
    store = LayerStore(spark, new_workspace(spark, "gold"), shared_ids="refuse")
    return store.refresh_gold(load(spark, data_dir, "session_archive")).drop(
        "created_at"
    )


def layers_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the packets and summarize traffic per class."""
    store = LayerStore(spark, new_workspace(spark, "layers"))
    return store.rebuild(load(spark, data_dir, "bronze_packets")).drop("severity_order")


def incremental_gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge packets in daily increments and return each flow with its label history."""
    layers = IncrementalLayers(spark, new_workspace(spark, "incremental"))
    layers.merge_daily(load(spark, data_dir, "bronze_packets"))
    return layers.gold.read().select(
        "flow_id",
        "protocol",
        "packet_count",
        "duration",
        "ttl_std",
        "label",
        *LABEL_HISTORY_SCHEMA,
    )


def service_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join silver sessions to stored gold labels and report the class distribution per service."""
    sessions = load(spark, data_dir, "session_archive")
    flows = LayerStore(spark, new_workspace(spark, "gold")).refresh_gold(sessions)
    return summarize_services(with_stored_label(sessions, flows))


def stored_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions by their stored gold label, without reapplying the label rules."""
    sessions, flows = (
        load(spark, data_dir, name) for name in ("session_archive", "archive_labels")
    )
    return report_stored_labels(sessions, flows, new_workspace(spark, "stored-labels"))


def malicious_packet_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packets of each malicious session with their order and direction."""
    packets = load(spark, data_dir, "bronze_packets")
    return store_evidence(packets, new_workspace(spark, "evidence")).select(
        *("id", "session_id", "protocol", "rule_no", "packet_no", "from_initiator"),
        *("frame_time_epoch", "gap_seconds", "frame_len", "tcp_flags"),
    )


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold as full and reduced CSV, then read back and return the reduced export."""
    return export_gold(
        load(spark, data_dir, "flow_features"), new_workspace(spark, "gold-csv")
    )


def layer_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, not-null and allowed-value constraint violations for the four layer tables."""
    results = (
        constraints.check_constraints(load(spark, data_dir, table), table, rules)
        for table, rules in _LAYER_CONSTRAINTS.items()
    )
    return reduce(DataFrame.union, results)
