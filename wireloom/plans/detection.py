"""Queries on hosts, findings and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.jobs.findings import AnomalyStore
from wireloom.operators import hosts, incidents
from wireloom.operators.findings import get_current_findings, add_session_context
from wireloom.operators.flows import with_label
from wireloom.runtime import new_workspace
from wireloom.sources.datasets import load


def _load_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(load(spark, data_dir, "session_archive"))


def _load_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_findings(load(spark, data_dir, "anomaly_findings"))


def host_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's outbound and inbound traffic and how much of it is malicious."""
    return hosts.profile_hosts(_load_labelled_sessions(spark, data_dir))


def scan_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that scan many ports or hosts within an hour."""
    return hosts.find_scans(load(spark, data_dir, "session_archive"))


def beacon_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that contact a service at near-constant intervals, a sign of C2 beaconing."""
    return hosts.find_beacons(load(spark, data_dir, "session_archive"))


def anomaly_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the incoming findings, and return the anomaly table."""
    store = AnomalyStore(spark, new_workspace(spark, "anomalies"))
    return store.load(load(spark, data_dir, "anomaly_findings"))


def rule_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate malicious sessions into stored findings, one per source host and attack type."""
    store = AnomalyStore(spark, new_workspace(spark, "rule-findings"))
    return store.record_rule_findings(load(spark, data_dir, "session_archive")).drop(
        "detected_at"
    )


def finding_session_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each current finding with its host's session activity in the preceding 24 hours."""
    return add_session_context(
        _load_findings(spark, data_dir), _load_labelled_sessions(spark, data_dir)
    )


def malicious_host_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster untrusted hosts connected by malicious sessions into incidents."""
    trusted_hosts = load(spark, data_dir, "trusted_hosts")
    return incidents.cluster_hosts(
        _load_labelled_sessions(spark, data_dir), trusted_hosts
    )


def infection_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable via malicious sessions from a host with a critical finding.

    Each host is returned with its earliest exposure time.
    """
    sessions = _load_labelled_sessions(spark, data_dir)
    return incidents.trace_infection(sessions, _load_findings(spark, data_dir))
