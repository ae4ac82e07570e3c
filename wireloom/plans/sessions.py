"""Queries on packets and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.operators import session_reports, traffic
from wireloom.operators.flows import trace_rules, with_label
from wireloom.operators.handshakes import compute_handshake_timing
from wireloom.operators.segments import build_idle_segments
from wireloom.sources.datasets import load


def label_rule_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's label and the rule that assigned it."""
    return trace_rules(load(spark, data_dir, "session_archive"))


def label_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and packets per labelling rule to identify unused or overly broad rules."""
    return session_reports.summarize_rules(load(spark, data_dir, "session_archive"))


def handshake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions with and without a complete handshake."""
    return session_reports.summarize_handshakes(
        load(spark, data_dir, "session_archive")
    )


def top_syn_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest sessions that contain a SYN."""
    return session_reports.find_largest_syn_sessions(
        load(spark, data_dir, "session_archive")
    )


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the proportion, size and duration of sessions per class, ordered by severity."""
    labelled_sessions = with_label(load(spark, data_dir, "session_archive"))
    return session_reports.summarize_labels(labelled_sessions).drop("total_packets")


def borderline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare benign and suspicious sessions by count, mean duration and mean size."""
    return session_reports.compare_borderline(
        with_label(load(spark, data_dir, "session_archive"))
    )


def idle_timeout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize packets with a ten-minute idle timeout to separate sessions that reuse endpoints."""
    return build_idle_segments(load(spark, data_dir, "bronze_packets"))


def handshake_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each TCP handshake's setup time, retries and outcome from its packet sequence."""
    return compute_handshake_timing(load(spark, data_dir, "bronze_packets"))


def tcp_flag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed TCP flag combinations and mark those that the session counts omit."""
    return traffic.summarize_tcp_flags(load(spark, data_dir, "bronze_packets"))


def approx_host_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct peer and service counts for each source, per day and overall."""
    return traffic.estimate_fanout(load(spark, data_dir, "bronze_packets"))


def approx_heavy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sessions that each account for at least 0.2% of all packets."""
    return traffic.find_heavy_sessions(load(spark, data_dir, "bronze_packets"))
