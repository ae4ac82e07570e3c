"""Analyse host behaviour across sessions: exposure, scanning and beaconing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.labels import MALICIOUS, SUSPICIOUS
from wireloom.functions.numeric import is_finite, sum_or_zero
from wireloom.functions.times import period_start

SCAN_MIN_TARGETS = 10
BEACON_MIN_STARTS = 5
BEACON_MAX_VARIATION = 0.1

_CHANNEL_KEY = ("src_ip", "dst_ip", "dst_port", "protocol")


def profile_hosts(labelled_sessions: DataFrame) -> DataFrame:
    """Aggregate outbound, inbound and malicious session metrics per IP address.

    Pre-aggregating by host pair reduces skew by spreading a busy host across its peers.
    """
    endpoints = labelled_sessions.selectExpr(
        "label",
        "total_bytes",
        "stack(2, src_ip, dst_ip, true, dst_ip, src_ip, false) AS (ip, peer, outgoing)",
    )
    is_outgoing = F.col("outgoing")
    label = F.col("label")
    metrics = {
        "sessions_out": F.count_if(is_outgoing),
        "sessions_in": F.count_if(~is_outgoing),
        "malicious_out": F.count_if(is_outgoing & (label == MALICIOUS)),
        "suspicious_out": F.count_if(is_outgoing & (label == SUSPICIOUS)),
        "malicious_in": F.count_if(~is_outgoing & (label == MALICIOUS)),
        "bytes_out": sum_or_zero(F.when(is_outgoing, F.col("total_bytes"))),
    }
    return (
        endpoints.groupBy("ip", "peer")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("ip")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.expr("count_if(peer != ip) peers"),
        )
        .withColumn("malicious_share", F.try_divide("malicious_out", "sessions_out"))
    )


def find_scans(sessions: DataFrame, min_targets: int = SCAN_MIN_TARGETS) -> DataFrame:
    """Find hosts with incomplete handshakes to at least ``min_targets`` IP/port pairs per hour."""
    scan_key = ["src_ip", "hour_start"]
    targets = (
        sessions.filter(
            F.expr("syn_count > 0 AND NOT handshake_complete") & is_finite("start_time")
        )
        .withColumn("hour_start", period_start("start_time", 3600))
        .groupBy(*scan_key, "dst_ip", F.expr("coalesce(dst_port, 0) AS port"))
        .count()
    )
    return (
        targets.groupBy(*scan_key)
        .agg(
            F.sum("count").alias("probes"),
            F.count("*").alias("targets"),
            F.count_distinct("dst_ip").alias("hosts"),
            F.count_distinct("port").alias("ports"),
        )
        .filter(F.col("targets") >= min_targets)
        .selectExpr("*", "if(hosts > ports, 'horizontal', 'vertical') AS scan_kind")
    )


def _compute_hourly_gaps(sessions: DataFrame) -> DataFrame:
    """Summarise distinct start times and the gaps between them, per channel and hour."""
    starts = (
        sessions.filter(is_finite("start_time"))
        .select(
            *_CHANNEL_KEY,
            "start_time",
            F.rint(F.col("start_time") / 3600).alias("hour"),
        )
        .fillna(0, ["dst_port", "protocol"])
        .distinct()
    )
    hour_window = Window.partitionBy(*_CHANNEL_KEY, "hour").orderBy("start_time")
    return (
        starts.withColumn(
            "gap", F.col("start_time") - F.lag("start_time").over(hour_window)
        )
        .groupBy(*_CHANNEL_KEY, "hour")
        .agg(
            F.count("*").alias("starts"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.avg("gap").alias("inner_mean"),
            F.var_pop("gap").alias("inner_variance"),
        )
    )


def find_beacons(
    sessions: DataFrame,
    min_starts: int = BEACON_MIN_STARTS,
    max_variation: float = BEACON_MAX_VARIATION,
) -> DataFrame:
    """Find channels whose sessions start at nearly constant intervals.

    To avoid sorting a busy channel in one task, gap statistics are computed per hour and then
    combined with the gaps that cross hour boundaries.
    """
    window = Window.partitionBy(*_CHANNEL_KEY).orderBy("hour")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    span = F.max("last_start").over(full_window) - F.min("first_start").over(
        full_window
    )
    hourly_gaps = _compute_hourly_gaps(sessions).withColumns(
        {
            "entry_gap": F.col("first_start") - F.lag("last_start").over(window),
            "mean_gap": F.try_divide(span, F.sum("starts").over(full_window) - 1),
        }
    )
    squared_deviations = F.expr(
        "coalesce((starts - 1) * (inner_variance + pow(inner_mean - mean_gap, 2)), 0)"
        " + coalesce(pow(entry_gap - mean_gap, 2), 0)"
    )
    stddev = F.sqrt(F.try_divide(F.sum(squared_deviations), F.sum("starts") - 2))
    return (
        hourly_gaps.groupBy(*_CHANNEL_KEY)
        .agg(
            F.sum("starts").alias("starts"),
            F.max("mean_gap").alias("mean_gap"),
            F.try_divide(stddev, F.max("mean_gap")).alias("gap_variation"),
        )
        .filter(
            (F.col("starts") >= min_starts) & (F.col("gap_variation") <= max_variation)
        )
    )
