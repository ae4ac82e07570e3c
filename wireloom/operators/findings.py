"""Validate host findings, derive them from label rules and enrich them with session context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.functions.labels import MALICIOUS, rule_label, rule_name
from wireloom.functions.numeric import is_finite, sum_or_zero
from wireloom.functions.times import epoch_seconds
from wireloom.operators.constraints import SEVERITIES
from wireloom.operators.ordering import add_running_totals

CONTEXT_SECONDS = 86_400

# The number of malicious sessions at which a rule finding reaches each severity.
MIN_SESSIONS_BY_SEVERITY = {"low": 1, "medium": 3, "high": 10, "critical": 100}

# Among findings with the same id, keep the one that sorts last by these columns.
_DEDUP_ORDER_COLUMNS = (
    "detected_at",
    "anomaly_score",
    "confidence",
    "src_ip",
    "detection_method",
    "anomaly_type",
    "severity",
    "evidence",
)


def is_strict_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    Spark's parser ignores trailing content, so the text is parsed inside an array. Parsing it
    again with a second element detects input that closes the wrapping array early.
    """
    json_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def count_elements(suffix: str) -> Column:
        wrapped = F.concat(F.lit("["), text, F.lit(suffix))
        return F.array_size(F.from_json(wrapped, "array<string>", json_options))

    return count_elements("]").eqNullSafe(1) & count_elements(",0]").eqNullSafe(2)


def validate_findings(findings: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid findings."""
    evidence = F.col("evidence")
    reason = (
        F.when(F.isnull("anomaly_id"), "missing_id")
        .when(F.isnull("src_ip"), "missing_address")
        .when(~F.col("severity").isin(*SEVERITIES), "unknown_severity")
        .when(evidence.isNotNull() & ~is_strict_json(evidence), "invalid_evidence")
    )
    return findings.withColumn("reason", reason)


def deduplicate_findings(valid_findings: DataFrame) -> DataFrame:
    """Return the latest finding per ``anomaly_id``, regardless of arrival order."""
    latest = valid_findings.groupBy("anomaly_id").agg(
        F.max(F.struct(*_DEDUP_ORDER_COLUMNS)).alias("latest")
    )
    return latest.select("anomaly_id", "latest.*").select(*schemas.ANOMALIES)


def get_current_findings(findings: DataFrame) -> DataFrame:
    """Return the valid, deduplicated findings, as they would be stored in the anomaly table."""
    return deduplicate_findings(validate_findings(findings).filter("reason IS NULL"))


def build_rule_findings(sessions: DataFrame) -> DataFrame:
    """Build one finding per source host and malicious rule, with a deterministic id.

    The id is a negative hash of both, so it cannot collide with the serial ids of other detectors.
    """
    is_malicious = rule_label() == MALICIOUS
    attacks = sessions.select(
        "src_ip",
        F.when(is_malicious, rule_name()).alias("anomaly_type"),
        F.when(is_malicious, F.struct("dst_ip", "session_id")).alias("attack"),
    )
    stats_by_type = attacks.groupBy("src_ip", "anomaly_type").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("attack.dst_ip").alias("targets"),
        F.min("attack.session_id").alias("example"),
    )
    count = F.col("sessions")
    thresholds = reversed(MIN_SESSIONS_BY_SEVERITY.items())
    return stats_by_type.select(
        F.xxhash64("src_ip", "anomaly_type")
        .bitwiseOR(F.lit(-(2**63)))
        .alias("anomaly_id"),
        "src_ip",
        F.lit("label_rules").alias("detection_method"),
        "anomaly_type",
        count.cast("double").alias("anomaly_score"),
        (count / F.sum(count).over(Window.partitionBy("src_ip"))).alias("confidence"),
        F.to_json(F.struct("sessions", "targets", "example")).alias("evidence"),
        F.coalesce(
            *(F.when(count >= minimum, level) for level, minimum in thresholds)
        ).alias("severity"),
    ).filter("anomaly_type IS NOT NULL")


def add_session_context(
    findings: DataFrame,
    labelled_sessions: DataFrame,
    lookback_seconds: int = CONTEXT_SECONDS,
) -> DataFrame:
    """Summarise the sessions each finding's host started in the lookback window up to detection.

    To avoid a range join, each finding adds two boundary rows to its host's timeline. Its totals
    are the difference between the running totals at those boundaries.
    """
    metrics = ["sessions", "malicious_sessions", "total_bytes"]
    activity = (
        labelled_sessions.filter(is_finite("start_time"))
        .groupBy("src_ip", "start_time")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("label") == MALICIOUS).alias("malicious_sessions"),
            sum_or_zero("total_bytes").alias("total_bytes"),
        )
        .selectExpr("*", "start_time AS time", "0 AS side")
    )
    # Bounds are inclusive: on ties, the start (-1) sorts before sessions and the end (1) after.
    boundaries = findings.select(
        "anomaly_id",
        "src_ip",
        epoch_seconds("detected_at").alias("detected"),
        F.explode(F.lit([-1, 1])).alias("side"),
    ).selectExpr(
        "anomaly_id",
        "src_ip",
        "side",
        f"detected - if(side < 0, {lookback_seconds}, 0) AS time",
        *(f"0L AS {name}" for name in metrics),
    )
    timeline = add_running_totals(
        boundaries.unionByName(activity, allowMissingColumns=True),
        group=["src_ip"],
        order=["time", "side", "anomaly_id"],
        sums=metrics,
        peaks=["start_time"],
    )
    return (
        timeline.filter("side != 0")
        .groupBy("anomaly_id", "src_ip")
        .agg(
            *(F.expr(f"sum(side * {name}_upto) AS {name}") for name in metrics),
            F.max("start_time_peak").alias("last_start_time"),
        )
        .withColumn(
            "last_start_time", F.expr("if(sessions > 0, last_start_time, NULL)")
        )
    )
