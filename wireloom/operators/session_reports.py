"""Summary reports for sanity-checking the session layer and its labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.labels import (
    BENIGN,
    RULES,
    SUSPICIOUS,
    rule_number,
    severity_order,
)
from wireloom.functions.numeric import rounded_percentage, sum_or_zero
from wireloom.runtime import create_local_dataframe


def _session_percentage() -> Column:
    """Return each row's percentage of total ``sessions``. Expects one row per class or rule."""
    return rounded_percentage(
        F.col("sessions"), F.sum("sessions").over(Window.partitionBy())
    )


def summarize_handshakes(sessions: DataFrame) -> DataFrame:
    """Return one row counting the sessions with complete and incomplete handshakes."""
    complete_count = F.count_if("handshake_complete")
    return sessions.agg(
        F.count("*").alias("total_sessions"),
        complete_count.alias("complete_handshakes"),
        F.count_if(~F.col("handshake_complete")).alias("incomplete_handshakes"),
        rounded_percentage(complete_count, F.count("*")).alias("complete_percentage"),
    )


def find_largest_syn_sessions(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sessions by packet count among those that contain a SYN."""
    by_size = [F.desc_nulls_last("packet_count"), F.asc("session_id")]
    output_columns = ["packet_count", "syn_count", "ack_count", "handshake_complete"]
    largest = sessions.filter("syn_count > 0").orderBy(*by_size).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*by_size))
    return largest.select("session_id", rank.alias("size_rank"), *output_columns)


def summarize_labels(labelled_sessions: DataFrame) -> DataFrame:
    """Summarize session share, size and duration per class, most severe class first."""
    label_stats = labelled_sessions.groupBy("label").agg(
        F.count("*").alias("sessions"),
        F.round(F.avg("packet_count")).alias("avg_packets"),
        F.round(F.avg("duration")).alias("avg_duration_sec"),
        F.min("packet_count").alias("min_packets"),
        F.max("packet_count").alias("max_packets"),
        F.sum("packet_count").alias("total_packets"),
    )
    return label_stats.select(
        "label",
        severity_order().alias("severity_order"),
        "sessions",
        _session_percentage().alias("percentage"),
        *label_stats.columns[2:],
    ).orderBy("severity_order")


def compare_borderline(labelled_sessions: DataFrame) -> DataFrame:
    """Compare benign and suspicious sessions, returning a row per class even if it is empty."""

    def build_stats(label: str) -> Column:
        has_label = F.col("label") == label
        return F.struct(
            F.lit(f"{label}_stats").alias("category"),
            F.count_if(has_label).alias("sessions"),
            F.round(F.avg(F.when(has_label, F.col("duration")))).alias("avg_duration"),
            F.round(F.avg(F.when(has_label, F.col("packet_count")))).alias(
                "avg_packets"
            ),
        )

    stats = labelled_sessions.agg(
        F.array(build_stats(BENIGN), build_stats(SUSPICIOUS)).alias("classes")
    )
    return stats.select(F.inline("classes"))


def summarize_services(labelled_sessions: DataFrame) -> DataFrame:
    """Summarize each class's traffic and session share per protocol and destination port."""
    service_key = ["protocol", "dst_port"]
    share = F.col("sessions") / F.sum("sessions").over(Window.partitionBy(*service_key))
    return (
        labelled_sessions.groupBy(*service_key, "label")
        .agg(
            F.count("*").alias("sessions"),
            sum_or_zero("total_bytes").alias("total_bytes"),
        )
        .withColumn("service_share", share)
    )


def summarize_rules(sessions: DataFrame) -> DataFrame:
    """Count the sessions and packets labelled by each rule, including rules that never fire."""
    rules = create_local_dataframe(
        sessions.sparkSession,
        [(number, rule.name, rule.label) for number, rule in enumerate(RULES, 1)],
        "rule_no int, rule_name string, label string",
    )
    rule_counts = sessions.groupBy(rule_number().alias("rule_no")).agg(
        F.count("*").alias("sessions"), sum_or_zero("packet_count").alias("packets")
    )
    summary = rules.join(rule_counts, "rule_no", "left").fillna(0)
    return summary.withColumn("percentage", _session_percentage()).orderBy("rule_no")
