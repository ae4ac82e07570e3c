"""Split sessions into segments by idle timeout.

Packets are pre-aggregated into time spans too short to contain a timeout. Only the spans are
sorted, so a session's window partition has one row per few minutes regardless of packet count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.packets import flag_count
from wireloom.operators.flows import with_label
from wireloom.operators.sessions import (
    HANDSHAKE_COMPLETE,
    PROPER_CLOSE,
    handshake_step_counts,
    get_timestamped_packets,
)

IDLE_TIMEOUT_SECONDS = 600

# The aggregate function applied to each column when merging adjacent spans.
_SPAN_AGGREGATES = {
    "first_packet": F.min,
    "first_id": F.min,
    "start_time": F.min,
    "end_time": F.max,
    "packet_count": F.sum,
    "total_bytes": F.sum,
    "syn_count": F.sum,
    "fin_count": F.sum,
    "rst_count": F.sum,
    "syn_ack_count": F.sum,
    "bare_ack_count": F.sum,
}


def build_activity_spans(
    packets: DataFrame, idle_seconds: float = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Aggregate each session's packets into spans of at most ``idle_seconds``."""
    # Division by a power of two is exact, so floating-point error cannot widen a span.
    span_seconds = 2.0 ** math.floor(math.log2(idle_seconds))
    return (
        get_timestamped_packets(packets)
        .groupBy(F.rint(F.col("time") / span_seconds).alias("span"), "session_id")
        .agg(
            F.min(F.struct("time", "id", "src_ip")).alias("first_packet"),
            F.min("id").alias("first_id"),
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("packet_count"),
            F.sum("frame_len").alias("total_bytes"),
            *map(flag_count, ("syn", "fin", "rst")),
            *handshake_step_counts(),
        )
        .drop("span")
    )


def merge_spans(
    spans: DataFrame, idle_seconds: float = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge spans into labelled segments, splitting at gaps longer than ``idle_seconds``.

    Spans may overlap and segments are valid spans, so late packets can be merged into the result.
    """
    window = Window.partitionBy("session_id").orderBy("start_time", "first_id")
    previous_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.count_if("after_silence").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    segments = (
        spans.withColumn(
            "after_silence", F.col("start_time") - previous_end > idle_seconds
        )
        .withColumn("segment_no", gap_count + 1)
        .groupBy("session_id", "segment_no")
        .agg(
            *(agg_func(name).alias(name) for name, agg_func in _SPAN_AGGREGATES.items())
        )
    )
    return with_label(
        segments.selectExpr(
            "*",
            "first_packet.src_ip AS src_ip",
            "end_time - start_time AS duration",
            f"{HANDSHAKE_COMPLETE} AS handshake_complete",
            f"{PROPER_CLOSE} AS proper_close",
        )
    )


def build_idle_segments(
    packets: DataFrame, idle_seconds: float = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Split sessions at gaps over ``idle_seconds`` and return one labelled row per segment."""
    return merge_spans(
        build_activity_spans(packets, idle_seconds), idle_seconds
    ).select(
        "session_id",
        "segment_no",
        "src_ip",
        "start_time",
        "end_time",
        "packet_count",
        "total_bytes",
        "handshake_complete",
        "label",
    )
