"""Reconstruct TCP handshakes from packet order and direction.

Each step is the first matching packet after the previous step. It is found with a ``min``
aggregate, so no session is sorted or collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.packets import ACK, SYN, SYN_ACK, has_flags
from wireloom.operators.joins import lookup_join
from wireloom.operators.sessions import get_timestamped_packets
from wireloom.runtime import materialize


def _steps(packets: DataFrame, *flags: str) -> DataFrame:
    """Select packets with the given flags, as ``packet`` structs that sort in arrival order."""
    return get_timestamped_packets(packets.filter(has_flags(*flags))).selectExpr(
        "session_id", "tcp_flags", "struct(time, id, src_ip) AS packet"
    )


def _find_handshake_starts(packets: DataFrame) -> DataFrame:
    """Find the first ``syn`` and its ``syn_ack`` reply for each session with a SYN."""
    steps = materialize(_steps(packets, SYN, SYN_ACK))
    first_syn = (
        steps.filter(has_flags(SYN))
        .groupBy("session_id")
        .agg(F.min("packet").alias("syn"))
    )
    is_reply = has_flags(SYN_ACK) & F.expr(
        "packet > syn AND packet.src_ip != syn.src_ip"
    )
    return (
        lookup_join(steps, first_syn, ["session_id"])
        .groupBy("session_id", "syn")
        .agg(F.min(F.when(is_reply, F.col("packet"))).alias("syn_ack"))
    )


def compute_handshake_timing(packets: DataFrame) -> DataFrame:
    """Compute handshake timestamps, SYN retries and the outcome for each session with a SYN."""
    is_handshake_ack = has_flags(ACK) & F.expr("packet > syn_ack")
    is_syn_retry = has_flags(SYN) & F.expr(
        "packet > syn AND nvl(packet < syn_ack, true)"
    )
    return (
        lookup_join(
            _steps(packets, SYN, ACK), _find_handshake_starts(packets), ["session_id"]
        )
        .filter("packet.src_ip = syn.src_ip")
        .groupBy("session_id", F.col("syn.src_ip").alias("client_ip"))
        .agg(
            F.min("syn.time").alias("syn_time"),
            F.min("syn_ack.time").alias("syn_ack_time"),
            F.min(F.when(is_handshake_ack, F.col("packet.time"))).alias("ack_time"),
            F.count_if(is_syn_retry).alias("syn_retries"),
        )
        .selectExpr(
            "session_id",
            "client_ip",
            "syn_time",
            "syn_ack_time",
            "ack_time",
            "ack_time - syn_time AS setup_seconds",
            "syn_retries",
            "CASE WHEN ack_time IS NOT NULL THEN 'established'"
            " WHEN syn_ack_time IS NOT NULL THEN 'half_open' ELSE 'unanswered' END AS outcome",
        )
    )
