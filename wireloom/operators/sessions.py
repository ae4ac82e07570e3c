"""Aggregate packets into bidirectional sessions for the silver layer.

Sessionization is a single aggregation with constant state per session, so even a session with
billions of packets is reduced to one row per input split before the only shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.functions.numeric import is_finite
from wireloom.functions.packets import (
    ACK,
    COUNTED_FLAGS,
    SYN_ACK,
    flag_count,
    has_flags,
    session_key,
)

# A null protocol is rendered as 0 in session_id but forms a separate session from protocol 0.
SESSION_KEY = ("session_id", "protocol")

HANDSHAKE_COMPLETE = "syn_count > 0 AND syn_ack_count > 0 AND bare_ack_count > 0"
PROPER_CLOSE = "fin_count > 0"

_FINGERPRINT_COLUMNS = {"ttl": "ip_ttl", "window": "tcp_window_size"}
_COUNT_COLUMNS = (
    "packet_count",
    "sized_count",
    *(f"{flag}_count" for flag in COUNTED_FLAGS),
    "syn_ack_count",
    "bare_ack_count",
    *(f"{name}_count" for name in _FINGERPRINT_COLUMNS),
)

# Columns from ``aggregate_session_totals`` that are not in the silver schema.
MERGE_STATE_SCHEMA = {
    "first_packet": (
        "struct<untimed boolean, time double, id bigint,"
        " src_ip string, dst_ip string, src_port int, dst_port int>"
    ),
    **{name: "bigint" for name in _COUNT_COLUMNS if name not in schemas.SESSION},
    **{
        f"{name}_{stat}": "double"
        for name in _FINGERPRINT_COLUMNS
        for stat in ("sum", "scatter")
    },
}


def get_ip_packets(packets: DataFrame) -> DataFrame:
    """Filter to packets with both IP addresses and add endpoints, time and ``session_id``."""
    return (
        packets.filter("ip_src IS NOT NULL AND ip_dst IS NOT NULL")
        .selectExpr(
            "*",
            "ip_src AS src_ip",
            "ip_dst AS dst_ip",
            "coalesce(tcp_srcport, udp_srcport) AS src_port",
            "coalesce(tcp_dstport, udp_dstport) AS dst_port",
            "ip_proto AS protocol",
            "frame_time_epoch AS time",
        )
        .withColumn("session_id", session_key())
    )


def get_timestamped_packets(packets: DataFrame) -> DataFrame:
    """Return the ``get_ip_packets`` rows that have a finite timestamp."""
    return get_ip_packets(packets.filter(is_finite("frame_time_epoch")))


def handshake_step_counts() -> list[Column]:
    """Return the aggregates that ``HANDSHAKE_COMPLETE`` requires besides ``syn_count``."""
    return [
        F.count_if(has_flags(SYN_ACK)).alias("syn_ack_count"),
        F.count_if(has_flags(ACK)).alias("bare_ack_count"),
    ]


def aggregate_session_totals(
    packets: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute incrementally mergeable totals per session, from which silver rows are derived.

    The ``within`` columns are extra grouping keys, so a session never spans their values.
    """
    sort_fields = "time IS NULL AS untimed, time, id"
    agg_exprs = [
        f"min(struct({sort_fields}, src_ip, dst_ip, src_port, dst_port)) AS first_packet",
        "max(time) AS end_time",
        "count(*) AS packet_count",
        "count(frame_len) AS sized_count",
        "sum(frame_len) AS total_bytes",
        "max(tcp_options_mss_val) AS mss",
        "bool_or(tcp_options_sack_perm IS NOT NULL) AS sack_permitted",
    ]
    for name, column in _FINGERPRINT_COLUMNS.items():
        agg_exprs += [
            f"count({column}) AS {name}_count",
            f"sum(double({column})) AS {name}_sum",
            f"var_pop({column}) * count({column}) AS {name}_scatter",
        ]
    return (
        get_ip_packets(packets)
        .groupBy(*SESSION_KEY, *within)
        .agg(
            *map(F.expr, agg_exprs),
            *map(flag_count, COUNTED_FLAGS),
            *handshake_step_counts(),
        )
    )


def merge_totals(totals: DataFrame, previous_col: str) -> DataFrame:
    """Merge each row with its session's previous totals in the nullable struct ``previous_col``."""

    def build_sum(name: str) -> str:
        return (
            f"coalesce({name} + {previous_col}.{name}, {name}, {previous_col}.{name})"
        )

    merged = {name: build_sum(name) for name in (*_COUNT_COLUMNS, "total_bytes")}
    merged["first_packet"] = f"least(first_packet, {previous_col}.first_packet)"
    for name in ("end_time", "mss", "sack_permitted"):
        merged[name] = f"greatest({name}, {previous_col}.{name})"
    for name in _FINGERPRINT_COLUMNS:
        # The pairwise variance update (Chan, Golub and LeVeque) avoids catastrophic cancellation.
        n_new = f"{name}_count"
        n_old = f"{previous_col}.{name}_count"
        delta = f"try_divide({name}_sum, {n_new}) - try_divide({previous_col}.{name}_sum, {n_old})"
        correction = f"pow({delta}, 2) * try_divide(double({n_new}) * {n_old}, {n_new} + {n_old})"
        merged[f"{name}_sum"] = build_sum(f"{name}_sum")
        merged[f"{name}_scatter"] = (
            f"{build_sum(f'{name}_scatter')} + coalesce({correction}, 0)"
        )
    return totals.selectExpr(
        *(f"{merged.get(name, name)} AS {name}" for name in totals.columns)
    )


def with_session_columns(totals: DataFrame) -> DataFrame:
    """Add the silver columns derived from the output of ``aggregate_session_totals``."""
    columns = [
        *(
            f"first_packet.{col} AS {col}"
            for col in ("src_ip", "dst_ip", "src_port", "dst_port")
        ),
        "first_packet.time AS start_time",
        "end_time - first_packet.time AS duration",
        "try_divide(total_bytes, sized_count) AS avg_packet_size",
        f"{HANDSHAKE_COMPLETE} AS handshake_complete",
        f"{PROPER_CLOSE} AS proper_close",
    ]
    for name in _FINGERPRINT_COLUMNS:
        columns += [
            f"try_divide({name}_sum, {name}_count) AS {name}_mean",
            f"sqrt(try_divide({name}_scatter, {name}_count - 1)) AS {name}_std",
        ]
    return totals.selectExpr("*", *columns)


def sessionize(packets: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build one session per endpoint pair and protocol, with no timeout. Supports streaming.

    The source is the sender of the earliest packet, with ties broken by the lowest ``id``.
    """
    return with_session_columns(aggregate_session_totals(packets, within)).select(
        *within, *schemas.SESSION
    )
