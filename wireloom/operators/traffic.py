"""Traffic metrics computed directly from packets, without sessionization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.numeric import is_finite, sum_or_zero
from wireloom.functions.packets import (
    COUNTED_FLAGS,
    FLAG_BITS,
    ICMP,
    SYN,
    SYN_ACK,
    TCP,
    UDP,
    flag_count,
    has_flags,
)
from wireloom.functions.times import period_start
from wireloom.operators.sessions import get_ip_packets, get_timestamped_packets
from wireloom.runtime import collect_scalar, stage

TRAFFIC_WINDOW_SECONDS = 300

# A SYN flood is at least this many SYNs within a minute, with fewer than half as many SYN-ACKs.
FLOOD_MIN_SYNS = 20
IS_FLOOD = "syn_count > 2 * syn_ack_count"
FLOOD_WINDOW_SECONDS, FLOOD_SLIDE_SECONDS = 60, 30

# A theta sketch retains 2**13 hashes: exact up to that cardinality, with about 1.1% error above it.
SKETCH_BITS = 13
ALL_DAYS = -1


def summarize_tcp_flags(packets: DataFrame) -> DataFrame:
    """Count packets and sessions per TCP flag string and decode its bits.

    ``counted`` marks the flag strings that are included in the session flag counts.
    """
    counted_flags = sorted(
        {flags for group in COUNTED_FLAGS.values() for flags in group}
    )
    bits = F.when(
        F.col("tcp_flags").rlike(r"^0x[0-9a-fA-F]{4}\z"),
        F.conv(F.substring("tcp_flags", 3, 4), 16, 10).try_cast("int"),
    )
    return (
        get_ip_packets(packets.filter("tcp_flags IS NOT NULL"))
        .groupBy("tcp_flags")
        .agg(
            F.count("*").alias("packets"),
            F.count_distinct("session_id").alias("sessions"),
        )
        .select(
            "*",
            has_flags(*counted_flags).alias("counted"),
            *(
                (bits.bitwiseAND(bit) > 0).alias(f"has_{name}")
                for name, bit in FLAG_BITS.items()
            ),
        )
    )


def aggregate_traffic_windows(
    packets: DataFrame, window_seconds: int = TRAFFIC_WINDOW_SECONDS
) -> DataFrame:
    """Count packets, bytes and flags per tumbling window and traffic kind. Supports streaming."""
    protocol = F.col("ip_proto")
    traffic_kind = (
        F.when(F.isnull("ip_src") | F.isnull("ip_dst"), "non_ip")
        .when(protocol == TCP, "tcp")
        .when(protocol == UDP, "udp")
        .when(protocol == ICMP, "icmp")
        .otherwise("other")
    )
    window_start = period_start("frame_time_epoch", window_seconds)
    return (
        packets.filter(is_finite("frame_time_epoch"))
        .groupBy(window_start.alias("window_start"), traffic_kind.alias("traffic_kind"))
        .agg(
            F.count("*").alias("packets"),
            sum_or_zero("frame_len").alias("total_bytes"),
            flag_count("syn"),
            flag_count("rst"),
        )
    )


def aggregate_syn_traffic(packets: DataFrame) -> DataFrame:
    """Count SYNs, SYN-ACKs and distinct sources per target host and one-minute sliding window.

    Only rows with at least ``FLOOD_MIN_SYNS`` SYNs are returned. To support streaming, which has no
    distinct aggregation, sources are deduplicated and unioned with the packets before counting.
    """
    offsets = F.lit(list(range(0, FLOOD_WINDOW_SECONDS, FLOOD_SLIDE_SECONDS)))
    is_syn = has_flags(SYN)
    events = (
        get_timestamped_packets(packets.filter(has_flags(SYN, SYN_ACK)))
        .withColumn("offset", F.explode(offsets))
        .select(
            (period_start("time", FLOOD_SLIDE_SECONDS) - F.col("offset")).alias(
                "window_start"
            ),
            F.when(is_syn, F.col("dst_ip"))
            .otherwise(F.col("src_ip"))
            .alias("target_ip"),
            F.when(is_syn, "syn").otherwise("syn_ack").alias("event"),
            "src_ip",
        )
    )
    distinct_sources = (
        events.filter("event = 'syn'")
        .select("window_start", "target_ip", "src_ip")
        .dropDuplicates()
        .withColumn("event", F.lit("new_source"))
    )
    return (
        events.unionByName(distinct_sources)
        .groupBy("window_start", "target_ip")
        .agg(
            F.expr("count_if(event = 'syn') AS syn_count"),
            F.expr("count_if(event = 'syn_ack') AS syn_ack_count"),
            F.expr("count_if(event = 'new_source') AS sources"),
        )
        .filter(F.col("syn_count") >= FLOOD_MIN_SYNS)
    )


def estimate_fanout(packets: DataFrame) -> DataFrame:
    """Estimate each source's distinct peers and services, per day and overall (``ALL_DAYS``).

    Theta sketches are insensitive to input order and duplicates. The daily sketches are merged
    into the overall estimate without rescanning the packets.
    """
    service_hash = F.expr(
        "xxhash64(dst_ip, coalesce(dst_port, 0), coalesce(protocol, 0))"
    )
    daily_sketches = (
        get_timestamped_packets(packets.filter("frame_time_epoch >= 0"))
        .groupBy("ip_src", F.floor(F.col("time") / 86_400).alias("day"))
        .agg(
            F.count("*").alias("packets"),
            F.theta_sketch_agg(F.xxhash64("dst_ip"), SKETCH_BITS).alias("peers"),
            F.theta_sketch_agg(service_hash, SKETCH_BITS).alias("services"),
        )
    )
    return (
        daily_sketches.withColumn("day_no", F.explode(F.array("day", F.lit(ALL_DAYS))))
        .groupBy("ip_src", "day_no")
        .agg(
            F.sum("packets").alias("packets"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(
                    name
                )
                for name in ("peers", "services")
            ),
        )
    )


def find_heavy_sessions(packets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find sessions with at least ``min_share`` of all IP packets, without a full shuffle.

    Each batch emits counts for sessions with at least ``min_share / 2`` of its rows. The omitted
    counts of a heavy hitter sum to less than half the global threshold, so its emitted counts sum
    to at least half. At most ``2 / min_share`` candidates reach that cutoff, and a second scan
    counts them exactly.
    """

    def count_frequent_sessions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = batch["session_id"].value_counts().flatten()
            batch_counts = pa.record_batch({"session_id": ids, "packets": counts})
            yield batch_counts.filter(counts.to_numpy() >= min_share / 2 * len(batch))
            yield pa.record_batch([[None], [len(batch)]], schema=batch_counts.schema)

    keys = get_ip_packets(packets).select("session_id")
    partial_counts = keys.mapInArrow(
        count_frequent_sessions, "session_id string, packets bigint"
    )
    merged_counts = stage(
        partial_counts.groupBy("session_id").agg(F.sum("packets").alias("packets"))
    )
    total = (
        collect_scalar(merged_counts.filter("session_id IS NULL"), "max(packets)") or 0
    )
    candidates = merged_counts.filter(F.col("packets") >= min_share / 2 * total).select(
        "session_id"
    )
    return (
        keys.join(F.broadcast(candidates), "session_id")
        .groupBy("session_id")
        .agg(F.count("*").alias("estimated_packets"))
        .withColumn("total_packets", F.lit(total).cast("bigint"))
        .filter(f"estimated_packets >= {min_share:.9f} * total_packets")
    )
