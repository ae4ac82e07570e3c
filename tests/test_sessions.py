"""Tests for sessionization, flow features and label rules against hand-computed results."""

from math import log10, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, create_df, index_by_key, to_records, run_sql
from wireloom import schemas
from wireloom.operators import handshakes, session_reports, traffic
from wireloom.operators.flows import (
    build_flows,
    trace_rules,
    with_label,
    with_stored_label,
)
from wireloom.operators.segments import build_idle_segments
from wireloom.operators.sessions import sessionize
from wireloom.plans.definitions import load_sql_definition
from wireloom.plans.sessions import approx_host_fanout

A, B, LOOP = "10.0.0.9", "10.0.0.10", "127.0.0.1"


def make_packet(
    timestamp, src, dst, flags=None, protocol=6, length=60, ttl=64, window=None
):
    port_prefix = "udp" if protocol == 17 else "tcp"
    return {
        "frame_time_epoch": timestamp,
        "frame_len": length,
        "ip_src": src[0],
        "ip_dst": dst[0],
        "ip_ttl": ttl,
        "ip_proto": protocol,
        f"{port_prefix}_srcport": src[1],
        f"{port_prefix}_dstport": dst[1],
        "tcp_flags": flags,
        "tcp_window_size": window,
    }


def bronze(spark, packets):
    return create_df(
        spark, schemas.BRONZE, [p | {"id": i} for i, p in enumerate(packets, 1)]
    )


@pytest.fixture(scope="module")
def sessions(spark):
    client, server = (A, 5000), (B, 80)
    packets = [
        make_packet(100.0, client, server, "0x0002", length=74, window=1000),
        make_packet(100.25, server, client, "0x0012", length=74, ttl=128, window=2000),
        make_packet(100.5, client, server, "0x0010", length=66, window=1000),
        make_packet(101.0, client, server, "0x0018", length=220, window=1000),
        make_packet(102.0, server, client, "0x0011", length=66, ttl=128, window=2000),
        make_packet(200.0, (A, 5001), (B, 22), "0x0002"),
        make_packet(201.0, (A, 5002), (B, 22), "0x00c2"),
        make_packet(300.0, (A, 5003), (B, 53), protocol=17, length=80),
        make_packet(300.5, (B, 53), (A, 5003), protocol=17, length=120),
        make_packet(400.0, (A, None), (B, None), protocol=1, length=98),
        make_packet(500.0, (LOOP, 6000), (LOOP, 81), "0x0002"),
        make_packet(500.0, (LOOP, 81), (LOOP, 6000), "0x0014"),
        make_packet(600.0, (None, None), (None, None), protocol=None),
    ]
    return sessionize(bronze(spark, packets))


def test_sessions_have_expected_counts_and_label_rules(sessions):
    rules = index_by_key(trace_rules(sessions), "session_id")
    count_cols = [
        "packet_count",
        "total_bytes",
        "syn_count",
        "ack_count",
        "fin_count",
        "rst_count",
    ]
    assert {
        session_id: (*(row[name] for name in count_cols), rules[session_id]["rule_no"])
        for session_id, row in index_by_key(sessions, "session_id").items()
    } == {
        "10.0.0.10:80-10.0.0.9:5000-6": (5, 500, 1, 4, 1, 0, 9),
        "10.0.0.10:22-10.0.0.9:5001-6": (1, 60, 1, 0, 0, 0, 1),
        "10.0.0.10:22-10.0.0.9:5002-6": (1, 60, 0, 0, 0, 0, 11),
        "10.0.0.10:53-10.0.0.9:5003-17": (2, 200, 0, 0, 0, 0, 12),
        "10.0.0.10:0-10.0.0.9:0-1": (1, 98, 0, 0, 0, 0, 11),
        "127.0.0.1:81-127.0.0.1:6000-6": (1, 60, 1, 0, 0, 0, 1),
        "127.0.0.1:6000-127.0.0.1:81-6": (1, 60, 0, 0, 0, 1, 4),
    }


def test_features_of_multi_packet_and_single_packet_flows(sessions):
    flows = index_by_key(build_flows(sessions), "flow_id")
    multi_packet = flows["10.0.0.10:80-10.0.0.9:5000-6"]
    single_packet = flows["10.0.0.10:22-10.0.0.9:5001-6"]
    expected = {
        "log_packet_count": log10(6),
        "packets_per_second": 2.5,
        "bytes_per_second": 250,
        "ack_ratio": 0.8,
        "ttl_mean": 89.6,
        "ttl_std": 35.054244,
        "window_std": 547.722558,
    }
    assert {name: multi_packet[name] for name in expected} == pytest.approx(expected)
    assert [
        single_packet[name] for name in ("bytes_per_second", "is_burst", "ttl_std")
    ] == [None] * 3


def test_stored_gold_labels_match_computed_labels(sessions):
    assert_same_rows(
        with_stored_label(sessions, build_flows(sessions)), with_label(sessions)
    )


def test_label_rule_boundaries(spark):
    columns = "packet_count duration handshake_complete proper_close syn_count rst_count".split()
    cases = {
        (9, 1, False, False, 1, 0): 1,
        (10, 1, False, False, 10, 0): 13,
        (101, 61, False, False, 0, 0): 2,
        (101, 60, False, False, 0, 0): 13,
        (101, nan, False, False, 0, 0): 2,
        (10001, 1, True, True, 1, 0): 3,
        (10001, 0, True, True, 1, 0): 13,
        (4, 1, True, False, 1, 1): 4,
        (5, 1, True, False, 1, 1): 10,
        (50, 1, False, False, 0, 0): 5,
        (100, 61, False, False, 0, 0): 5,
        (49, 1, False, False, 0, 0): 8,
        (10, 1, False, False, 0, 0): 8,
        (1001, 3601, True, True, 1, 0): 6,
        (1001, 3600, True, True, 1, 0): 13,
        (501, 1, True, True, 1, 0): 7,
        (500, 1, True, True, 1, 0): 9,
        (5, 0.1, True, True, 1, 0): 9,
        (1000, 600, True, True, 1, 0): 9,
        (3, 0, True, False, 1, 0): 10,
        (50, 10, True, False, 1, 0): 13,
        (1, 0, False, False, 0, 0): 11,
        (5, 0.5, False, False, 0, 5): 12,
        (5, 1, False, False, 0, 0): 13,
        (None, None, None, None, None, None): 13,
    }
    rows = [
        dict(zip(columns, case, strict=True), session_id=str(case)) for case in cases
    ]
    traces = to_records(trace_rules(create_df(spark, schemas.SILVER, rows)))
    assert {r["session_id"]: r["rule_no"] for r in traces} == {
        str(c): n for c, n in cases.items()
    }


def test_reports_return_default_rows_for_empty_input(spark):
    empty_df = create_df(spark, schemas.SILVER, [])
    assert session_reports.summarize_handshakes(empty_df).collect() == [(0, 0, 0, None)]
    assert session_reports.compare_borderline(with_label(empty_df)).collect() == [
        ("benign_stats", 0, None, None),
        ("suspicious_stats", 0, None, None),
    ]


def test_session_splits_only_when_idle_gap_exceeds_ten_minutes(spark):
    timestamps = [0.0, 600.0, 1200.0, 1800.001, 1e300, None, nan]
    segments = build_idle_segments(
        bronze(spark, [make_packet(ts, (A, 1), (B, 2)) for ts in timestamps])
    )
    assert dict(segments.select("segment_no", "packet_count").collect()) == {
        1: 3,
        2: 1,
        3: 1,
    }


def test_handshake_timing_respects_packet_order_and_direction(spark, like_a_cluster):
    client, server = (A, 1), (B, 2)
    steps = [
        (server, client, "0x0012"),
        (client, server, "0x0002"),
        (client, server, "0x0012"),
        (client, server, "0x0010"),
        (client, server, "0x0002"),
        (server, client, "0x0012"),
        (server, client, "0x0010"),
        (client, server, "0x0002"),
        (client, server, "0x0010"),
    ]
    packets = bronze(
        spark, [make_packet(float(ts), *step) for ts, step in enumerate(steps)]
    )
    (row,) = handshakes.compute_handshake_timing(packets).drop("session_id").collect()
    assert row == (A, 1.0, 5.0, 8.0, 7.0, 1, "established")


ENDPOINTS = st.tuples(st.sampled_from([A, B, LOOP]), st.sampled_from([None, 0, 80]))


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(ENDPOINTS, ENDPOINTS).filter(lambda pair: pair[0][0] != pair[1][0]),
        min_size=5,
    )
)
def test_session_keys_and_totals_are_independent_of_direction_and_partitioning(
    spark, endpoint_pairs
):
    forward = sessionize(
        bronze(spark, [make_packet(1.0, src, dst) for src, dst in endpoint_pairs])
    )
    reverse = sessionize(
        bronze(
            spark, [make_packet(1.0, dst, src) for src, dst in endpoint_pairs]
        ).repartition(3)
    )
    columns = ["session_id", "packet_count", "total_bytes"]
    assert_same_rows(forward[columns], reverse[columns])
    assert sum(row["packet_count"] for row in to_records(forward)) == len(
        endpoint_pairs
    )


def test_fanout_is_exact_for_small_counts(spark, awkward_dir):
    reference_sql = f"""
        SELECT ip_src, coalesce(day, -1) AS day_no, count(*) AS packets,
               count(DISTINCT ip_dst) AS peers,
               count(DISTINCT (ip_dst, coalesce(dport, 0), coalesce(ip_proto, 0))) AS services
        FROM (SELECT *, floor(t / 86400)::BIGINT AS day
              FROM ({load_sql_definition("keyed_packets")}) WHERE isfinite(t) AND t >= 0)
        GROUP BY ip_src, ROLLUP (day)
    """
    assert_same_rows(
        approx_host_fanout(spark, awkward_dir), run_sql(awkward_dir, reference_sql)
    )


def test_large_fanout_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    template = bronze(spark, [make_packet(0.0, (A, 1), (B, 2))])
    packets = template.selectExpr(
        "* EXCEPT (ip_dst)",
        "explode(transform(sequence(1, 100000), n -> string(n))) AS ip_dst",
    )
    estimates = traffic.estimate_fanout(packets).drop("packets")
    assert_same_rows(
        estimates,
        traffic.estimate_fanout(packets.union(packets).repartition(5)).drop("packets"),
    )
    for row in to_records(estimates):
        assert [row["peers"], row["services"]] == pytest.approx([100_000] * 2, rel=0.04)


def test_heavy_hitters_are_found_when_session_count_exceeds_sketch_capacity(spark):
    template = bronze(spark, [make_packet(0.0, (A, 1), (B, 2))])
    peers_expr = "transform(sequence(1, 50000), n -> string(if(n % 500 = 0, 0, n)))"
    packets = template.selectExpr(
        "* EXCEPT (ip_dst)", f"explode({peers_expr}) AS ip_dst"
    ).repartition(7)
    assert traffic.find_heavy_sessions(packets).collect() == [
        (f"0:2-{A}:1-6", 100, 50_000)
    ]
