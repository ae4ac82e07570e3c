"""Tests for listing, validating and decoding captures. All traffic and corruption is synthetic."""

import random
import re
from collections import Counter
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests import captures as c
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    index_by_key,
    to_records,
    stop,
)
from wireloom import schemas
from wireloom.jobs.ingest import (
    BronzeStore,
    decode_captures,
    export_captures,
    assign_packet_ids,
)
from wireloom.jobs.layers import LayerStore
from wireloom.operators import tcp
from wireloom.operators.flows import build_flows
from wireloom.operators.sessions import sessionize
from wireloom.plans import ingest
from wireloom.sources import captures
from wireloom.sources.exports import get_latest_export_path, read_json

CONVERSATION_FRAMES = [
    c.build_link_frame(packet) for packet in c.build_tcp_conversation()
]


def create_archived_captures(spark, files):
    rows = [
        {"file_path": path, "modified_at": datetime(2025, 7, 7), "file_bytes": data}
        for path, data in files.items()
    ]
    return captures.list_archived_captures(
        create_df(spark, schemas.CAPTURE_ARCHIVE, rows), ["in"]
    )


def decode_all(files):
    return [row for path, data in sorted(files.items()) for row in c.decode(path, data)]


def random_frame(rng, link_type):
    """Build a random frame that may have unusual options or truncated headers.

    Endpoints are drawn from a small set so that connections interleave.
    """
    edge_case_options = [
        c.MSS_1460,
        c.SACK,
        c.PAD,
        b"\x00",
        b"\x08\x0a" + c.SACK * 4,
        b"\x09\x01",
        b"\x02",
    ]
    options = rng.choices(
        [*edge_case_options, *[c.build_window_scale_option(rng.randrange(20))] * 6],
        k=rng.randrange(4),
    )
    flags = rng.choice([c.SYN, c.SYN | c.ACK, c.RST, 0xFFF] + [c.ACK] * 20)
    ports = rng.choices([80, 5000], k=2)
    seq_and_ack = [rng.choice([0, 2**32 - 1, rng.randrange(2**32)]) for _ in range(2)]
    protocol = rng.choice([6] * 8 + [17, 1])
    segment = c.build_tcp_segment(*ports, flags, *seq_and_ack, 999, b"".join(options))
    payload = c.build_udp_header(*ports) if protocol == 17 else segment
    if rng.random() < 0.2:
        packet = c.build_ipv6_packet(
            *rng.choices(["fd00::1", "fd00::2"], k=2), protocol, payload
        )
    else:
        hosts = rng.choices(["10.0.0.9", "200.0.0.10"], k=2)
        fragment = rng.choice([0, 0, 0, 0x4000, 0x2000, 0x2001])
        ip_options = rng.choice([b"", bytes(8)])
        packet = c.build_ipv4_packet(
            *hosts, protocol, payload, fragment=fragment, options=ip_options
        )
    vlans = rng.choices([0x8100, 0x88A8], k=rng.choice([0, 0, 1, 5]))
    frame = c.build_link_frame(
        packet, link_type, vlans, rng.choice([None] * 20 + [0x0806])
    )
    return frame[: rng.randrange(len(frame))] if rng.random() < 0.2 else frame


@pytest.fixture(scope="module")
def sample_files(small_dir):
    rows = pq.read_table(f"{small_dir}/capture_files.parquet").to_pylist()
    is_capture_path = re.compile(r"data/raw2?/[^/]*\.pcap").fullmatch
    return {
        row["file_path"]: row["file_bytes"]
        for row in rows
        if is_capture_path(row["file_path"])
    }


def test_tcp_conversation_decodes_to_expected_fields(spark):
    wraparound_frames = [
        c.build_link_frame(packet)
        for packet in c.build_tcp_conversation(seq=2**32 - 50)
    ]
    decoded = decode_captures(
        create_archived_captures(spark, {"in/a.pcap": c.build_pcap(wraparound_frames)})
    )
    columns = [
        "tcp_flags",
        "tcp_seq",
        "tcp_ack",
        "tcp_window_size",
        "tcp_len",
        "tcp_options_mss_val",
    ]
    assert [
        tuple(row) for row in decoded.packets.orderBy("frame_number")[columns].collect()
    ] == [
        ("0x0002", 0, 0, 1000, 0, 1460),
        ("0x0012", 0, 1, 1000, 0, None),
        ("0x0010", 1, 1, 4000, 0, None),
        ("0x0018", 1, 1, 4000, 100, None),
        ("0x0011", 1, 101, 8000, 0, None),
    ]


def test_byte_order_and_resolution_have_no_effect_and_link_type_only_changes_length(
    spark,
):
    files, header_bytes = {}, {}
    for (link_type, size), byte_order, nanos in product(
        {1: 14, 101: 0, 113: 16}.items(), "<>", (0, 1)
    ):
        path = f"in/{link_type}{byte_order}{nanos}.pcap"
        frames = [
            c.build_link_frame(packet, link_type)
            for packet in c.build_tcp_conversation()
        ]
        files[path], header_bytes[path] = (
            c.build_pcap(frames, link_type, byte_order, nanos),
            size,
        )
    packets = to_records(
        decode_captures(create_archived_captures(spark, files)).packets
    )
    for packet in packets:
        packet["frame_len"] -= header_bytes[packet.pop("file_path")]
    assert (
        list(Counter(tuple(packet.values()) for packet in packets).values()) == [12] * 5
    )


def test_corrupt_files_are_skipped_entirely_and_reported(spark):
    valid_pcap = c.build_pcap(CONVERSATION_FRAMES)
    cases = {
        "in/sound.pcap": (valid_pcap, None, 5),
        "in/snapped.pcap": (c.build_pcap(CONVERSATION_FRAMES, snap=30), None, 5),
        "in/header only.pcap": (valid_pcap[:24], None, 0),
        "in/empty.pcap": (b"", "bad_header", 0),
        "in/short.pcap": (valid_pcap[:23], "bad_header", 0),
        "in/magic.pcap": (b"\n\r\r\n" + valid_pcap[4:], "bad_header", 0),
        "in/radio.pcap": (
            c.build_pcap(CONVERSATION_FRAMES, link=105)[:-1],
            "unsupported_link",
            0,
        ),
        "in/cut record.pcap": (valid_pcap[:30], "truncated", 0),
        "in/cut frame.pcap": (valid_pcap[:-1], "truncated", 0),
    }
    ignored_files = dict.fromkeys(
        ["in/deep/a.pcap", "in/a.PCAP", "in/a.pcap.bak", "in2/a.pcap"], valid_pcap
    )
    files = {path: data for path, (data, _, _) in cases.items()}
    decoded = decode_captures(create_archived_captures(spark, files | ignored_files))
    report = {
        r["file_path"]: (r["ok"], r["error"], r["packets"])
        for r in to_records(decoded.report)
    }
    assert report == {
        path: (not error, error, n) for path, (_, error, n) in cases.items()
    }
    assert decoded.packets.count() == 10


@pytest.mark.parametrize("source", ["archive", "folder"])
def test_decodes_random_frames_across_block_and_chunk_boundaries(
    spark, tmp_path, monkeypatch, source
):
    monkeypatch.setattr(captures, "BLOCK_BYTES", 700)
    monkeypatch.setattr(tcp, "FRAMES_PER_STRETCH", 17)
    rng = random.Random(3)
    folder = "in" if source == "archive" else str(tmp_path)
    files = {
        f"{folder}/{n}.pcap": c.build_pcap(
            [random_frame(rng, link_type) for _ in range(700)], link_type
        )
        for n, link_type in enumerate([1, 1, 101, 113])
    }
    if source == "archive":
        listing = create_archived_captures(spark, files)
    else:
        for path, data in files.items():
            (tmp_path / path).write_bytes(data)
        listing = captures.list_folder_captures(spark, [folder])
    expected = [
        row | {"id": packet_id} for packet_id, row in enumerate(decode_all(files), 1)
    ]
    assert_same_rows(
        assign_packet_ids(decode_captures(listing)).drop("loaded_at"), expected
    )


def test_sample_captures_are_listed_and_reported(spark, small_dir, sample_files):
    listing = ingest.capture_listing(spark, small_dir).orderBy("file_order").collect()
    ordered_files = enumerate(sorted(sample_files.items()), 1)
    assert listing == [
        (path, len(data), file_order) for file_order, (path, data) in ordered_files
    ]
    report = index_by_key(ingest.capture_ingest_report(spark, small_dir), "file_path")
    assert report.keys() == sample_files.keys()
    for path, row in report.items():
        error, _, records = c.read_records(sample_files[path])
        wire_bytes = sum(wire_len for _, wire_len, _ in records)
        assert (row["error"], row["packets"], row["wire_bytes"]) == (
            error,
            len(records),
            wire_bytes,
        )


def test_sample_tcp_fields_match_sequential_decoder(spark, small_dir, sample_files):
    result_df = ingest.tcp_relative_fields(spark, small_dir)
    segments = [row for row in decode_all(sample_files) if row["tcp_flags"]]
    assert_same_rows(
        result_df, [{name: row[name] for name in result_df.columns} for row in segments]
    )


def test_sample_captures_produce_expected_gold_flows(spark, small_dir, sample_files):
    packets = [
        row | {"id": packet_id}
        for packet_id, row in enumerate(decode_all(sample_files), 1)
    ]
    expected_df = build_flows(sessionize(create_df(spark, schemas.BRONZE, packets)))
    assert_same_rows(ingest.captures_to_gold(spark, small_dir), expected_df)


def test_export_replaces_previous_export_and_round_trips(spark, tmp_path):
    folder = tmp_path / "raw 100%"
    output_dir = str(tmp_path / "out")
    (folder / "old.pcap").mkdir(parents=True)
    (folder / "_hidden + odd.pcap").write_bytes(
        c.build_pcap(CONVERSATION_FRAMES, nanos=True, start=0)
    )
    (folder / "empty.pcap").write_bytes(b"")
    folders = [str(folder), str(tmp_path / "missing")]
    export_captures(spark, folders, output_dir)
    (folder / "late.pcap").write_bytes(c.build_pcap(CONVERSATION_FRAMES))
    packets_df = export_captures(spark, folders, output_dir)

    summary = read_json(spark, f"{output_dir}/ingest_summary")
    assert (summary["files_succeeded"], summary["files_failed"], summary["rows"]) == (
        2,
        1,
        10,
    )
    assert summary["export_bytes"] > 0
    loaded_df = BronzeStore(spark, output_dir).load_files(
        [get_latest_export_path(spark, f"{output_dir}/packets_csv")]
    )
    assert_same_rows(loaded_df.select(*schemas.PACKET), packets_df.drop("file_path"))


def test_export_with_no_input_files_returns_no_rows(spark, tmp_path):
    assert (
        export_captures(
            spark, [str(tmp_path / "missing")], str(tmp_path / "out")
        ).count()
        == 0
    )


def test_resumed_run_reuses_completed_bronze_table(spark, tmp_path, monkeypatch):
    (tmp_path / "a.pcap").write_bytes(c.build_pcap(CONVERSATION_FRAMES[:2]))
    (tmp_path / "b.pcap").write_bytes(
        c.build_pcap(CONVERSATION_FRAMES[2:], start=1_751_846_401)
    )
    crashed_store = LayerStore(spark, str(tmp_path / "out"), run_id="monday")
    monkeypatch.setattr(crashed_store.silver, "replace", stop)
    with pytest.raises(SimulatedCrash):
        crashed_store.rebuild_from_folders([str(tmp_path)])

    resumed_store = LayerStore(spark, str(tmp_path / "out"), run_id="monday")
    (flow,) = to_records(resumed_store.rebuild_from_folders([str(tmp_path)]))
    assert (flow["flow_id"], flow["label"]) == (
        "10.0.0.10:80-10.0.0.9:5000-6",
        "benign",
    )
    assert (
        len(resumed_store.bronze.history()) == 1
        and resumed_store.bronze.read().count() == 5
    )
