"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import captures
from tests.helpers import SimulatedCrash, assert_same_rows, index_by_key, run_sql
from wireloom.plans.definitions import load_sql_definition
from wireloom.plans.streams import stream_capture_ingest
from wireloom.sources.datasets import TABLES, load, load_captures, stream_parquet
from wireloom.sources.tables import Table
from wireloom.streaming.captures import CaptureStream
from wireloom.streaming.flows import AgreementStream, GoldStream, ScoringStream
from wireloom.streaming.packets import (
    IdleFlowStream,
    SessionStream,
    SynFloodStream,
    TrafficStream,
)
from wireloom.streaming.runner import await_streams

NUM_CHUNKS = 3


def run_and_crash_after_a_write(start_queries):
    """Run streams and simulate a crash after a table write, before Spark commits the micro-batch."""
    original_publish = Table.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "publish", publish_and_crash)
        await_streams(*start_queries())


class StreamFeeder:
    """Feeds a dataset's tables to streams in random chunks, restarting the streams for each chunk."""

    def __init__(self, spark, data_dir, input_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = input_dir

    def run(self, start_queries, *tables):
        def start_all():
            streams = [
                stream_parquet(self.spark, f"{self.folder}/{t}", TABLES[t])
                for t in tables
            ]
            queries = start_queries(*streams)
            return queries if isinstance(queries, list) else [queries]

        for chunk_index in range(NUM_CHUNKS):
            for table in tables:
                df = load(self.spark, self.data_dir, table).coalesce(1)
                chunk_df = df.filter(F.floor(F.rand(1) * NUM_CHUNKS) == chunk_index)
                chunk_df.write.mode("append").parquet(f"{self.folder}/{table}")
            if chunk_index == 1:
                run_and_crash_after_a_write(start_all)
            await_streams(*start_all())

    def assert_result(self, df, definition_name):
        expected = run_sql(self.data_dir, load_sql_definition(definition_name))
        assert expected.num_rows > 0
        assert_same_rows(df.select(*expected.column_names), expected)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return StreamFeeder(spark, awkward_dir, tmp_path / "in")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_sessions(spark, feed, output):
    job = SessionStream(spark, output)
    feed.run(job.start, "bronze_packets")
    feed.assert_result(job.silver.read(), "stream_silver_upsert")


def test_idle_flows(spark, feed, output):
    job = IdleFlowStream(spark, output)
    feed.run(job.start, "bronze_packets")
    feed.assert_result(job.flows.read(), "stream_idle_sessions")


def test_traffic_windows(spark, feed, output):
    job = TrafficStream(spark, output)
    original_conf = spark.conf.getAll
    feed.run(job.start, "bronze_packets")
    feed.assert_result(job.windows.read(), "stream_traffic_windows")
    assert spark.conf.getAll == original_conf


def test_syn_floods(spark, feed, output):
    job = SynFloodStream(spark, output)
    feed.run(job.start, "bronze_packets")
    feed.assert_result(job.active_alerts(), "stream_syn_flood_alerts")

    syns = load(spark, feed.data_dir, "bronze_packets").filter("tcp_flags = '0x0002'")
    late_syn_acks = syns.withColumns(
        {"ip_src": F.col("ip_dst"), "tcp_flags": F.lit("0x0012")}
    )
    late_syn_acks.write.mode("append").parquet(f"{feed.folder}/bronze_packets")
    await_streams(
        job.start(
            stream_parquet(spark, f"{feed.folder}/bronze_packets", dict(syns.dtypes))
        )
    )
    assert job.active_alerts().count() == 0


def test_gold_and_hourly_counts(spark, feed, output):
    job = GoldStream(spark, output)
    feed.run(job.start, "session_archive")
    feed.assert_result(job.gold.read(), "gold_refresh")
    feed.assert_result(job.hourly.read(), "stream_gold_labels")


def test_review_agreement(spark, feed, output):
    job = AgreementStream(spark, output)
    verdict_classes = load(spark, feed.data_dir, "verdict_classes")
    feed.run(
        lambda *streams: job.start(*streams, verdict_classes),
        "prediction_log",
        "analyst_reviews",
    )
    feed.assert_result(job.pairs.read(), "stream_review_agreement")
    assert index_by_key(job.reviews.read(), "review_id") and index_by_key(
        job.predictions.read(), "prediction_id"
    )


def test_ingests_captures_from_watched_directories(spark, tmp_path, output):
    valid_pcap = captures.build_pcap(
        [
            captures.build_link_frame(packet)
            for packet in captures.build_tcp_conversation()
        ]
    )
    # Synthetic captures: two valid, one empty, one truncated and two that should be ignored.
    file_batches = [
        {
            "raw/z.pcap": valid_pcap,
            "raw/notes.txt": valid_pcap,
            "raw/old.pcap/deep.pcap": valid_pcap,
        },
        {"raw2/a (copy).pcap": valid_pcap, "raw/cut.pcap": valid_pcap[:-1]},
        {"raw/empty.pcap": b""},
    ]
    job = CaptureStream(spark, output)
    input_dirs = [f"{tmp_path}/raw", f"{tmp_path}/raw2"]
    for files in file_batches:
        for name, data in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(data)
        run_and_crash_after_a_write(lambda: [job.watch(input_dirs)])
        await_streams(job.watch(input_dirs))

    valid_paths = [f"{tmp_path}/raw/z.pcap", f"{tmp_path}/raw2/a (copy).pcap"]
    packets = [row for path in valid_paths for row in captures.decode(path, valid_pcap)]
    expected = [row | {"id": packet_id} for packet_id, row in enumerate(packets, 1)]
    assert_same_rows(job.bronze.read().drop("loaded_at"), expected)
    errors = sorted(row.error or "" for row in job.report.read().collect())
    assert errors == ["", "", "bad_header", "truncated"]


def test_stream_capture_ingest_stores_all_decoded_frames(spark, small_dir):
    expected = []
    for row in load_captures(spark, small_dir).collect():
        if packets := captures.decode(row.file_path, row.file_bytes):
            timestamps = [packet["frame_time_epoch"] for packet in packets]
            summary = {
                "file_path": row.file_path,
                "packets": len(packets),
                "ipv4_packets": sum(bool(p["ip_src"] and p["ip_dst"]) for p in packets),
                "tcp_packets": sum(bool(packet["tcp_flags"]) for packet in packets),
                "wire_bytes": sum(packet["frame_len"] for packet in packets),
            }
            expected.append(
                summary | {"first_time": min(timestamps), "last_time": max(timestamps)}
            )
    assert_same_rows(stream_capture_ingest(spark, small_dir), expected)
