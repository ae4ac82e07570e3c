"""Queries that run streaming jobs to completion over a dataset and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.jobs.training import train_forest_bundle
from wireloom.runtime import new_workspace
from wireloom.sources.captures import list_archived_captures
from wireloom.sources.datasets import CAPTURE_FOLDERS, load, load_stream
from wireloom.streaming.captures import CaptureStream
from wireloom.streaming.flows import AgreementStream, GoldStream, ScoringStream
from wireloom.streaming.packets import (
    IdleFlowStream,
    SessionStream,
    SynFloodStream,
    TrafficStream,
)
from wireloom.streaming.runner import await_streams


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream capture files into the bronze table and return packet statistics per file."""
    job = CaptureStream(spark, new_workspace(spark, "capture-stream"))
    archive = load_stream(spark, data_dir, "capture_files")
    await_streams(job.start(list_archived_captures(archive, CAPTURE_FOLDERS)))
    return (
        job.bronze.read()
        .groupBy("file_path")
        .agg(
            F.count("*").alias("packets"),
            F.expr("count(ip_src, ip_dst) AS ipv4_packets"),
            F.count("tcp_flags").alias("tcp_packets"),
            F.sum("frame_len").alias("wire_bytes"),
            F.min("frame_time_epoch").alias("first_time"),
            F.max("frame_time_epoch").alias("last_time"),
        )
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sessions from a packet stream into the silver table and return its final state."""
    job = SessionStream(spark, new_workspace(spark, "session-stream"))
    await_streams(job.start(load_stream(spark, data_dir, "bronze_packets")))
    return job.silver.read().drop("created_at")


def stream_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a packet stream into labelled flows using a ten-minute idle timeout."""
    job = IdleFlowStream(spark, new_workspace(spark, "idle-stream"))
    await_streams(job.start(load_stream(spark, data_dir, "bronze_packets")))
    return job.flows.read().select(
        "session_id",
        "first_id",
        "start_time",
        "end_time",
        "packet_count",
        "total_bytes",
        "label",
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming packet, byte and flag counts by five-minute window and traffic type."""
    job = TrafficStream(spark, new_workspace(spark, "traffic-stream"))
    await_streams(job.start(load_stream(spark, data_dir, "bronze_packets")))
    return job.windows.read()


def stream_syn_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for one-minute windows in which a host received many SYNs but answered few."""
    job = SynFloodStream(spark, new_workspace(spark, "flood-stream"))
    await_streams(job.start(load_stream(spark, data_dir, "bronze_packets")))
    return job.active_alerts()


def stream_gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flows from a session stream to the gold table and return hourly class counts."""
    job = GoldStream(spark, new_workspace(spark, "gold-stream"))
    await_streams(*job.start(load_stream(spark, data_dir, "session_archive")))
    return job.hourly.read()


def stream_flow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a flow stream with a saved random forest, returning each flow's class and action."""
    output_dir = new_workspace(spark, "scoring-stream")
    bundle = train_forest_bundle(
        load(spark, data_dir, "flow_features"), f"{output_dir}/bundle"
    )
    job = ScoringStream(spark, output_dir, bundle)
    await_streams(job.start(load_stream(spark, data_dir, "flow_features")))
    return job.scored.read().drop("all_probabilities")


def stream_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction and analyst review streams to check whether they agree."""
    job = AgreementStream(spark, new_workspace(spark, "agreement-stream"))
    predictions = load_stream(spark, data_dir, "prediction_log")
    reviews = load_stream(spark, data_dir, "analyst_reviews")
    await_streams(
        job.start(predictions, reviews, load(spark, data_dir, "verdict_classes"))
    )
    return job.pairs.read()
