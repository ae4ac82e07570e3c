"""Queries on capture files and packet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.jobs.ingest import audit_exports, decode_captures
from wireloom.jobs.layers import LayerStore
from wireloom.operators.ordering import add_row_numbers
from wireloom.runtime import new_workspace
from wireloom.sources.captures import index_captures, ingest_report
from wireloom.sources.datasets import load, load_captures


def capture_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the capture files that an ingest run would read, with their sizes and order."""
    files = load_captures(spark, data_dir).select("file_path", "size_bytes")
    return add_row_numbers(files, [], ["file_path"], "file_order")


def capture_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decode status, failure reason and packet count of each capture file."""
    return ingest_report(index_captures(load_captures(spark, data_dir)))


def tcp_relative_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TCP frame's relative sequence and ACK numbers and scaled window size."""
    packets = decode_captures(load_captures(spark, data_dir)).packets
    return packets.filter("tcp_flags IS NOT NULL").select(
        "file_path", "frame_number", "tcp_seq", "tcp_ack", "tcp_window_size"
    )


def captures_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze, silver and gold tables from raw captures and return the labelled flows."""
    store = LayerStore(spark, new_workspace(spark, "captures-to-gold"))
    return store.rebuild_from_captures(load_captures(spark, data_dir)).drop(
        "created_at"
    )


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid, empty and invalid line counts and missing columns for each packet export."""
    lines = load(spark, data_dir, "packet_export_lines")
    return audit_exports(lines, new_workspace(spark, "export-audit"))
