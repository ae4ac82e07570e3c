"""Ingest packets from new capture files into the bronze table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wireloom import schemas
from wireloom.jobs.ingest import decode_captures, assign_packet_ids
from wireloom.runtime import collect_scalar
from wireloom.sources import pcap
from wireloom.sources.captures import list_folder_captures
from wireloom.sources.datasets import MAX_FILE_AGE
from wireloom.sources.tables import Table
from wireloom.streaming.runner import start_stream

INGEST_REPORT_SCHEMA = {
    "file_path": "string",
    "ok": "boolean",
    "error": "string",
    "packets": "bigint",
    "wire_bytes": "bigint",
    "size_bytes": "bigint",
}
_FILE_LISTING_SCHEMA = {"file_path": "string", "size_bytes": "bigint"}
_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class CaptureStream:
    """Write packets and their ``file_path`` to ``bronze``, with a per-file ``ingest_report``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.bronze = Table(
            spark, f"{output_dir}/bronze", {**schemas.BRONZE, "file_path": "string"}
        )
        self.report = Table(spark, f"{output_dir}/ingest_report", INGEST_REPORT_SCHEMA)
        self._listed = Table(spark, f"{output_dir}/listed_files", _FILE_LISTING_SCHEMA)
        self._checkpoint = f"{self.bronze.path}/_stream"

    def start(
        self, captures_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Ingest streaming captures, such as ``list_archived_captures`` applied to a stream."""
        return start_stream(
            captures_df, self._append, self._checkpoint, interval=interval
        )

    def watch(
        self, input_dirs: Sequence[str], interval: str | None = None
    ) -> StreamingQuery:
        """Ingest new files from ``input_dirs``. Move files in only once they are fully written."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_DDL)
        reader = reader.options(
            pathGlobFilter=f"*{pcap.SUFFIX}", maxFileAge=MAX_FILE_AGE
        )
        streams = (
            reader.load(f"{path}/*{pcap.SUFFIX}").select("path") for path in input_dirs
        )
        file_events_df = reduce(DataFrame.union, streams)

        # Spark's file source omits empty files, so use it only to trigger a directory listing.
        def ingest_new_files(_: DataFrame, tag: str) -> None:
            seen_files_df = self._listed.read().select("file_path")
            new_files_df = list_folder_captures(self.spark, input_dirs).join(
                seen_files_df, "file_path", "left_anti"
            )
            self._append(self._listed.append(new_files_df, tag), tag)

        return start_stream(
            file_events_df, ingest_new_files, self._checkpoint, interval=interval
        )

    def _append(self, captures_df: DataFrame, tag: str) -> None:
        decoded = decode_captures(captures_df)
        last_packet_id = collect_scalar(self.report.read(), "sum(packets)") or 0
        self.bronze.append(assign_packet_ids(decoded, last_packet_id), tag)
        self.report.append(decoded.report, tag)
