"""Ingestion jobs for capture files, packet CSV exports and feature CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.functions.times import utc_now
from wireloom.operators.csv_records import (
    FEATURE_LAYOUT,
    PACKET_LAYOUT,
    bad_lines,
    good_lines,
    summarize_line_quality,
    assign_line_ids,
    parse_lines,
    summarize_runs,
)
from wireloom.operators.joins import lookup_join
from wireloom.operators.ordering import add_running_totals
from wireloom.operators.tcp import decode_packets
from wireloom.runtime import (
    run_concurrently,
    materialize,
    collect_scalar,
    repartition_if_needed,
)
from wireloom.sources.captures import (
    list_folder_captures,
    index_captures,
    ingest_report,
    read_frames,
)
from wireloom.sources.exports import export_bytes, write_packet_csv, write_json
from wireloom.sources.tables import Table, generate_tag
from wireloom.sources.text import read_lines

log = logging.getLogger(__name__)

BAD_LINES_SCHEMA = {
    "file_path": "string",
    "line_no": "bigint",
    "reason": "string",
    "line_text": "string",
}
LINE_QUALITY_SCHEMA = {
    "file_path": "string",
    "data_lines": "bigint",
    "empty_lines": "bigint",
    "wrong_field_count": "bigint",
    "bad_numbers": "bigint",
    "good_lines": "bigint",
    "missing_columns": "int",
}


class DecodedCaptures(NamedTuple):
    """Packets decoded from the valid capture files, and an ingest report covering all files."""

    packets: DataFrame
    report: DataFrame


def decode_captures(captures: DataFrame) -> DecodedCaptures:
    """Validate and decode capture files. Corrupt files are skipped entirely and reported."""
    index = materialize(index_captures(captures))
    return DecodedCaptures(
        decode_packets(read_frames(captures, index)), ingest_report(index)
    )


def assign_packet_ids(decoded: DecodedCaptures, after_id: int = 0) -> DataFrame:
    """Return bronze rows with sequential IDs in file and frame order, using per-file offsets."""
    offsets = add_running_totals(decoded.report, [], ["file_path"], ["packets"])
    return (
        lookup_join(
            decoded.packets,
            offsets.select("file_path", "packets_before"),
            ["file_path"],
        )
        .withColumn("id", F.col("packets_before") + F.col("frame_number") + after_id)
        .withColumn("loaded_at", utc_now())
        .drop("packets_before")
    )


def export_captures(
    spark: SparkSession, folders: Sequence[str], output: str
) -> DataFrame:
    """Decode the captures in the given folders into one CSV export and return the packets.

    Writes ``packets``, ``packets_csv``, ``ingest_report`` and ``ingest_summary`` under ``output``.
    """
    decoded = decode_captures(list_folder_captures(spark, folders))
    packets, report = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/packets").replace(decoded.packets),
        lambda: Table(spark, f"{output}/ingest_report").replace(decoded.report),
    )
    export = write_packet_csv(packets, f"{output}/packets_csv")
    (totals,) = report.selectExpr(
        "count_if(ok) AS files_succeeded",
        "count_if(NOT ok) AS files_failed",
        "coalesce(sum(packets), 0) AS rows",
    ).collect()
    size_bytes = export_bytes(spark, f"{output}/packets_csv")
    summary = totals.asDict() | {"export": export, "export_bytes": size_bytes}
    write_json(spark, summary, f"{output}/ingest_summary")
    log.info("Ingested captures: %s", summary)
    return packets


class BronzeStore:
    """Append-only packet table, with a log of loaded files and a quarantine table for bad lines.

    The packet write comes last and commits the load. Earlier writes from an interrupted load are
    ignored, so its files are still treated as new.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.packets = Table(spark, f"{folder}/bronze", schemas.BRONZE)
        self._files = Table(spark, f"{folder}/bronze_files", LINE_QUALITY_SCHEMA)
        self._bad_lines = Table(spark, f"{folder}/bronze_bad_lines", BAD_LINES_SCHEMA)

    def loaded_files(self) -> DataFrame:
        """Return one row per loaded file, with its counts of valid and invalid lines."""
        return self._files.read_tagged(self.packets.tags())

    def bad_lines(self) -> DataFrame:
        """Return the quarantined lines from the loaded files."""
        return self._bad_lines.read_tagged(self.packets.tags())

    def load_files(self, paths: Sequence[str]) -> DataFrame:
        """Append the valid lines of CSV files not yet loaded, and return the new packets."""
        lines = read_lines(self.spark, paths)
        tag = generate_tag()
        if self.packets.current():
            loaded_paths = self.loaded_files().select("file_path")
            lines = lookup_join(lines, loaded_paths, ["file_path"], "left_anti")
        parsed_lines = parse_lines(lines, PACKET_LAYOUT)
        run_summaries = materialize(summarize_runs(parsed_lines))
        new_packets, *_ = run_concurrently(
            self.spark,
            lambda: assign_line_ids(parsed_lines, run_summaries, self._last_id()),
            lambda: self._files.append(summarize_line_quality(run_summaries), tag),
            lambda: self._bad_lines.append(bad_lines(run_summaries), tag),
        )
        return self.packets.append(new_packets.withColumn("loaded_at", utc_now()), tag)

    def _last_id(self) -> int:
        """Return the max ID, which is in the latest non-empty write regardless of its source."""
        batches = (
            self.packets.read_tagged([version.tag])
            for version in self.packets.current()[::-1]
        )
        max_ids = (collect_scalar(batch, "max(id)") for batch in batches)
        return next((max_id for max_id in max_ids if max_id is not None), 0)


def audit_exports(lines: DataFrame, output: str) -> DataFrame:
    """Validate packet exports, write ``bad_lines`` and return per-file line counts."""
    lines = repartition_if_needed(lines, "file_path", "line_no")
    run_summaries = materialize(summarize_runs(parse_lines(lines, PACKET_LAYOUT)))
    Table(lines.sparkSession, f"{output}/bad_lines", BAD_LINES_SCHEMA).replace(
        bad_lines(run_summaries)
    )
    return summarize_line_quality(run_summaries)


def store_features(parsed_lines: DataFrame, output: str) -> DataFrame:
    """Overwrite ``features``, ``bad_lines`` and ``line_counts``, and return the features."""
    spark = parsed_lines.sparkSession

    def write_quality_tables() -> None:
        run_summaries = materialize(summarize_runs(parsed_lines))
        Table(spark, f"{output}/bad_lines", BAD_LINES_SCHEMA).replace(
            bad_lines(run_summaries)
        )
        Table(spark, f"{output}/line_counts", LINE_QUALITY_SCHEMA).replace(
            summarize_line_quality(run_summaries)
        )

    features_table = Table(spark, f"{output}/features")
    return run_concurrently(
        spark,
        lambda: features_table.replace(good_lines(parsed_lines)),
        write_quality_tables,
    )[0]


def load_feature_files(
    spark: SparkSession, paths: Sequence[str], output: str
) -> DataFrame:
    """Parse the reduced features from CSV files or folders and save them via ``store_features``."""
    return store_features(parse_lines(read_lines(spark, paths), FEATURE_LAYOUT), output)
