"""Full refresh of the silver and gold layers, and CSV export of gold."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.functions.features import REDUCED_FEATURES
from wireloom.functions.times import utc_now
from wireloom.jobs.ingest import decode_captures, assign_packet_ids
from wireloom.operators import session_reports
from wireloom.operators.constraints import (
    GOLD_CONSTRAINTS,
    enforce_constraints,
    find_duplicate_keys,
)
from wireloom.operators.evidence import extract_malicious_packets
from wireloom.operators.flows import (
    build_flows,
    select_features,
    with_label,
    with_stored_label,
)
from wireloom.operators.sessions import sessionize
from wireloom.runtime import run_concurrently, materialize, stage
from wireloom.sources.captures import list_folder_captures
from wireloom.sources.exports import read_csv, write_csv, write_report
from wireloom.sources.tables import Table

log = logging.getLogger(__name__)

REDUCED_EXPORT_SCHEMA = {
    "flow_id": "string",
    **dict.fromkeys(REDUCED_FEATURES, "double"),
    "label": "string",
}


class LayerStore:
    """Bronze, silver and gold tables in one folder. Each table is overwritten atomically.

    With a ``run_id``, a restarted run skips the writes it has already completed.

    A null protocol and protocol 0 on the same endpoints produce two sessions with the same ID.
    ``shared_ids`` sets the duplicate ID policy for every write to gold: "keep" retains both flows
    and records the ID in ``shared_session_ids``, while "refuse" fails without overwriting gold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_id: str | None = None,
        shared_ids: Literal["keep", "refuse"] = "keep",
    ):
        if shared_ids not in ("keep", "refuse"):
            raise ValueError(
                f"Shared ids can be 'keep' or 'refuse', not {shared_ids!r}."
            )
        self.spark = spark
        self.folder = folder
        self.run_id = run_id
        self.shared_ids = shared_ids
        self.bronze = Table(spark, f"{folder}/bronze", schemas.BRONZE)
        self.silver = Table(spark, f"{folder}/silver", schemas.SILVER)
        self.gold = Table(spark, f"{folder}/gold", schemas.GOLD)

    def refresh_silver(self, packets: DataFrame) -> DataFrame:
        """Sessionize the packets, overwrite silver and report duplicate session IDs."""
        sessions = self._replace(self.silver, sessionize(packets))
        self._report_shared_ids(sessions)
        return sessions

    def refresh_gold(self, sessions: DataFrame) -> DataFrame:
        """Build flows from the sessions, check key constraints and overwrite gold."""
        flows = build_flows(sessions)
        is_strict = self.shared_ids == "refuse"
        enforce_constraints(
            flows if is_strict else flows.filter("flow_id IS NULL"),
            "gold",
            GOLD_CONSTRAINTS,
        )
        if not is_strict:
            self._report_shared_ids(sessions)
        return self._replace(self.gold, flows)

    def rebuild(self, packets: DataFrame) -> DataFrame:
        """Rebuild silver and gold, write ``reports`` and ``gold_csv``; return the label summary."""
        sessions = self._replace(self.silver, sessionize(packets))
        labelled_sessions = with_label(sessions)
        summary = session_reports.summarize_labels(labelled_sessions)
        run_concurrently(
            self.spark,
            lambda: self._publish_gold(sessions),
            lambda: self._report(
                "handshakes", session_reports.summarize_handshakes(sessions)
            ),
            lambda: self._report(
                "top_syn", session_reports.find_largest_syn_sessions(sessions)
            ),
            lambda: self._report(
                "borderline", session_reports.compare_borderline(labelled_sessions)
            ),
            lambda: self._report("labels", summary),
        )
        return summary

    def rebuild_from_captures(self, captures: DataFrame) -> DataFrame:
        """Rebuild all three layers from capture files, write ``gold_csv`` and return gold."""
        if self.bronze.holds(self.run_id):
            packets = self.bronze.read_tagged([self.run_id])
        else:
            decoded = decode_captures(captures)
            Table(self.spark, f"{self.folder}/ingest_report").replace(decoded.report)
            packets = self.bronze.replace(assign_packet_ids(decoded), self.run_id)
        return self._publish_gold(self._replace(self.silver, sessionize(packets)))

    def rebuild_from_folders(self, folders: Sequence[str]) -> DataFrame:
        """Run ``rebuild_from_captures`` on the capture files in the given folders."""
        return self.rebuild_from_captures(list_folder_captures(self.spark, folders))

    def _replace(self, table: Table, df: DataFrame) -> DataFrame:
        return table.replace(df.withColumn("created_at", utc_now()), self.run_id)

    def _publish_gold(self, sessions: DataFrame) -> DataFrame:
        flows = self.refresh_gold(sessions)
        write_csv(flows, f"{self.folder}/gold_csv", self.run_id)
        return flows

    def _report(self, name: str, report: DataFrame) -> None:
        write_report(report, f"{self.folder}/reports/{name}", self.run_id)

    def _report_shared_ids(self, sessions: DataFrame) -> None:
        table = Table(self.spark, f"{self.folder}/shared_session_ids")
        if duplicate_count := table.replace(
            find_duplicate_keys(sessions, "session_id"), self.run_id
        ).count():
            log.warning(
                "%d session ids occur twice; see %s", duplicate_count, table.path
            )


def report_stored_labels(
    sessions: DataFrame, flows: DataFrame, output: str
) -> DataFrame:
    """Write the ``labels`` and ``borderline`` reports using the labels stored in a gold table.

    Sessions relabelled in gold (e.g. by merged reviews) are counted under their new label.
    Returns the ``labels`` report.
    """
    labelled_sessions = stage(
        with_stored_label(sessions, flows).select("label", "packet_count", "duration")
    )
    summary = materialize(
        session_reports.summarize_labels(labelled_sessions).drop("total_packets")
    )
    run_concurrently(
        sessions.sparkSession,
        lambda: write_report(summary, f"{output}/labels"),
        lambda: write_report(
            session_reports.compare_borderline(labelled_sessions),
            f"{output}/borderline",
        ),
    )
    return summary


def store_evidence(packets: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``evidence`` table with the packets of all malicious sessions."""
    return Table(packets.sparkSession, f"{output}/evidence").replace(
        extract_malicious_packets(packets)
    )


def export_gold(flows: DataFrame, output: str) -> DataFrame:
    """Write ``gold_csv`` and ``gold_reduced_csv``, then read back and return the reduced export."""
    spark = flows.sparkSession
    reduced_path = f"{output}/gold_reduced_csv"
    reduced_flows = (
        select_features(flows, REDUCED_FEATURES, keep=["flow_id", "label"])
        .withColumn("label", F.nullif("label", F.lit("")))
        .select(*REDUCED_EXPORT_SCHEMA)
    )
    run_concurrently(
        spark,
        lambda: write_csv(flows, f"{output}/gold_csv"),
        lambda: write_csv(reduced_flows, reduced_path),
    )
    return read_csv(spark, reduced_path, REDUCED_EXPORT_SCHEMA)
