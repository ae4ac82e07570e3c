"""Maintain the anomaly table, which holds the latest valid finding for each id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom import schemas
from wireloom.functions.times import utc_now
from wireloom.operators.constraints import ANOMALY_CONSTRAINTS, enforce_constraints
from wireloom.operators.findings import (
    build_rule_findings,
    validate_findings,
    deduplicate_findings,
)
from wireloom.runtime import run_concurrently, materialize
from wireloom.sources.tables import Table


class AnomalyStore:
    """Manages the ``anomalies`` and ``rejected_findings`` tables under one base path."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.anomalies = Table(
            spark, f"{base_path}/anomalies", schemas.ANOMALIES, key=["anomaly_id"]
        )
        self.rejected = Table(
            spark,
            f"{base_path}/rejected_findings",
            {**schemas.ANOMALIES, "reason": "string"},
        )

    def load(self, findings: DataFrame) -> DataFrame:
        """Upsert valid findings, quarantine invalid ones, and return the anomaly table.

        Only findings that supersede the stored one are written, so a repeated load adds no rows.
        """
        validated_df = materialize(
            validate_findings(schemas.conform_to_schema(findings, schemas.ANOMALIES))
        )
        valid_df = validated_df.filter("reason IS NULL").drop("reason")
        existing_df = self.anomalies.read(
            matching=valid_df.select("anomaly_id").distinct()
        )
        updates_df = deduplicate_findings(valid_df.union(existing_df)).subtract(
            existing_df
        )
        newly_rejected_df = validated_df.filter("reason IS NOT NULL").subtract(
            self.rejected.read()
        )
        run_concurrently(
            self.spark,
            lambda: self.anomalies.upsert(updates_df),
            lambda: self.rejected.append(newly_rejected_df),
        )
        return self.anomalies.read()

    def record_rule_findings(self, sessions: DataFrame) -> DataFrame:
        """Upsert and return the label rule findings. Ids are stable, so reruns add no duplicates."""
        findings = materialize(
            build_rule_findings(sessions).withColumn("detected_at", utc_now())
        )
        enforce_constraints(findings, "rule findings", ANOMALY_CONSTRAINTS)
        return self.anomalies.upsert(findings)
