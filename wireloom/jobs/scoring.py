"""Batch scoring of flows and capture files with a saved model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.labels import MALICIOUS
from wireloom.functions.risk import risk_tier
from wireloom.jobs.ingest import decode_captures
from wireloom.models.bundle import SCORE_COLUMNS, Bundle
from wireloom.operators.flows import build_flows
from wireloom.operators.sessions import sessionize
from wireloom.runtime import run_concurrently, repartition_if_needed
from wireloom.sources.tables import Table


def score_table(flows: DataFrame, bundle_path: str, output: str) -> DataFrame:
    """Write each flow's class, probabilities, risk tier and action to ``scored_flows``."""
    spark = flows.sparkSession
    scored_flows = Bundle.load(spark, bundle_path).score(
        repartition_if_needed(flows, "flow_id")
    )
    return Table(spark, f"{output}/scored_flows").replace(
        scored_flows.select("flow_id", *SCORE_COLUMNS)
    )


def build_flows_per_file(packets: DataFrame) -> DataFrame:
    """Build flows from decoded packets, sessionizing each ``file_path`` independently."""
    packets_with_id = packets.withColumn("id", F.col("frame_number"))
    return build_flows(
        sessionize(packets_with_id, within=["file_path"]), keep=["file_path"]
    )


def judge_captures(captures: DataFrame, bundle_path: str, output: str) -> DataFrame:
    """Recommend an action for each capture file based on its highest-risk flow.

    Writes ``scored_flows``, ``ingest_report`` and the returned ``verdicts`` under ``output``.
    """
    spark = captures.sparkSession
    bundle, decoded = run_concurrently(
        spark,
        lambda: Bundle.load(spark, bundle_path),
        lambda: decode_captures(captures),
    )
    report = Table(spark, f"{output}/ingest_report").replace(decoded.report)
    scored_flows = Table(spark, f"{output}/scored_flows").replace(
        bundle.score(build_flows_per_file(decoded.packets))
    )
    file_stats = scored_flows.groupBy("file_path").agg(
        F.count("*").alias("flows"),
        F.count_if(F.col("label") == MALICIOUS).alias("rule_malicious"),
        F.count_if(F.col("predicted_class") == MALICIOUS).alias("predicted_malicious"),
        F.max("malicious_probability").alias("max_probability"),
    )
    verdicts = (
        report.select("file_path", "ok")
        .join(file_stats, "file_path", "left")
        .fillna(0, ["flows", "rule_malicious", "predicted_malicious"])
        .withColumns(risk_tier("max_probability", bundle.thresholds))
    )
    return Table(spark, f"{output}/verdicts").replace(verdicts)
