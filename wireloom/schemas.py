"""Table schemas, defined as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# The 18 packet fields as named in CSV exports. Table columns use underscores instead of dots.
PACKET_EXPORT: Schema = {
    "frame.number": "bigint",
    "frame.time_epoch": "double",
    "frame.len": "int",
    "ip.src": "string",
    "ip.dst": "string",
    "ip.ttl": "int",
    "ip.proto": "int",
    "tcp.srcport": "int",
    "tcp.dstport": "int",
    "tcp.len": "int",
    "tcp.flags": "string",
    "tcp.window_size": "int",
    "tcp.seq": "bigint",
    "tcp.ack": "bigint",
    "tcp.options.mss_val": "int",
    "tcp.options.sack_perm": "string",
    "udp.srcport": "int",
    "udp.dstport": "int",
}
PACKET: Schema = {
    name.replace(".", "_"): dtype for name, dtype in PACKET_EXPORT.items()
}
BRONZE: Schema = {"id": "bigint", **PACKET, "loaded_at": "timestamp_ntz"}

SESSION: Schema = {
    "session_id": "string",
    "src_ip": "string",
    "dst_ip": "string",
    "src_port": "int",
    "dst_port": "int",
    "protocol": "int",
    "start_time": "double",
    "end_time": "double",
    "duration": "double",
    "packet_count": "bigint",
    "total_bytes": "bigint",
    "avg_packet_size": "double",
    "syn_count": "bigint",
    "ack_count": "bigint",
    "fin_count": "bigint",
    "rst_count": "bigint",
    "psh_count": "bigint",
    "handshake_complete": "boolean",
    "proper_close": "boolean",
    "ttl_mean": "double",
    "ttl_std": "double",
    "window_mean": "double",
    "window_std": "double",
    "mss": "int",
    "sack_permitted": "boolean",
}
SILVER: Schema = {**SESSION, "created_at": "timestamp_ntz"}

FEATURES: Schema = {
    "log_packet_count": "double",
    "duration": "double",
    "packets_per_second": "double",
    "bytes_per_second": "double",
    "avg_packet_size": "double",
    "syn_ratio": "double",
    "ack_ratio": "double",
    "rst_ratio": "double",
    "fin_ratio": "double",
    "handshake_complete": "boolean",
    "proper_close": "boolean",
    "ttl_mean": "double",
    "ttl_std": "double",
    "window_mean": "double",
    "window_std": "double",
    "mss_present": "boolean",
    "sack_present": "boolean",
    "is_burst": "boolean",
}
FLOW: Schema = {"flow_id": "string", **FEATURES, "label": "string"}
GOLD: Schema = {**FLOW, "created_at": "timestamp_ntz"}

ANOMALIES: Schema = {
    "anomaly_id": "bigint",
    "src_ip": "string",
    "detection_method": "string",
    "anomaly_type": "string",
    "anomaly_score": "double",
    "confidence": "double",
    "evidence": "string",
    "severity": "string",
    "detected_at": "timestamp_ntz",
}

PREDICTIONS: Schema = {
    "prediction_id": "bigint",
    "run_name": "string",
    "model_name": "string",
    "split_name": "string",
    "flow_id": "string",
    "src_ip": "string",
    "dst_ip": "string",
    "packet_count": "bigint",
    "label": "string",
    "predicted_class": "string",
    "malicious_probability": "double",
    "scored_at": "timestamp_ntz",
}

REVIEWS: Schema = {
    "review_id": "bigint",
    "flow_id": "string",
    "analyst": "string",
    "verdict": "string",
    "reviewed_at": "timestamp_ntz",
}

CAPTURE_ARCHIVE: Schema = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}
TEXT_LINES: Schema = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
STORED_LABELS: Schema = {
    "flow_id": "string",
    "label": "string",
    "created_at": "timestamp_ntz",
}
VERDICT_CLASSES: Schema = {"verdict": "string", "label": "string"}
TRUSTED_HOSTS: Schema = {"ip": "string", "reason": "string"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items())
    )
