"""Readers for a dataset directory, with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom import schemas
from wireloom.sources.captures import list_archived_captures

TABLES = {
    "capture_files": schemas.CAPTURE_ARCHIVE,
    "packet_export_lines": schemas.TEXT_LINES,
    "bronze_packets": schemas.BRONZE,
    "session_archive": schemas.SILVER,
    "flow_features": schemas.GOLD,
    "feature_export_lines": schemas.TEXT_LINES,
    "prediction_log": schemas.PREDICTIONS,
    "anomaly_findings": schemas.ANOMALIES,
    "analyst_reviews": schemas.REVIEWS,
    "verdict_classes": schemas.VERDICT_CLASSES,
    "trusted_hosts": schemas.TRUSTED_HOSTS,
    "capture_reviews": schemas.REVIEWS,
    "archive_labels": schemas.STORED_LABELS,
}

# Only these directories of the ``capture_files`` archive are ingested.
CAPTURE_FOLDERS = ("data/raw", "data/raw2")

# By default a file stream ignores files that are a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captures in ``CAPTURE_FOLDERS`` from the dataset's archive table."""
    return list_archived_captures(
        load(spark, data_dir, "capture_files"), CAPTURE_FOLDERS
    )


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table as a file stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return stream_parquet(spark, f"{data_dir}/{table}.{{parquet}}", TABLES[table])


def stream_parquet(
    spark: SparkSession, path: str, schema: schemas.Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schemas.to_ddl(schema)).parquet(path)
