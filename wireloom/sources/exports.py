"""Read and write CSV and JSON exports.

The latest CSV export is always at ``<path>/current``, giving other tools a stable location. New
exports are staged under ``_pending`` and then renamed. Previous exports are archived under
``_earlier``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.runtime import resolve_hadoop_path
from wireloom.sources.tables import (
    VersionedFolder,
    validate_or_generate_tag,
    generate_tag,
)

# RFC 4180 quoting, with no trimming and no translation of line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def get_latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the subdirectory of ``path`` that contains the current CSV export."""
    fs, current_path = resolve_hadoop_path(spark, f"{path}/current")
    if not fs.exists(current_path):
        raise FileNotFoundError(f"Nothing has been exported to {path}.")
    return f"{path}/current"


def export_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of the current CSV export in bytes."""
    fs, current_path = resolve_hadoop_path(spark, get_latest_export_path(spark, path))
    return fs.getContentSummary(current_path).getLength()


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    if fs.exists(src) and not (fs.mkdirs(dst.getParent()) and fs.rename(src, dst)):
        raise OSError(f"Could not move {source} to {target}.")


def write_csv(df: DataFrame, path: str, tag: str | None = None) -> str:
    """Export ``df`` as CSV part files, each with a header. Nulls become empty fields.

    The write is skipped if the current export already has this ``tag``.
    """
    spark = df.sparkSession
    current_path = f"{path}/current"
    marker = f"_tag-{validate_or_generate_tag(tag)}"
    fs, marker_path = resolve_hadoop_path(spark, f"{current_path}/{marker}")
    if not fs.exists(marker_path):
        export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{generate_tag()}"
        df.write.options(**_CSV_OPTIONS).csv(f"{path}/_pending/{export_id}")
        fs.createNewFile(
            resolve_hadoop_path(spark, f"{path}/_pending/{export_id}/{marker}")[1]
        )
        _move(spark, current_path, f"{path}/_earlier/until-{export_id}")
        _move(spark, f"{path}/_pending/{export_id}", current_path)
    return current_path


def read_csv(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read the current ``write_csv`` export losslessly."""
    # A unique null sentinel keeps quoted empty strings distinct from empty (null) fields.
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": f"null-{generate_tag()}",
    }
    reader = spark.read.schema(schemas.to_ddl(schema)).options(
        **_CSV_OPTIONS, **options
    )
    return reader.csv(get_latest_export_path(spark, path))


def write_report(report: DataFrame, path: str, tag: str | None = None) -> str:
    """Export a summary, such as one row per feature or class, as a single CSV file."""
    return write_csv(report.coalesce(1), path, tag)


def write_packet_csv(packets: DataFrame, path: str, tag: str | None = None) -> str:
    """Export the 18 packet fields with dotted column names and fixed-point epoch timestamps."""
    epoch_seconds = (
        F.col("frame_time_epoch").try_cast("decimal(28,9)").try_cast("string")
    )
    export_df = packets.withColumn("frame_time_epoch", epoch_seconds).select(
        *schemas.PACKET
    )
    return write_csv(export_df.toDF(*schemas.PACKET_EXPORT), path, tag)


def write_json(
    spark: SparkSession, record: Mapping[str, Any], path: str, tag: str | None = None
) -> str:
    """Export one JSON document."""
    json_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(record, indent=2))
    )
    return VersionedFolder(spark, path).publish("replace", json_df.write.text, tag).path


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the latest document written by ``write_json``."""
    versions = VersionedFolder(spark, path).current()
    if not versions:
        raise FileNotFoundError(f"No record has been written to {path}.")
    return json.loads(spark.read.text(versions[-1].path, wholetext=True).first().value)
