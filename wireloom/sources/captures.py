"""Read packet captures from directories or from an archive table that packs many small files.

Both sources produce a captures DataFrame with ``file_path`` and ``size_bytes`` columns. Archived
captures also include ``file_bytes``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wireloom.operators.joins import lookup_join
from wireloom.runtime import (
    get_parallelism,
    create_local_dataframe,
    qualify_path,
    collect_scalar,
    register_pickle_by_value,
    repartition_if_needed,
    stage,
)
from wireloom.sources import pcap

register_pickle_by_value(pcap.__name__)

# Files are read in blocks of about this size, so a task's memory does not depend on file size.
BLOCK_BYTES = 2 * 2**20
BYTES_PER_TASK = 128 * 2**20


def list_folder_captures(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return a snapshot listing of the ``*.pcap`` files in ``folders``.

    The listing is not recursive, and missing directories are skipped.
    """
    paths = {qualify_path(spark, folder) for folder in folders}
    folders_df = create_local_dataframe(
        spark, [(path,) for path in sorted(paths)], "folder string"
    )
    return stage(
        folders_df.mapInArrow(
            pcap.list_folders, from_arrow_schema(pcap.FILE_LISTING_SCHEMA)
        )
    )


def list_archived_captures(archive: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Filter an archive to the ``*.pcap`` files directly in ``folders`` and add their sizes."""
    path = F.col("file_path")
    parent_dir = F.regexp_extract(path, r"(?s)^(.*)/", 1)
    return archive.where(
        parent_dir.isin([folder.rstrip("/") for folder in folders])
        & path.endswith(pcap.SUFFIX)
    ).withColumn("size_bytes", F.length("file_bytes").cast("bigint"))


def _is_archive(captures: DataFrame) -> bool:
    return "file_bytes" in captures.columns


def _repartition_by_size(df: DataFrame, size_bytes: int | None, *key: str) -> DataFrame:
    """Repartition based on the total bytes to read, with default parallelism as the minimum."""
    num_partitions = max(
        get_parallelism(df.sparkSession), (size_bytes or 0) // BYTES_PER_TASK
    )
    return df.repartition(num_partitions, *key)


def _map_in_arrow(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(func, from_arrow_schema(schema))


def index_captures(captures: DataFrame) -> DataFrame:
    """Validate each capture file and build a block index for the valid ones."""
    if not _is_archive(captures):
        captures = _repartition_by_size(
            captures, collect_scalar(captures, "sum(size_bytes)"), "file_path"
        )
    index_files = partial(pcap.index_files, block_bytes=BLOCK_BYTES)
    return _map_in_arrow(captures.drop("modified_at"), index_files, pcap.INDEX_SCHEMA)


def ingest_report(index: DataFrame) -> DataFrame:
    """Return each file's validation status, error, and packet and byte counts."""
    is_valid = F.isnull("error").alias("ok")
    return index.select(
        "file_path", is_valid, "error", "packets", "wire_bytes", "size_bytes"
    )


def read_frames(captures: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per frame of each valid file, with timestamp, wire length and captured bytes.

    Blocks of large files are distributed across tasks. Small archived files are read whole and
    are only shuffled if the scan is underpartitioned.
    """
    if not _is_archive(captures):
        blocks = index.select("file_path", F.explode("blocks").alias("block"))
        blocks = _repartition_by_size(
            blocks, collect_scalar(index, "sum(size_bytes)"), "file_path", "block"
        )
        return _map_in_arrow(blocks, pcap.split_frames, pcap.FRAME_SCHEMA)

    files = captures.drop("modified_at")
    is_large = f"size_bytes > {BLOCK_BYTES}"
    small_files = repartition_if_needed(files.where(f"NOT {is_large}"), "file_path")
    frames = _map_in_arrow(small_files, pcap.split_frames, pcap.FRAME_SCHEMA)
    if large_file_bytes := collect_scalar(index.where(is_large), "sum(size_bytes)"):
        blocks = index.where(is_large).select("file_path", "blocks")
        large_files = lookup_join(files.where(is_large), blocks, ["file_path"])
        splits = _map_in_arrow(large_files, pcap.cut_files, pcap.SPLIT_SCHEMA)
        splits = _repartition_by_size(splits, large_file_bytes, "file_path", "block")
        frames = frames.union(
            _map_in_arrow(splits, pcap.split_frames, pcap.FRAME_SCHEMA)
        )
    return frames
