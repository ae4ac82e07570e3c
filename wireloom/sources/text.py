"""Read text files as numbered lines, preserving their exact content."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.operators.joins import lookup_join
from wireloom.runtime import (
    resolve_hadoop_path,
    create_local_dataframe,
    materialize,
    register_pickle_by_value,
    stage,
)
from wireloom.sources import pcap
from wireloom.sources.pcap import resolve_filesystem

register_pickle_by_value(pcap.__name__)

BYTE_ORDER_MARK = "\ufeff"
_READ_CHUNK_BYTES = 2**22


def source_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")


def _list_hidden_files(
    spark: SparkSession, paths: Sequence[str], pattern: str
) -> list[str]:
    """List matching files whose names start with ``_`` or ``.``, which Spark's readers skip."""
    matches = set()
    for path in paths:
        for glob in (path, f"{path}/[_.]{pattern}"):
            fs, hadoop_path = resolve_hadoop_path(spark, glob)
            matches.update(
                e.getPath().toString()
                for e in fs.globStatus(hadoop_path) or ()
                if e.isFile()
            )
    return sorted(
        path
        for path in matches
        if fnmatchcase(path.rpartition("/")[2], f"[_.]{pattern}")
    )


def _read_lines_with_arrow(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines like ``read_lines``, using PyArrow with one task per file."""

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (name for batch in batches for name in batch["path"].to_pylist()):
            fs, fs_path = resolve_filesystem(path)
            with io.BufferedReader(fs.open_input_stream(fs_path)) as reader:
                lines_read = 0
                while lines := reader.readlines(_READ_CHUNK_BYTES):
                    texts = [
                        line.removesuffix(b"\n").decode(errors="replace")
                        for line in lines
                    ]
                    line_numbers = range(lines_read + 1, lines_read + len(lines) + 1)
                    yield pa.record_batch(
                        [[path] * len(lines), line_numbers, texts], names=columns
                    )
                    lines_read += len(lines)

    columns = list(schemas.TEXT_LINES)
    paths_df = create_local_dataframe(spark, [(path,) for path in paths], "path string")
    return paths_df.repartition(len(paths)).mapInArrow(
        read_files, schemas.to_ddl(schemas.TEXT_LINES)
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*.csv"
) -> DataFrame:
    """Read matching files as rows of ``file_path``, ``line_no`` and ``line_text``.

    ``paths`` may contain files or directories. Large files are read in splits as usual. Each line
    number is the line's position in its split plus the line count of the file's preceding splits.
    """
    reader = spark.read.options(lineSep="\n", pathGlobFilter=pattern)
    # Row positions depend on the scan plan, so materialize them before using them twice.
    lines_df = stage(
        reader.text(list(paths)).select(
            source_path().alias("file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_size").alias("file_size"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    split_keys = ["file_path", "split"]
    file_window = Window.partitionBy("file_path")
    last_line_no = F.sum(F.count("*")).over(file_window.orderBy("split"))
    # Spark strips the byte-order mark, so detect it from bytes that no line accounts for.
    missing_bytes = F.max("file_size") - F.sum(
        F.sum(F.octet_length("line_text") + 1)
    ).over(file_window)
    offsets_df = lines_df.groupBy(*split_keys).agg(
        (last_line_no - F.max("position")).alias("offset"),
        (missing_bytes > 0).alias("has_mark"),
    )
    numbered_df = lookup_join(lines_df, materialize(offsets_df), split_keys).selectExpr(
        "file_path",
        "position + offset AS line_no",
        f"if(has_mark AND line_no = 1, '{BYTE_ORDER_MARK}' || line_text, line_text) AS line_text",
    )
    hidden_files = _list_hidden_files(spark, paths, pattern)
    return (
        numbered_df.union(_read_lines_with_arrow(spark, hidden_files))
        if hidden_files
        else numbered_df
    )
