"""Helpers for reading a table of quality labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` whose labels agree; ``is_good`` means ``quality`` is 1."""
    return (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("least"), F.max("quality").alias("most"))
        .filter("least = most")
        .selectExpr("doc_id", "least = 1 AS is_good")
    )
