"""A many-to-one join that stays balanced when one key holds much of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wireloom.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    materialize,
    collect_scalar,
)

MAX_BROADCAST_BYTES = 32 * 2**20
# The optimizer knows the compressed size of files, so its estimate needs this margin.
SIZE_ESTIMATE_MARGIN = 32
HOT_KEYS = 2000
HOT_KEY_SAMPLE = 0.01


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """SQL for the memory that a row takes."""
    sizes = [f"{8 * (len(schema) + 2)}L"]
    for field in schema:
        column = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            sizes.append(_row_size_sql(field.dataType, f"{column}."))
        elif isinstance(field.dataType, StringType | BinaryType):
            sizes.append(f"coalesce(octet_length({column}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType):
            sizes.append(
                f"coalesce(8 * size({column}) + octet_length(string({column})), 0)"
            )
    return " + ".join(sizes)


def _sample_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """The ``HOT_KEYS`` commonest keys of a sample. They affect the balance, never the result."""
    counts = rows.sample(HOT_KEY_SAMPLE, seed=0).groupBy(*on).count()
    commonest = counts.orderBy(F.desc("count"), *on).limit(HOT_KEYS)
    return materialize(
        commonest.selectExpr(*(f"`{name}` AS `_hot_{name}`" for name in on))
    )


def _skew_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    hot_keys = F.broadcast(_sample_hot_keys(rows, on))
    is_hot = [F.expr(f"`{name}` <=> `_hot_{name}`") for name in on]
    keeps_unmatched = how in ("left", "left_anti")
    hot_rows = rows.join(hot_keys, is_hot, "left_semi") if keeps_unmatched else rows
    hot = hot_rows.join(
        F.broadcast(lookup.join(hot_keys, is_hot, "left_semi")), on, how
    )
    return hot.unionByName(
        rows.join(hot_keys, is_hot, "left_anti").join(lookup, on, how)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per key: inner, left, left_semi or left_anti.

    A small lookup is broadcast. It is measured first, unless the plan's statistics settle its size.
    Of a large one, only the rows for the commonest keys are broadcast. Rows with those keys are
    joined where they lie, and no key in the shuffled rest holds much more than a ``1 / HOT_KEYS``
    share of the rows.
    """
    on = list(on)
    if SIZE_ESTIMATE_MARGIN * estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), on, how)
    lookup = materialize(lookup)
    if (
        collect_scalar(lookup, f"coalesce(sum({_row_size_sql(lookup.schema)}), 0)")
        <= MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(lookup), on, how)
    return _skew_join(rows, lookup, on, how)


def balanced_join(
    rows: DataFrame, stored: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """``lookup_join`` of rows that are cheap to shuffle to a table that is ``stored``.

    A large broadcast would save little there, so the session's own threshold is the limit.
    """
    if estimate_size_bytes(stored) <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(stored), list(on), how)
    return _skew_join(rows, stored, list(on), how)
