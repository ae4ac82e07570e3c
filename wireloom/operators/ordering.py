"""Running totals and row numbers over groups of any size.

A plain window sorts each group in one task. This module splits the rows into evenly sized range
partitions instead, aggregates each independently and adds the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.runtime import get_parallelism, materialize

MAX_ROWS_PER_RANGE = 2_000_000

# Up to this row count, a plain window is faster than range partitioning.
MAX_ROWS_UNRANGED = 250_000


def add_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    sums: Sequence[str],
    peaks: Sequence[str] = (),
    always_split: bool = False,
) -> DataFrame:
    """Add running aggregates within each ``group``, sorted by ``order``.

    Each column ``x`` in ``sums`` must be non-null and produces ``x_before`` (strictly earlier
    rows), ``x_upto`` (also the current row and its ties) and ``x_total`` (the whole group). Each
    column in ``peaks`` produces ``x_peak``, its running maximum. Tied rows share a task, so
    pre-aggregate long runs of ties. Small inputs are range-partitioned only with ``always_split``.
    """
    df = materialize(df)
    num_rows = df.count()
    if num_rows <= MAX_ROWS_UNRANGED and not always_split:
        return _scan(df, group, order, sums, peaks)

    # Range bounds are sampled, so materialize to give both downstream plans the same partitions.
    num_ranges = max(
        2 * get_parallelism(df.sparkSession), num_rows // MAX_ROWS_PER_RANGE
    )
    partitioned = materialize(
        df.repartitionByRange(num_ranges, *group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_per_task = partitioned.repartitionById(num_ranges, "_range")
    local_totals = _scan(range_per_task, ["_range", *group], order, sums, peaks)
    global_exprs = {
        f"{name}_peak": f"greatest({name}_peak, _{name}_earlier)" for name in peaks
    }
    for name in sums:
        global_exprs[f"{name}_before"] = f"{name}_before + coalesce(_{name}_earlier, 0)"
        global_exprs[f"{name}_upto"] = f"{name}_upto + coalesce(_{name}_earlier, 0)"
        global_exprs[f"{name}_total"] = f"coalesce(_{name}_overall, {name}_total)"
    offsets = F.broadcast(_compute_range_offsets(partitioned, group, sums, peaks))
    return (
        local_totals.join(offsets, F.struct("_range", *group) == F.col("_part"), "left")
        .withColumns({name: F.expr(expr) for name, expr in global_exprs.items()})
        .drop("_range", *offsets.columns)
    )


def _scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    sums: Sequence[str],
    peaks: Sequence[str],
) -> DataFrame:
    """Add the ``add_running_totals`` columns with a plain window, for groups that fit one task."""
    window = Window.partitionBy(*group).orderBy(*order)
    running_window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {f"{name}_peak": F.max(name).over(running_window) for name in peaks}
    for name in sums:
        columns[f"{name}_before"] = F.sum(name).over(running_window) - F.sum(name).over(
            ties_window
        )
        columns[f"{name}_upto"] = F.sum(name).over(running_window)
        columns[f"{name}_total"] = F.sum(name).over(full_window)
    return df.withColumns(columns)


def _compute_range_offsets(
    df: DataFrame, group: Sequence[str], sums: Sequence[str], peaks: Sequence[str]
) -> DataFrame:
    """Compute offsets for groups spanning ranges. Only a range's first and last group can do so."""
    range_totals = df.groupBy("_range", *group).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in peaks),
    )
    window = Window.partitionBy(*group).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return range_totals.select(
        F.struct("_range", *group).alias("_part"),
        F.count("*").over(full_window).alias("_parts"),
        *(
            F.sum(name).over(preceding_window).alias(f"_{name}_earlier")
            for name in sums
        ),
        *(F.sum(name).over(full_window).alias(f"_{name}_overall") for name in sums),
        *(
            F.max(name).over(preceding_window).alias(f"_{name}_earlier")
            for name in peaks
        ),
    ).filter("_parts > 1")


def add_row_numbers(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted by ``order``, which must have no ties."""
    numbered = add_running_totals(
        df.withColumn("_row", F.lit(1)), group, order, ["_row"]
    )
    return numbered.select(*df.columns, F.col("_row_upto").alias(output_col))
