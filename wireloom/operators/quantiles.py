"""Exact quantiles over groups of any size. The ``value`` column must be finite or null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.operators.joins import lookup_join
from wireloom.operators.ordering import add_running_totals
from wireloom.runtime import stage

# Bucket values by rounding to their leading seven bits (Veltkamp's split). This preserves order and
# gives 64 bands per power of two, so no group can have more than a few hundred thousand bands.
_CLAMPED_VALUE_SQL = "greatest(-1e290, least(1e290, value))"
_BAND_SQL = f"{_CLAMPED_VALUE_SQL} * {2**46 + 1} - ({_CLAMPED_VALUE_SQL} * {2**46 + 1} - {_CLAMPED_VALUE_SQL})"


def _count_values(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*group, "value")
        .agg(F.count("*").alias("n"))
    )


def rank_values(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with their count ``n`` and its running totals."""
    return add_running_totals(_count_values(df, group), group, ["value"], ["n"])


def rank_near_quantiles(
    df: DataFrame, group: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Rank like ``rank_values``, but at full resolution only near the requested quantiles.

    The first scan builds a histogram of narrow bands, and the second reads the few bands that
    contain a quantile. Every other band stays one row, marked ``mixed`` if it has several distinct
    values, so most values are neither shuffled nor sorted. Group keys must be non-null.
    """
    band_key = [*group, "band"]
    banded = df.filter("value IS NOT NULL").withColumn("band", F.expr(_BAND_SQL))
    window = Window.partitionBy(*group).orderBy("band")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    predicates = (
        f"{p}D * total BETWEEN upto - n - 2 AND upto + 2" for p in probabilities
    )
    bands = stage(
        banded.groupBy(*band_key)
        .agg(
            *map(
                F.expr,
                ["count(*) n", "min(value) value", "min(value) < max(value) mixed"],
            )
        )
        .withColumns(
            {"upto": F.sum("n").over(window), "total": F.sum("n").over(full_window)}
        )
        .selectExpr(
            *band_key,
            "value",
            "n",
            "mixed",
            f"mixed AND ({' OR '.join(predicates)}) AS wanted",
        )
    )
    detail = lookup_join(
        banded, bands.filter("wanted").select(*band_key), band_key, "left_semi"
    )
    band_counts = bands.filter("NOT wanted").drop("band", "wanted")
    counts = band_counts.unionByName(
        _count_values(detail, group).withColumn("mixed", F.lit(False))
    )
    return add_running_totals(counts, group, ["value"], ["n"])


def value_at(position: Column) -> Column:
    """Return an aggregate over ranked values that selects the value at a 0-based position."""
    return F.min(F.when(F.col("n_upto") > position, F.col("value")))


def quantile(probability: float) -> Column:
    """Return an aggregate over ranked values for the exact, linearly interpolated quantile."""
    position = F.expr(f"{probability}D * (n_total - 1)")
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
