"""Numeric expressions that handle empty groups, division by zero and non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark SQL has no error or gamma function, but every Spark installation ships these classes.
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def is_finite(col_name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.expr(f"`{col_name}` > double('-inf') AND `{col_name}` < double('inf')")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def rounded_percentage(count: Column, total: Column) -> Column:
    """Return a percentage to two places. Decimal division avoids float error when rounding ties."""
    percentage = F.try_divide(
        (count * 100).cast("decimal(19,0)"), total.cast("decimal(19,0)")
    )
    return F.round(percentage, 2).cast("double")


def _call_special_function(java_class: str, method: str, *arguments: Column) -> Column:
    result = F.java_method(F.lit(java_class), F.lit(method), *arguments).cast("double")
    return F.when(sum(arguments).isNotNull(), result)


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution at ``statistic``."""
    return _call_special_function(
        _GAMMA, "regularizedGammaQ", degrees_of_freedom / 2, statistic / 2
    )


def normal_tail(z: Column) -> Column:
    """Return the upper-tail probability of the standard normal distribution at ``z``."""
    return _call_special_function(_ERF, "erfc", z / math.sqrt(2)) / 2


def normal_quantile(probability: Column) -> Column:
    """Return the inverse CDF of the standard normal distribution at ``probability``."""
    return _call_special_function(_ERF, "erfInv", 2 * probability - 1) * math.sqrt(2)
