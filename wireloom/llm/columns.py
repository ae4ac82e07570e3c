"""Column expression helpers for strings and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise inlines a named column into filters and lambdas, and recomputes it at every use.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_non_empty(text: Column, pattern: str) -> Column:
    """Split on a regex and drop empty strings."""
    return F.array_remove(F.split(text, pattern), "")
