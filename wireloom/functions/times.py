"""Time expressions. Timestamps are UTC TIMESTAMP_NTZ, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> Column:
    """Return the current UTC timestamp, for audit columns."""
    return F.expr("convert_timezone('UTC', localtimestamp())")


def epoch_seconds(col_name: str) -> Column:
    """Convert a timestamp column to fractional seconds since the Unix epoch."""
    return F.expr(
        f"double(CAST(`{col_name}` - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)))"
    )


def month_key(col_name: str) -> Column:
    """Format a timestamp column as ``YYYY-MM``."""
    return F.date_format(F.col(col_name).cast("date"), "yyyy-MM")


def period_start(col_name: str, seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``seconds``. Non-finite values become null."""
    whole_seconds = f"CASE WHEN abs(`{col_name}`) < 9e18 THEN floor(`{col_name}`) END"
    return F.expr(f"{whole_seconds} - pmod({whole_seconds}, {seconds})")
