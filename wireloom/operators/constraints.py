"""Key, not-null and allowed-value constraints, checked by query because Parquet enforces none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEVERITIES = ("low", "medium", "high", "critical")


@dataclass(frozen=True)
class TableConstraints:
    """Table constraints. The key must be non-null and unique; ``allowed`` columns may be null."""

    key: str
    not_null: Sequence[str] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)


BRONZE_CONSTRAINTS = TableConstraints("id")
SILVER_CONSTRAINTS = TableConstraints("session_id", not_null=("src_ip", "dst_ip"))
GOLD_CONSTRAINTS = TableConstraints("flow_id")
ANOMALY_CONSTRAINTS = TableConstraints(
    "anomaly_id", not_null=("src_ip",), allowed={"severity": SEVERITIES}
)


class ConstraintViolation(ValueError):
    """Raised when a table violates one of its constraints."""


def check_constraints(
    df: DataFrame, table_name: str, rules: TableConstraints
) -> DataFrame:
    """Return one row per constraint with its violation count, using a single table scan."""
    violations = {
        (c, "not_null"): F.count_if(F.isnull(c)) for c in (rules.key, *rules.not_null)
    }
    violations[rules.key, "unique"] = F.count(rules.key) - F.count_distinct(rules.key)
    for column, values in rules.allowed.items():
        violations[column, "allowed"] = F.count_if(~F.col(column).isin(*values))
    results = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            count.alias("violations"),
            (count == 0).alias("passed"),
        )
        for (column, rule), count in violations.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def enforce_constraints(
    df: DataFrame, table_name: str, rules: TableConstraints
) -> None:
    """Raise ``ConstraintViolation`` if the table violates any constraint."""
    failures = check_constraints(df, table_name, rules).filter("NOT passed").collect()
    if failures:
        details = (
            f"{row.column_name} {row.rule_name} ({row.violations})" for row in failures
        )
        raise ConstraintViolation(f"{table_name} violates: {', '.join(details)}")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of ``key`` with their ``occurrences``."""
    return (
        df.groupBy(key).agg(F.count("*").alias("occurrences")).filter("occurrences > 1")
    )
