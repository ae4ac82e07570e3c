"""Build the gold layer of labelled feature rows from sessions, and its derived views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from wireloom.functions.features import ALL_FEATURES, numeric_feature, session_feature
from wireloom.functions.labels import rule_label, rule_number


def build_flows(sessions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one flow per session with its id, 18 features and rule label, without a shuffle."""
    return sessions.select(
        *keep,
        F.col("session_id").alias("flow_id"),
        *map(session_feature, ALL_FEATURES),
        rule_label().alias("label"),
    )


def with_label(sessions: DataFrame) -> DataFrame:
    """Add the rule-based ``label`` to each session."""
    return sessions.withColumn("label", rule_label())


def with_stored_label(sessions: DataFrame, flows: DataFrame) -> DataFrame:
    """Join sessions to the ``label`` stored in a gold table, such as a reviewed label."""
    return sessions.join(
        flows.selectExpr("flow_id AS session_id", "label"), "session_id"
    )


def trace_rules(sessions: DataFrame) -> DataFrame:
    """Return each session's label and the number of the rule that assigned it."""
    return sessions.select(
        "session_id", rule_number().alias("rule_no"), rule_label().alias("label")
    )


def get_feature_columns(flows: DataFrame) -> list[str]:
    """Return the numeric and boolean column names, excluding the key and label."""
    candidates = (
        f.name
        for f in flows.schema
        if isinstance(f.dataType, NumericType | BooleanType)
    )
    return [name for name in candidates if name not in ("flow_id", "label")]


def select_features(
    flows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the features as doubles with null for missing values."""
    return flows.select(
        *keep, *(numeric_feature(name).alias(name) for name in features)
    )


def unpivot_features(
    flows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``select_features`` to one row per flow and ``feature``, with its ``value``."""
    wide = select_features(flows, features, keep)
    return wide.unpivot(list(keep), list(features), "feature", "value")
