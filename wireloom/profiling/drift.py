"""Feature drift detection using the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.times import month_key
from wireloom.operators.flows import unpivot_features
from wireloom.operators.quantiles import rank_near_quantiles, value_at

BINS = 10
MIN_BIN_SHARE = 0.0001
PSI_DRIFT_THRESHOLD = 0.2


def compute_population_stability(
    flows: DataFrame, features: Sequence[str], period_col: str, baseline: str | None
) -> DataFrame:
    """Compute the PSI per feature and ``period_col`` value against the ``baseline`` period.

    Bins are the baseline's exact deciles, plus one for missing values.
    """
    in_baseline = F.col(period_col) == F.lit(baseline)
    deciles = range(1, BINS)
    baseline_values = unpivot_features(flows.filter(in_baseline), features)
    positions = {f"cut{k}": F.expr(f"({k} * n_total - 1) DIV {BINS}") for k in deciles}
    bin_edges = (
        rank_near_quantiles(baseline_values, ["feature"], [k / BINS for k in deciles])
        .groupBy("feature")
        .agg(*(value_at(position).alias(name) for name, position in positions.items()))
    )
    bin_index_sql = " + ".join(f"if(value > cut{k}, 1, 0)" for k in deciles)
    bins = range(-1, BINS)
    proportions = (
        f"greatest(count_if(bin = {b}) / count(*), {MIN_BIN_SHARE}D)" for b in bins
    )
    histograms = (
        unpivot_features(flows, features, keep=[period_col])
        .join(F.broadcast(bin_edges), "feature", "left")
        .withColumn("bin", F.expr(f"if(value IS NULL, -1, {bin_index_sql})"))
        .groupBy(period_col, "feature")
        .agg(
            F.count("*").alias("flows"),
            F.expr(f"array({', '.join(proportions)}) AS shares"),
        )
    )
    baseline_proportions = F.max(F.when(in_baseline, F.col("shares"))).over(
        Window.partitionBy("feature")
    )
    psi_terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    return (
        histograms.withColumn("expected", baseline_proportions)
        .filter(~in_baseline)
        .withColumn(
            "psi", F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .selectExpr(
            period_col,
            "feature",
            "flows",
            "psi",
            f"psi > {PSI_DRIFT_THRESHOLD} AS drifted",
        )
    )


def compute_monthly_drift(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the PSI for each ``created_at`` month, using the first month as the baseline."""
    dated_flows = flows.filter("created_at IS NOT NULL")
    (baseline_row,) = (
        dated_flows.agg(F.min("created_at").alias("first"))
        .select(month_key("first"))
        .collect()
    )
    flows_with_month = dated_flows.withColumn("month_key", month_key("created_at"))
    return compute_population_stability(
        flows_with_month, features, "month_key", baseline_row[0]
    )
