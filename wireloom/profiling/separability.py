"""Class separability per feature, measured by the Kruskal-Wallis test and its effect size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.numeric import chi_square_tail
from wireloom.operators.flows import unpivot_features
from wireloom.operators.ordering import add_running_totals
from wireloom.profiling.descriptive import rank_features

SIGNIFICANCE_LEVEL = 0.01
STRONG_EFFECT_THRESHOLD = 0.14
MIN_P_VALUE = 1e-300


def kruskal_wallis(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the tie-corrected H statistic, p-value and number of ``groups`` per testable feature.

    H is derived from the ratio of between-class to total rank variance, which accounts for ties.
    Ranking is done on distinct values rather than individual flows.
    """
    counts = (
        unpivot_features(flows.filter("label IS NOT NULL"), features, keep=["label"])
        .filter("value IS NOT NULL")
        .groupBy("feature", "value", "label")
        .agg(F.count("*").alias("n"))
    )
    rank_deviation_sql = "(n_before + n_upto - n_total) / 2"
    p_value = chi_square_tail(F.col("h_statistic"), F.col("groups") - 1)
    return (
        add_running_totals(counts, ["feature"], ["value"], ["n"])
        .groupBy("feature", "label")
        .agg(
            F.expr("sum(n) AS size"),
            F.expr(f"sum(n * ({rank_deviation_sql})) AS shift"),
            F.expr(f"sum(n * pow({rank_deviation_sql}, 2)) AS scatter"),
        )
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS groups"),
            F.expr(
                "(sum(size) - 1) * try_divide(sum(shift * shift / size), sum(scatter))"
            ).alias("h_statistic"),
        )
        .filter("groups > 1 AND h_statistic IS NOT NULL")
        .withColumn("p_value", p_value)
        .withColumn("p_value", F.expr(f"if(p_value < {MIN_P_VALUE}, 0, p_value)"))
    )


def compute_class_separability(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run ``kruskal_wallis``, add separability flags and rank features by descending eta squared.

    The effect size is relative to all flows, so a feature that is often missing scores lower.
    """
    residual_dof = f"{flows.count()} - groups"
    eta_squared_sql = f"if({residual_dof} > 0, greatest(0, (h_statistic - groups + 1) / ({residual_dof})), 0)"
    return (
        kruskal_wallis(flows, features)
        .selectExpr(
            "feature",
            "h_statistic",
            "p_value",
            f"{eta_squared_sql} AS eta_squared",
            f"p_value < {SIGNIFICANCE_LEVEL} AS separable",
            f"p_value > {SIGNIFICANCE_LEVEL} AS weak",
            f"{eta_squared_sql} > {STRONG_EFFECT_THRESHOLD} AS strong",
        )
        .withColumn("effect_rank", rank_features("eta_squared"))
    )
