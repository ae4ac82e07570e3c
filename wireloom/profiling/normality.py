"""Shapiro-Wilk normality test on a deterministic sample sized for Royston's approximation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.numeric import normal_quantile, normal_tail
from wireloom.operators.flows import select_features
from wireloom.profiling.descriptive import create_feature_table

SAMPLE_SIZE, MIN_SAMPLE_SIZE = 5000, 12
SIGNIFICANCE_LEVEL = 0.05

# Polynomial coefficients from Royston (1992), constant term first: corrections to the outermost
# and second weights in 1 / sqrt(n), then the mean and log standard deviation of ln(1 - W) in ln(n).
_OUTERMOST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_NULL_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_NULL_LOG_STDDEV_COEFFS = (-0.4803, -0.082676, 0.0030302)


def sample_feature_values(
    flows: DataFrame,
    features: Sequence[str],
    sample_size: int = SAMPLE_SIZE,
    seed: int = 42,
) -> DataFrame:
    """Sample up to ``sample_size`` non-null values per feature by lowest seeded MD5 of ``flow_id``.

    A histogram over narrow digest buckets gives each feature's cutoff, so only slightly more
    rows than the sample itself are shuffled and sorted.
    """
    hashed_flows = select_features(flows, features, keep=["flow_id"]).withColumn(
        "digest", F.expr(f"md5(concat('{seed}:', flow_id))")
    )
    # Bucket by the digest's leading zeros plus the next two digits, giving at most 7,700 buckets.
    bucket = F.expr("left(digest, 34 - length(trim(LEADING '0' FROM digest))) AS band")
    cumulative_count = F.sum("n").over(Window.partitionBy("feature").orderBy("band"))
    cutoffs = (
        hashed_flows.groupBy(bucket)
        .agg(*(F.count(name).alias(name) for name in features))
        .unpivot("band", list(features), "feature", "n")
        .withColumn("earlier", cumulative_count - F.col("n"))
        .filter(F.col("earlier") < sample_size)
        .groupBy("feature")
        .agg(F.rpad(F.max("band"), 32, "f"))
    )
    max_digests = defaultdict(str, cutoffs.collect())
    candidates = hashed_flows.filter(
        F.col("digest") <= max(max_digests.values(), default="")
    ).selectExpr(
        "flow_id",
        "digest",
        *(
            f"if(digest <= '{max_digests[name]}', `{name}`, NULL) AS `{name}`"
            for name in features
        ),
    )
    sample_window = Window.partitionBy("feature").orderBy("digest", "flow_id")
    return (
        candidates.unpivot(
            ["flow_id", "digest"], list(features), "feature", "feature_value"
        )
        .filter("feature_value IS NOT NULL")
        .withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= sample_size)
        .select("feature", "flow_id", "feature_value")
    )


def _evaluate_polynomial(coefficients: Sequence[float], x: str) -> Column:
    return F.expr(
        " + ".join(f"{c}D * pow({x}, {power})" for power, c in enumerate(coefficients))
    )


def _sum_order_statistics(sample: DataFrame) -> DataFrame:
    """Aggregate normal scores and order statistics per feature into the sums needed for W."""
    rank_window = Window.partitionBy("feature").orderBy("feature_value")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = F.col("feature_value")
    min_value = F.min(value).over(full_window)
    max_value = F.max(value).over(full_window)
    return (
        sample.select(
            "feature",
            F.row_number().over(rank_window).alias("i"),
            F.count("*").over(full_window).alias("n"),
            F.try_divide(value - min_value, max_value - min_value).alias("x"),
        )
        .withColumn("score", normal_quantile(F.expr("(i - 0.375D) / (n + 0.25D)")))
        .withColumn("depth", F.expr("least(i, n + 1 - i)"))
        .groupBy("feature", "n")
        .agg(
            F.expr("var_pop(x) * n AS scatter"),
            F.expr("sum(score * score) AS score_squares"),
            F.expr("sum(score * score) FILTER (WHERE depth > 2) AS inner_squares"),
            F.expr("sum(score * x) FILTER (WHERE depth > 2) AS inner_sum"),
            *(
                F.expr(f"max(score) FILTER (WHERE depth = {d}) AS score{d}")
                for d in (1, 2)
            ),
            *(
                F.expr(f"sum(sign(score) * x) FILTER (WHERE depth = {d}) range{d}")
                for d in (1, 2)
            ),
        )
    )


def shapiro_wilk(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute W and its p-value per feature. Both are null if the sample is too small or constant."""
    weight1, weight2 = (
        F.col(score_col) / F.sqrt("score_squares")
        + _evaluate_polynomial(coefficients, "1 / sqrt(n)")
        for score_col, coefficients in (
            ("score1", _OUTERMOST_WEIGHT_COEFFS),
            ("score2", _SECOND_WEIGHT_COEFFS),
        )
    )
    inner_scale = F.sqrt((1 - 2 * weight1**2 - 2 * weight2**2) / F.col("inner_squares"))
    weighted_sum = (
        weight1 * F.col("range1")
        + weight2 * F.col("range2")
        + inner_scale * F.col("inner_sum")
    )
    statistic = weighted_sum**2 / F.col("scatter")
    log_one_minus_w = F.expr("ln(greatest(1 - shapiro_statistic, 1e-300))")
    stddev = F.exp(_evaluate_polynomial(_NULL_LOG_STDDEV_COEFFS, "ln(n)"))
    results = (
        _sum_order_statistics(sample_feature_values(flows, features))
        .withColumn("testable", F.expr(f"n >= {MIN_SAMPLE_SIZE} AND scatter > 0"))
        .withColumn("shapiro_statistic", F.when(F.col("testable"), statistic))
        .withColumn(
            "z",
            (log_one_minus_w - _evaluate_polynomial(_NULL_MEAN_COEFFS, "ln(n)"))
            / stddev,
        )
        .withColumn("p_value", F.when(F.col("testable"), normal_tail(F.col("z"))))
    )
    return (
        create_feature_table(flows.sparkSession, features)
        .join(F.broadcast(results), "feature", "left")
        .selectExpr(
            "feature",
            "coalesce(n, 0) AS sample_size",
            "shapiro_statistic",
            "p_value",
            f"p_value > {SIGNIFICANCE_LEVEL} AS is_normal",
        )
    )
