"""Descriptive statistics per feature: counts, dispersion, shape, quantiles and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wireloom.operators.flows import unpivot_features, select_features
from wireloom.operators.joins import lookup_join
from wireloom.operators.quantiles import quantile, rank_near_quantiles, rank_values
from wireloom.runtime import run_concurrently, create_local_dataframe

HIGH_SKEWNESS, HIGH_KURTOSIS = 2, 5
IQR_MULTIPLIER = 1.5
HIGH_OUTLIER_PERCENTAGE = 10

# Per-partition sketches are merged into this many intermediate groups before the final merge.
SKETCH_GROUPS = 1024

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def create_feature_table(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per ``feature`` and its ``position`` in the list."""
    return create_local_dataframe(
        spark, enumerate(features), "position int, feature string"
    )


def rank_features(metric: str) -> Column:
    """Rank the rows of a per-feature report by descending ``metric``, breaking ties by name."""
    return F.row_number().over(Window.orderBy(F.round(metric, 12).desc(), "feature"))


def count_classes(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count flows per label within each ``by`` group. Unlabelled flows count only in the total."""
    group_window = Window.partitionBy(*by)
    total = F.sum("flows").over(group_window)
    return (
        flows.groupBy(*by, "label")
        .agg(F.count("*").alias("flows"))
        .select(
            "*",
            (100 * F.col("flows") / total).alias("percentage"),
            total.alias("total_flows"),
            F.count("label").over(group_window).alias("class_count"),
        )
        .filter("label IS NOT NULL")
    )


def compute_quartiles(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact quartiles per non-empty feature and flag those with over two distinct values."""
    ranks = rank_near_quantiles(
        unpivot_features(flows, features), ["feature"], list(_QUARTILES.values())
    )
    return ranks.groupBy("feature").agg(
        *(
            quantile(probability).alias(name)
            for name, probability in _QUARTILES.items()
        ),
        F.expr("count(*) + count_if(mixed) > 2 AS graded"),
    )


def describe(
    flows: DataFrame, features: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute per-feature statistics with exact quartiles and bias-corrected skewness and kurtosis."""
    quartiles = compute_quartiles(flows, features) if quartiles is None else quartiles
    moments = (
        unpivot_features(flows, features)
        .groupBy("feature")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.coalesce(F.skewness("value"), F.lit(0.0)).alias("g1"),
            F.kurtosis("value").alias("g2"),
            F.count_if(F.col("value") == 0).alias("zero_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
        )
    )
    n = F.col("value_count").cast("double")
    skewness = F.when(n >= 3, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    excess_kurtosis = ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    kurtosis = F.when(n >= 4, F.coalesce(excess_kurtosis, F.lit(0.0)))
    return (
        create_feature_table(flows.sparkSession, features)
        .join(moments, "feature", "left")
        .join(quartiles, "feature", "left")
        .withColumns({"skewness": skewness, "kurtosis": kurtosis})
        .fillna(0, ["value_count", "zero_count", "null_count"])
        .orderBy("position")
        .selectExpr(
            *(
                "feature",
                "value_count",
                "mean",
                "std",
                "min_value",
                "q1",
                "median",
                "q3",
            ),
            *("max_value", "skewness", "kurtosis", "zero_count", "null_count"),
            f"(abs(skewness) > {HIGH_SKEWNESS}) IS TRUE AS high_skew",
            f"(kurtosis > {HIGH_KURTOSIS}) IS TRUE AS high_kurtosis",
        )
    )


def _flag_outliers(values: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Flag IQR outliers in the ``outside`` column, which is null for binary or constant features."""
    iqr_stats = quartiles.filter("graded").selectExpr(
        "feature", "q1", "q3", "q3 - q1 AS iqr"
    )
    outlier_sql = (
        f"value < q1 - {IQR_MULTIPLIER}D * iqr OR value > q3 + {IQR_MULTIPLIER}D * iqr"
    )
    values_with_iqr = values.join(F.broadcast(iqr_stats), "feature", "left")
    return values_with_iqr.withColumn("outside", F.expr(outlier_sql))


def count_outliers(
    flows: DataFrame, features: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Count IQR outliers for each feature with more than two distinct values."""
    quartiles = compute_quartiles(flows, features) if quartiles is None else quartiles
    return (
        _flag_outliers(unpivot_features(flows, features), quartiles)
        .filter("iqr IS NOT NULL")
        .groupBy("feature", "q1", "q3", "iqr")
        .agg(
            F.count_if("outside").alias("outlier_count"),
            (100 * F.count_if("outside") / F.count("value")).alias(
                "outlier_percentage"
            ),
        )
        .select(
            *("feature", "outlier_count", "outlier_percentage", "q1", "q3", "iqr"),
            (F.col("outlier_percentage") > HIGH_OUTLIER_PERCENTAGE).alias(
                "high_outliers"
            ),
            rank_features("outlier_percentage").alias("outlier_rank"),
        )
    )


def describe_by_class(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute counts, mean, median and outliers (by global IQR bounds) per label and feature."""
    group_keys = ["label", "feature"]
    values = unpivot_features(
        flows.filter("label IS NOT NULL"), features, keep=["label"]
    )
    quartiles, medians = run_concurrently(
        flows.sparkSession,
        lambda: compute_quartiles(flows, features),
        lambda: rank_near_quantiles(values, group_keys, [0.5])
        .groupBy(*group_keys)
        .agg(quantile(0.5).alias("median")),
    )
    return (
        _flag_outliers(values, quartiles)
        .groupBy(*group_keys)
        .agg(
            F.count("value").alias("value_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.avg("value").alias("mean"),
            F.when(F.count("iqr") > 0, F.count_if("outside")).alias("outlier_count"),
        )
        .join(medians, group_keys, "left")
        .select(
            *group_keys, "value_count", "null_count", "mean", "median", "outlier_count"
        )
    )


def compute_mid_ranks(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank flows on each feature, skipping nulls and assigning tied values their average rank."""
    values = unpivot_features(flows, features, keep=["flow_id"]).filter(
        "value IS NOT NULL"
    )
    ranks = rank_values(values, ["feature"]).selectExpr(
        "feature", "value", "n_upto - (n - 1) / 2 AS mid_rank", "n_total"
    )
    return lookup_join(values, ranks, ["feature", "value"]).selectExpr(
        "flow_id", "feature", "mid_rank", "mid_rank / n_total AS rank_share"
    )


def estimate_quantiles(
    flows: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    sketch_size: int = 20_000,
) -> DataFrame:
    """Estimate quantiles with KLL sketches in a single scan, without shuffling raw values.

    The normalized rank error is below ``3 / sketch_size`` with 99% confidence.
    """
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        select_features(flows, features)
        .withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("_group")
        .agg(
            *(
                F.kll_sketch_agg_double(name, sketch_size).alias(name)
                for name in features
            )
        )
        .unpivot([], list(features), "feature", "sketch")
        .groupBy("feature")
        .agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_double(sketch, array({probabilities})))",
        )
        .withColumn("quantile_pct", F.lit(list(percentiles))[F.col("pos")])
        .selectExpr("feature", "quantile_pct", "value_count", "col AS estimate")
    )
