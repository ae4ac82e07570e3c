"""Queries that profile the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.functions.features import (
    ALL_FEATURES,
    BEHAVIOURAL_FEATURES,
    REDUCED_FEATURES,
)
from wireloom.jobs.profile import profile_feature_lines, profile_features
from wireloom.profiling import correlation, descriptive, normality, traits
from wireloom.profiling.components import PrincipalComponents, standardize
from wireloom.profiling.drift import compute_monthly_drift
from wireloom.profiling.separability import compute_class_separability
from wireloom.runtime import run_concurrently, materialize, new_workspace
from wireloom.sources.datasets import load


def _load_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flow_features")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow counts per class, along with the total and the number of classes."""
    return descriptive.count_classes(_load_flows(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including zero and null counts, for each reduced feature."""
    return descriptive.describe(_load_flows(spark, data_dir), REDUCED_FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reduced feature's quartiles and tail percentiles in a single scan."""
    return descriptive.estimate_quantiles(
        _load_flows(spark, data_dir), REDUCED_FEATURES
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in each reduced feature using the interquartile range (IQR) rule."""
    return descriptive.count_outliers(_load_flows(spark, data_dir), REDUCED_FEATURES)


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and outlier counts per class and reduced feature."""
    return descriptive.describe_by_class(_load_flows(spark, data_dir), REDUCED_FEATURES)


def feature_mid_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flows on each reduced feature, giving a scale that is robust to heavy tails."""
    return descriptive.compute_mid_ranks(_load_flows(spark, data_dir), REDUCED_FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full Pearson correlation matrix of the reduced features."""
    return correlation.compute_correlation_matrix(
        _load_flows(spark, data_dir), REDUCED_FEATURES
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highly correlated pairs among all 18 features."""
    matrix = correlation.compute_correlation_matrix(
        _load_flows(spark, data_dir), ALL_FEATURES
    )
    return correlation.find_redundant_pairs(matrix, ALL_FEATURES)


def class_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each reduced feature separates the classes."""
    return compute_class_separability(_load_flows(spark, data_dir), REDUCED_FEATURES)


def prune_redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select from all 18 features, dropping the less discriminative one in each redundant pair."""
    pairs, separability = run_concurrently(
        spark,
        lambda: materialize(correlated_pairs(spark, data_dir)),
        lambda: materialize(
            compute_class_separability(_load_flows(spark, data_dir), ALL_FEATURES)
        ),
    )
    return correlation.prune_redundant(pairs, separability, ALL_FEATURES)


def capped_feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 5,000 non-null values per reduced feature."""
    return normality.sample_feature_values(
        _load_flows(spark, data_dir), REDUCED_FEATURES
    )


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on each reduced feature."""
    return normality.shapiro_wilk(_load_flows(spark, data_dir), REDUCED_FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with zero, then centre and scale the reduced features."""
    return standardize(_load_flows(spark, data_dir), REDUCED_FEATURES)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report explained variance per principal component and the number needed to reach 95%."""
    return PrincipalComponents.fit(
        _load_flows(spark, data_dir), REDUCED_FEATURES
    ).report(spark)


def pca_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow by its PCA reconstruction error. Does not require labels."""
    flows = _load_flows(spark, data_dir)
    return PrincipalComponents.fit(flows, REDUCED_FEATURES).anomaly_scores(flows)


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each behavioural feature's distribution drift relative to the first month."""
    return compute_monthly_drift(_load_flows(spark, data_dir), BEHAVIOURAL_FEATURES)


def dataset_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the statistical profile as six dataset characteristics."""
    flows = _load_flows(spark, data_dir)
    reports = traits.compute_reports(
        flows, REDUCED_FEATURES, traits.CHARACTERISTIC_REPORTS
    )
    return traits.assess_dataset_characteristics(flows, REDUCED_FEATURES, reports)


def feature_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full profile as CSV reports and use it to rank four model families."""
    return profile_features(
        _load_flows(spark, data_dir), new_workspace(spark, "profile")
    )


def feature_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics, outliers and pruning results for each feature in the CSV exports."""
    lines = load(spark, data_dir, "feature_export_lines")
    return profile_feature_lines(lines, new_workspace(spark, "csv-profile"))
