"""Tests for statistics not expressible in SQL, using NumPy, pandas and hand-computed values."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    index_by_key,
    to_records,
    run_sql,
    load_standardized_features,
)
from wireloom.functions.features import REDUCED_FEATURES
from wireloom.jobs.profile import profile_features
from wireloom.plans import profiling
from wireloom.plans.definitions import load_sql_definition
from wireloom.profiling import correlation, descriptive, normality, traits
from wireloom.profiling.separability import compute_class_separability
from wireloom.runtime import create_local_dataframe
from wireloom.sources.datasets import load
from wireloom.sources.exports import read_csv


def create_features_df(spark, labels=None, **columns):
    rows = [
        (str(i), labels[i] if labels else None, *values)
        for i, values in enumerate(zip(*columns.values(), strict=True))
    ]
    feature_schema = ", ".join(f"{name} double" for name in columns)
    return create_local_dataframe(
        spark, rows, f"flow_id string, label string, {feature_schema}"
    )


def test_descriptive_statistics_and_correlation_on_small_sample(spark):
    flows = create_features_df(
        spark, x=[1, 2, 2, 3, 4, 7, 20, None], y=[2, 1, 4, 3, None, 9, 15, 40]
    )
    stat_cols = ["q1", "median", "q3", "skewness", "kurtosis", "null_count"]
    (row,) = descriptive.describe(flows, ["x"])[stat_cols].collect()
    assert row == pytest.approx((2, 3, 5.5, 2.216219, 5.106897, 1))
    matrix = index_by_key(
        correlation.compute_correlation_matrix(flows, ["x", "y"]),
        "feature1",
        "feature2",
    )
    pair = matrix["x", "y"]
    assert (pair["pair_count"], pair["correlation"]) == pytest.approx((6, 0.956577))


def test_correlation_is_null_when_feature_is_constant_on_pairwise_complete_rows(
    spark, like_a_cluster
):
    flows = create_features_df(
        spark, x=[0.1] * 300 + [5.0] * 9, y=[1e12 + n for n in range(300)] + [None] * 9
    )
    matrix = index_by_key(
        correlation.compute_correlation_matrix(flows, ["x", "y"]),
        "feature1",
        "feature2",
    )
    assert [matrix[pair]["correlation"] for pair in sorted(matrix)] == [
        1,
        None,
        None,
        1,
    ]


def test_effect_size_counts_flows_with_null_values(spark):
    values = [1, 2, 2, 2, 3, 4, 4, 5, 6, 6, 7, 9, None]
    flows = create_features_df(spark, "aaabbbcccdddd", x=values, constant=[1] * 13)
    (row,) = compute_class_separability(flows, ["x", "constant"]).collect()
    assert row[1:4] == pytest.approx((9.703571, 0.021261, 0.744841), abs=1e-6)
    assert row[4:] == (False, True, True, 1)


def test_separability_matches_kruskal_wallis_sql(spark, awkward_dir, like_a_cluster):
    reference_sql = f"""
        SELECT feature, h_statistic, eta_squared
        FROM ({load_sql_definition("kruskal_wallis_effects")})
        WHERE feature IN {REDUCED_FEATURES}
    """
    result = profiling.class_separability(spark, awkward_dir)
    effect_sizes = result.select("feature", "h_statistic", "eta_squared")
    assert_same_rows(effect_sizes, run_sql(awkward_dir, reference_sql))


def shapiro_wilk(values):
    n, x = len(values), np.sort(values)
    normal_scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    weights = normal_scores / np.linalg.norm(normal_scores)
    u = n**-0.5
    log_n = math.log(n)
    weights[-1] += np.polyval(
        [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], u
    )
    weights[-2] += np.polyval(
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u
    )
    weights[:2] = -weights[:-3:-1]
    weights[2:-2] *= math.sqrt(1 - 2 * weights[:2] @ weights[:2]) / np.linalg.norm(
        weights[2:-2]
    )
    statistic = np.corrcoef(weights, x)[0, 1] ** 2
    mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], log_n)
    stddev = math.exp(np.polyval([0.0030302, -0.082676, -0.4803], log_n))
    return (
        statistic,
        math.erfc((math.log(1 - statistic) - mean) / stddev / math.sqrt(2)) / 2,
    )


def test_normality_matches_reference_shapiro_wilk_on_capped_samples(spark, small_dir):
    samples = run_sql(
        small_dir, load_sql_definition("capped_feature_sample")
    ).to_pandas()
    results = index_by_key(profiling.normality_tests(spark, small_dir), "feature")
    assert len(results) == 12
    for feature, values in samples.groupby("feature").feature_value:
        actual = [
            results[feature][name]
            for name in ("sample_size", "shapiro_statistic", "p_value")
        ]
        assert actual == pytest.approx(
            [len(values), *shapiro_wilk(values)], rel=1e-8, abs=0
        )


def test_normality_is_scale_invariant_and_skips_constant_or_small_samples(spark):
    normal_sample = np.random.default_rng(0).normal(size=25)
    flows = create_features_df(
        spark,
        bell=normal_sample,
        moved=1e9 - 1e5 * normal_sample,
        constant=[3] * 25,
        few=[*range(11), *[None] * 14],
        absent=[None] * 25,
    )
    results = index_by_key(normality.shapiro_wilk(flows, flows.columns[2:]), "feature")
    for name in ("bell", "moved"):
        assert results[name]["p_value"] == pytest.approx(shapiro_wilk(normal_sample)[1])
        assert results[name]["is_normal"]
    for name, sample_size in {"constant": 25, "few": 11, "absent": 0}.items():
        assert list(results[name].values()) == [name, sample_size, None, None, None]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_pca_variance_and_anomaly_scores_match_numpy_svd(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = load_standardized_features(data_dir, REDUCED_FEATURES)
    _, singular_values, components = np.linalg.svd(features, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    num_components = int(np.argmax(variance_ratios.cumsum() >= 0.95)) + 1
    report = profiling.pca_variance(spark, data_dir).toPandas()
    assert list(report.explained_ratio) == pytest.approx(variance_ratios, abs=1e-10)
    assert list(report.cumulative_ratio) == pytest.approx(variance_ratios.cumsum())
    assert set(zip(report.components_for_95, report.high_redundancy)) == {
        (num_components, num_components < 8.4)
    }

    projections = features.to_numpy() @ components[:num_components].T
    scores = (
        profiling.pca_anomaly_scores(spark, data_dir).toPandas().set_index("flow_id")
    )
    residual = ((features - projections @ components[:num_components]) ** 2).sum(axis=1)
    leverage = (projections**2 / projections.var(axis=0)).sum(axis=1)
    np.testing.assert_allclose(
        scores.loc[features.index], np.c_[residual, leverage], atol=1e-7
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, small_dir):
    flows = pd.read_parquet(f"{small_dir}/flow_features.parquet")
    estimates = to_records(profiling.approx_feature_quantiles(spark, small_dir))
    assert len(estimates) == 60
    for row in estimates:
        values = flows[row["feature"]].dropna().astype(float)
        quantile = row["quantile_pct"] / 100
        assert row["value_count"] == len(values) and (values == row["estimate"]).any()
        assert (values < row["estimate"]).mean() <= quantile + 0.001
        assert (values <= row["estimate"]).mean() >= quantile - 0.001


def test_dataset_trait_counts_match_individual_reports(spark, small_dir):
    def count_where(query, condition):
        return query(spark, small_dir).where(condition).count()

    (row,) = profiling.dataset_traits(spark, small_dir).collect()
    class_counts = profiling.class_distribution(spark, small_dir)
    assert row[6:] == (
        count_where(profiling.normality_tests, "is_normal"),
        count_where(profiling.iqr_outliers, "outlier_percentage > 10"),
        count_where(
            profiling.feature_correlations,
            "feature1 < feature2 AND abs(correlation) > 0.8",
        ),
        count_where(profiling.class_separability, "eta_squared > 0.1"),
        *class_counts.agg(F.max("total_flows"), F.max("flows")).first(),
    )
    assert (row.linearity, row.separability, row.sample_size) == (
        "NON-LINEAR",
        "GOOD",
        "MEDIUM",
    )


@pytest.mark.parametrize(
    ("verdicts", "scores", "ranks"),
    [
        (
            "NON-LINEAR HIGH HIGH MODERATE LARGE IMBALANCED",
            [100, 100, 0, 0],
            [1, 2, 3, 4],
        ),
        ("MIXED MODERATE LOW GOOD MEDIUM IMBALANCED", [70, 75, 45, 20], [2, 1, 3, 4]),
        (
            "NON-LINEAR MODERATE LOW GOOD MEDIUM BALANCED",
            [85, 80, 30, 35],
            [1, 2, 4, 3],
        ),
    ],
)
def test_model_families_are_ranked_by_dataset_traits(spark, verdicts, scores, ranks):
    trait_cols = "linearity outliers feature_redundancy separability sample_size class_balance".split()
    traits_df = create_local_dataframe(
        spark, [verdicts.split()], ", ".join(f"{name} string" for name in trait_cols)
    )
    expected = zip(traits.MODEL_FAMILY_SCORING_RULES, scores, ranks, strict=True)
    assert set(traits.rank_model_families(traits_df).collect()) == set(expected)


def test_saved_reports_match_individual_queries(spark, tiny_dir, tmp_path):
    assert (
        profile_features(load(spark, tiny_dir, "flow_features"), str(tmp_path)).count()
        == 4
    )
    for report_name, query in {
        "class_distribution": profiling.class_distribution,
        "descriptive_statistics": profiling.describe_features,
        "correlations": profiling.feature_correlations,
        "class_separability": profiling.class_separability,
        "normality_tests": profiling.normality_tests,
        "outlier_analysis": profiling.iqr_outliers,
        "explained_variance": profiling.pca_variance,
    }.items():
        expected = query(spark, tiny_dir)
        assert_same_rows(
            read_csv(spark, f"{tmp_path}/{report_name}", dict(expected.dtypes)),
            expected,
        )
