"""Derive six dataset characteristics from profiling reports and use them to rank model families."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wireloom.profiling.components import PrincipalComponents
from wireloom.profiling.correlation import (
    compute_correlation_matrix,
    find_redundant_pairs,
)
from wireloom.profiling.descriptive import (
    count_classes,
    count_outliers,
    describe,
    compute_quartiles,
)
from wireloom.profiling.normality import shapiro_wilk
from wireloom.profiling.separability import compute_class_separability
from wireloom.runtime import run_concurrently, materialize, once

CHARACTERISTIC_REPORTS = (
    "class_distribution",
    "correlations",
    "class_separability",
    "normality_tests",
    "outlier_analysis",
)
ALL_REPORTS = (*CHARACTERISTIC_REPORTS, "descriptive_statistics", "explained_variance")

MIN_SEPARABILITY_EFFECT_SIZE = 0.10

# Model family -> (base score, {characteristic: (points if true, points if false)}).
MODEL_FAMILY_SCORING_RULES = {
    "random_forest": (
        35,
        {"non_linear": (30, 10), "large": (20, 10), "imbalanced": (15, 10)},
    ),
    "boosted_trees": (
        30,
        {"non_linear": (30, 10), "imbalanced": (25, 10), "large": (15, 10)},
    ),
    "logistic_regression": (
        10,
        {
            "non_linear": (5, 20),
            "many_outliers": (-20, 0),
            "little_redundancy": (15, 5),
        },
    ),
    "svm_rbf": (
        0,
        {
            "non_linear": (25, 10),
            "many_outliers": (-20, 0),
            "large": (-15, 0),
            "separable": (10, 5),
        },
    ),
}
_CHARACTERISTIC_CONDITIONS = {
    "non_linear": "linearity = 'NON-LINEAR'",
    "many_outliers": "outliers = 'HIGH'",
    "little_redundancy": "feature_redundancy = 'LOW'",
    "separable": "separability = 'GOOD'",
    "large": "sample_size = 'LARGE'",
    "imbalanced": "class_balance = 'IMBALANCED'",
}


def compute_reports(
    flows: DataFrame, features: Sequence[str], report_names: Sequence[str] = ALL_REPORTS
) -> dict[str, DataFrame]:
    """Compute the requested reports concurrently, materializing each to avoid recomputation."""
    spark = flows.sparkSession
    get_quartiles = once(lambda: materialize(compute_quartiles(flows, features)))
    report_builders = {
        "class_distribution": lambda: count_classes(flows),
        "descriptive_statistics": lambda: describe(flows, features, get_quartiles()),
        "outlier_analysis": lambda: count_outliers(flows, features, get_quartiles()),
        "correlations": lambda: compute_correlation_matrix(flows, features),
        "class_separability": lambda: compute_class_separability(flows, features),
        "normality_tests": lambda: shapiro_wilk(flows, features),
        "explained_variance": lambda: PrincipalComponents.fit(flows, features).report(
            spark
        ),
    }
    steps = [
        lambda build=report_builders[name]: materialize(build())
        for name in report_names
    ]
    return dict(zip(report_names, run_concurrently(spark, *steps), strict=True))


def assess_dataset_characteristics(
    flows: DataFrame, features: Sequence[str], reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row with six dataset characteristics and the counts used to derive them."""
    metrics = {
        "normal_features": (reports["normality_tests"], "count_if(is_normal)"),
        "outlier_features": (reports["outlier_analysis"], "count_if(high_outliers)"),
        "redundant_pairs": (
            find_redundant_pairs(reports["correlations"], features),
            "count(*)",
        ),
        "separating_features": (
            reports["class_separability"],
            f"count_if(eta_squared > {MIN_SEPARABILITY_EFFECT_SIZE})",
        ),
        "flows": (flows, "count(*)"),
        "largest_class": (reports["class_distribution"], "coalesce(max(flows), 0)"),
    }
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.selectExpr(f"{agg_expr} AS {name}")
            for name, (df, agg_expr) in metrics.items()
        ),
    )
    return counts.selectExpr(
        *(f"max({name}) AS {name}" for name in metrics)
    ).selectExpr(
        f"if(normal_features < 0.3 * {len(features)}, 'NON-LINEAR', 'MIXED') AS linearity",
        "if(outlier_features > 3, 'HIGH', 'MODERATE') AS outliers",
        "if(redundant_pairs < 3, 'LOW', 'HIGH') AS feature_redundancy",
        "if(separating_features > 5, 'GOOD', 'MODERATE') AS separability",
        "if(flows > 10000, 'LARGE', 'MEDIUM') AS sample_size",
        "if(2 * largest_class > flows, 'IMBALANCED', 'BALANCED') AS class_balance",
        "*",
    )


def rank_model_families(characteristics: DataFrame) -> DataFrame:
    """Score and rank model families for an ``assess_dataset_characteristics`` row.

    Ties are broken by the order of ``MODEL_FAMILY_SCORING_RULES``.
    """
    entries = []
    for family, (base_score, rules) in MODEL_FAMILY_SCORING_RULES.items():
        terms = (
            f"if({_CHARACTERISTIC_CONDITIONS[name]}, {if_true}, {if_false})"
            for name, (if_true, if_false) in rules.items()
        )
        score_expr = f"greatest(0, {base_score} + {' + '.join(terms)})"
        entries.append(f"struct('{family}' AS model_family, {score_expr} AS score)")
    rank_window = Window.orderBy(F.desc("entry.score"), "position")
    scores = characteristics.selectExpr(
        f"posexplode(array({', '.join(entries)})) AS (position, entry)"
    )
    return scores.select(
        "entry.*", F.row_number().over(rank_window).alias("model_rank")
    )
