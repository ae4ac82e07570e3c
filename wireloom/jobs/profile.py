"""Compute the full statistical profile of a feature table and save it as CSV reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.features import REDUCED_FEATURES
from wireloom.jobs.ingest import store_features
from wireloom.operators.csv_records import (
    NUMBER_OR_BOOLEAN_SQL,
    TEXT_SQL,
    extract_headers,
    parse_lines,
)
from wireloom.operators.joins import lookup_join
from wireloom.profiling.correlation import prune_redundant, find_redundant_pairs
from wireloom.profiling.descriptive import count_classes
from wireloom.profiling.traits import (
    compute_reports,
    assess_dataset_characteristics,
    rank_model_families,
)
from wireloom.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
    materialize,
    repartition_if_needed,
    stage,
)
from wireloom.schemas import to_ddl
from wireloom.sources.exports import write_report
from wireloom.sources.tables import Table
from wireloom.sources.text import read_lines

log = logging.getLogger(__name__)

NON_FEATURE_COLUMNS = ("", "flow_id", "label", "created_at")
MAX_FEATURES = 2000

FEATURE_SUMMARY_SCHEMA = {
    "feature": "string",
    "value_count": "bigint",
    **dict.fromkeys(
        ("mean", "std", "min_value", "q1", "median", "q3", "max_value"), "double"
    ),
    **dict.fromkeys(("skewness", "kurtosis"), "double"),
    **dict.fromkeys(("zero_count", "null_count", "outlier_count"), "bigint"),
    **dict.fromkeys(("outlier_percentage", "eta_squared"), "double"),
    "kept": "boolean",
    "dropped_for": "string",
}


def _build_reports(flows: DataFrame, features: Sequence[str]) -> dict[str, DataFrame]:
    reports = compute_reports(flows, features)
    characteristics = materialize(
        assess_dataset_characteristics(flows, features, reports)
    )
    return reports | {
        "dataset_traits": characteristics,
        "model_ranking": rank_model_families(characteristics),
    }


def _save_reports(
    spark: SparkSession, reports: dict[str, DataFrame], output: str
) -> None:
    write_tasks = [
        partial(write_report, report, f"{output}/{name}")
        for name, report in reports.items()
    ]
    run_concurrently(spark, *write_tasks)
    log.info("Data set traits: %s", reports["dataset_traits"].first().asDict())


def profile_features(
    flows: DataFrame, output: str, features: Sequence[str] = REDUCED_FEATURES
) -> DataFrame:
    """Save the profile reports, six dataset characteristics and model ranking; return the ranking."""
    reports = _build_reports(flows, features)
    _save_reports(flows.sparkSession, reports, output)
    return reports["model_ranking"]


def _load_features_from_headers(
    lines: DataFrame, output: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows of labelled files and a mapping from feature column to CSV header name."""
    headers = stage(
        extract_headers(lines).withColumn(
            "labelled", F.array_contains("names", "label")
        )
    )
    skipped_files = Table(lines.sparkSession, f"{output}/skipped_files").replace(
        headers.filter("NOT labelled").selectExpr("file_path", "'no_label' AS reason")
    )
    if skipped_count := skipped_files.count():
        log.warning(
            "Skipped %d files without a label column; see %s/skipped_files",
            skipped_count,
            output,
        )
    header_names = (
        headers.filter("labelled").select(F.explode("names").alias("name")).distinct()
    )
    header_names = collect_bounded(
        header_names.filter(~F.col("name").isin(*NON_FEATURE_COLUMNS)),
        MAX_FEATURES,
        "features",
    )
    # Headers can contain arbitrary text, so generate safe column names with the same sort order.
    column_to_header = {
        f"feature_{index:04d}": name
        for index, (name,) in enumerate(sorted(header_names))
    }

    layout = {"label": TEXT_SQL} | dict.fromkeys(
        column_to_header.values(), NUMBER_OR_BOOLEAN_SQL
    )
    labelled_lines = lookup_join(
        repartition_if_needed(lines, "file_path", "line_no"),
        skipped_files,
        ["file_path"],
        "left_anti",
    )
    features_df = store_features(
        parse_lines(labelled_lines, layout, ["label", *column_to_header]), output
    )
    return (
        features_df.withColumn("flow_id", F.concat_ws(":", "file_path", "line_no")),
        column_to_header,
    )


def profile_feature_lines(lines: DataFrame, output: str) -> DataFrame:
    """Infer the features from the CSV headers, profile them and prune redundant ones.

    Files without a ``label`` column are listed in ``skipped_files``, and malformed lines in
    ``bad_lines``. Saves all reports of ``profile_features``, and returns the ``feature_summary``.
    """
    spark = lines.sparkSession
    flows, column_to_header = _load_features_from_headers(lines, output)
    if not column_to_header:
        write_report(count_classes(flows), f"{output}/class_distribution")
        return create_local_dataframe(spark, [], to_ddl(FEATURE_SUMMARY_SCHEMA))

    features = list(column_to_header)
    reports = _build_reports(flows, features)
    redundant_pairs = find_redundant_pairs(reports["correlations"], features)
    outliers = reports["outlier_analysis"].select(
        "feature", "outlier_count", "outlier_percentage"
    )
    reports["feature_summary"] = materialize(
        reports["descriptive_statistics"]
        .join(outliers, "feature", "left")
        .join(
            prune_redundant(redundant_pairs, reports["class_separability"], features),
            "feature",
        )
        .select(*FEATURE_SUMMARY_SCHEMA)
    )
    header_lookup = F.map_from_arrays(
        F.lit(features), F.lit(list(column_to_header.values()))
    )
    for name, report in reports.items():
        feature_name_columns = {
            "feature",
            "feature1",
            "feature2",
            "dropped_for",
        }.intersection(report.columns)
        reports[name] = report.withColumns(
            {column: header_lookup[F.col(column)] for column in feature_name_columns}
        )
    reports["feature_columns"] = create_local_dataframe(
        spark, column_to_header.items(), "column string, feature string"
    )
    _save_reports(spark, reports, output)
    return reports["feature_summary"]


def profile_feature_files(
    spark: SparkSession, paths: Sequence[str], output: str
) -> DataFrame:
    """Run ``profile_feature_lines`` on CSV files or folders of CSV files."""
    return profile_feature_lines(read_lines(spark, paths), output)
