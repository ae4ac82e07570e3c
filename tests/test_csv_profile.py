"""Tests for profiling the features named in CSV headers. The edge-case files are synthetic."""

import math

import pandas as pd
import pytest

from tests.helpers import assert_same_rows, index_by_key, to_records
from wireloom.functions.features import ALL_FEATURES
from wireloom.jobs.layers import export_gold
from wireloom.jobs.profile import FEATURE_SUMMARY_SCHEMA, profile_feature_files
from wireloom.plans import profiling
from wireloom.sources.datasets import load
from wireloom.sources.tables import read_table

BOOLEAN_ENCODINGS = {"t": "1", "true": "1", "f": "0", "false": "0"}


def parse_csv_reference(data_dir):
    def parse_number(text):
        if set(text := BOOLEAN_ENCODINGS.get(text.lower(), text)) - set(
            "0123456789+-.eE"
        ):
            raise ValueError(text)
        return float(text or "nan")

    lines_pdf = pd.read_parquet(f"{data_dir}/feature_export_lines.parquet").sort_values(
        "line_no"
    )
    for _, file_lines in lines_pdf.groupby("file_path").line_text:
        header, *rows = (text.removesuffix("\r").split(",") for text in file_lines)
        for fields in rows if "label" in header else ():
            try:
                yield {
                    n: parse_number(f)
                    for n, f in zip(header, fields, strict=True)
                    if n in ALL_FEATURES
                }
            except ValueError:
                continue


def test_query_profiles_all_features_from_parseable_lines(spark, small_dir):
    result_df = profiling.feature_csv_profile(spark, small_dir)
    reference_pdf = pd.DataFrame(parse_csv_reference(small_dir)).replace(
        [math.inf, -math.inf], math.nan
    )
    assert dict(result_df.dtypes) == FEATURE_SUMMARY_SCHEMA
    assert index_by_key(result_df, "feature").keys() == set(ALL_FEATURES)
    for row in to_records(result_df):
        values = reference_pdf[row["feature"]]
        extra_stats = (
            values.skew(),
            values.kurt(),
            (values == 0).sum(),
            values.isna().sum(),
        )
        assert list(row.values())[1:13] == pytest.approx(
            [*values.describe(), *extra_stats]
        )


def test_feature_pruning_of_full_gold_export_matches_source_table(
    spark, tiny_dir, tmp_path
):
    export_gold(load(spark, tiny_dir, "flow_features"), str(tmp_path))
    summary_df = profile_feature_files(
        spark, [f"{tmp_path}/gold_csv/current"], f"{tmp_path}/profile"
    )
    expected_df = profiling.prune_redundant_features(spark, tiny_dir)
    assert_same_rows(summary_df.select(*expected_df.columns), expected_df)


def test_accepts_arbitrary_feature_names_and_quarantines_bad_input(spark, tmp_path):
    special_name = "it's `a.b` {0}"
    files = {
        "a.csv": f"x,X,{special_name},,label,x,value\n.5,T,,?,a,?,1e999\n5.,false,,?,,?,2\nNaN,t,,,a,,\n1,2",
        "b.csv": "label,x\r\nb,-1E1\r\n\r\n",
        "c.csv": "x,unlabelled\n1,1",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    output_dir = f"{tmp_path}/out"
    stats_by_feature = index_by_key(
        profile_feature_files(spark, [str(tmp_path)], output_dir), "feature"
    )

    assert {
        name: (row["mean"], row["null_count"]) for name, row in stats_by_feature.items()
    } == {
        "x": (-1.5, 0),
        "X": (0.5, 1),
        special_name: (None, 3),
        "value": (2, 2),
    }
    assert read_table(spark, f"{output_dir}/bad_lines").count() == 2
    assert (
        read_table(spark, f"{output_dir}/skipped_files")
        .first()
        .file_path.endswith("c.csv")
    )
    correlations_df = spark.read.csv(f"{output_dir}/correlations/current", header=True)
    assert {
        row.feature1 for row in correlations_df.collect()
    } == stats_by_feature.keys()


def test_empty_input_returns_empty_profile(spark, empty_dir):
    assert profiling.feature_csv_profile(spark, empty_dir).collect() == []
