"""Tests that line deduplication limits disk usage and the number of candidate pairs."""

import random
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df
from wireloom.llm import line_dedup, storage
from wireloom.llm.components import generate_candidate_pairs, find_unresolved_members
from wireloom.runtime import create_local_dataframe


def test_prefilter_drops_lines_sharing_only_short_phrases(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(25)]
    lines = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(200)]
    occurrences_df = line_dedup.fingerprint_lines(
        create_documents_df(spark, enumerate(lines))
    )
    assert (
        line_dedup._linkable_nodes(occurrences_df, line_dedup.LineMatchConfig()).count()
        < 10
    )


def test_bucketing_ngram_scan_count_is_independent_of_corpus_size(spark, monkeypatch):
    lines = [f"a{n} b{n} c{n} d{n} {suffix}" for n in range(30) for suffix in "xy"]
    nodes_df = line_dedup.fingerprint_lines(
        create_documents_df(spark, enumerate(lines))
    )
    original_grams = line_dedup._grams

    def run_bucketing(words_per_pass):
        calls = []
        monkeypatch.setattr(line_dedup, "WORDS_PER_PASS", words_per_pass)
        monkeypatch.setattr(
            line_dedup,
            "_grams",
            lambda *args: calls.append(args) or original_grams(*args),
        )
        buckets = line_dedup._shared_buckets(
            nodes_df, line_dedup.LineMatchConfig()
        ).collect()
        return len(calls), sorted(buckets)

    assert run_bucketing(10) == run_bucketing(10_000)


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediate_dirs = []

    def build_result():
        stored_df = storage.store(spark.range(5))
        intermediate_dirs.append(Path(urlparse(stored_df.inputFiles()[0]).path).parent)
        return stored_df.filter("id < 3")

    assert storage.materialize_with_cleanup(spark, build_result).count() == 3
    assert not intermediate_dirs[0].exists()


def test_probe_limit_bounds_candidate_pairs_with_large_component(spark):
    members_df = create_local_dataframe(
        spark, [(1, node) for node in range(1005)], "bucket bigint, node bigint"
    )
    components_df = create_local_dataframe(
        spark, [(n, 0) for n in range(1, 1000)], "node bigint, component bigint"
    )
    assert (
        5
        <= generate_candidate_pairs(
            find_unresolved_members(members_df, components_df), probes=20
        ).count()
        < 200
    )


def test_probing_continues_until_all_matches_in_bucket_are_found(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBE_GROWTH", 8)
    monkeypatch.setattr(line_dedup, "_linkable_nodes", lambda lines_df, _: lines_df)
    monkeypatch.setattr(
        line_dedup,
        "_shared_buckets",
        lambda nodes_df, _: nodes_df.selectExpr("node", "0L AS bucket"),
    )
    lines = [f"a{n} b{n} c{n} d{n} {suffix}" for n in range(30) for suffix in "xy"]
    actual = line_dedup.deduplicate_lines(
        create_documents_df(spark, enumerate(lines))
    ).collect()
    assert {row.doc_id for row in actual if row.removed_lines} == set(range(1, 60, 2))


def test_candidate_pairs_are_deduplicated_across_buckets(spark):
    nested_bucket_rows = [(size, node) for size in range(3, 21) for node in range(size)]
    members_df = create_local_dataframe(
        spark, nested_bucket_rows, "bucket bigint, node bigint"
    )
    empty_components_df = create_local_dataframe(
        spark, [], "node bigint, component bigint"
    )
    pairs = (
        generate_candidate_pairs(
            find_unresolved_members(members_df, empty_components_df)
        )
        .select("src", "dst")
        .collect()
    )
    assert sorted(pairs) == list(combinations(range(20), 2))


def test_drops_only_buckets_that_are_subsets_of_another(spark):
    buckets = {1: [1, 2, 3, 4], 2: [1, 2, 3], 3: [2, 3], 4: [4, 5], 5: [4, 5], 6: [6]}
    rows = [(bucket, node) for bucket, nodes in buckets.items() for node in nodes]
    members_df = create_local_dataframe(spark, rows, "bucket bigint, node bigint")
    actual = line_dedup._without_nested_buckets(members_df).collect()
    assert sorted(actual) == [row for row in rows if row[0] in (1, 4)]


def test_sketch_filter_rejects_lines_repeating_different_words(spark):
    lines = [(1, [1] * 90 + [5, 6]), (2, [2] * 90 + [5, 6]), (3, [1] * 85 + [5, 7])]
    lines += [(4, [8] * 51 + [9] * 49), (5, [8] * 49 + [9] * 51)]
    sketches_df = line_dedup._build_sketches(
        create_local_dataframe(spark, lines, "node bigint, codes array<int>")
    )
    pairs_df = sketches_df.crossJoin(sketches_df.toDF("dst", "other")).filter(
        "node < dst"
    )
    is_candidate = line_dedup._may_be_similar(
        line_dedup.LineMatchConfig(), F.col("sketch"), F.col("other")
    )
    assert sorted(pairs_df.filter(is_candidate).select("node", "dst").collect()) == [
        (1, 3),
        (4, 5),
    ]


@pytest.mark.parametrize("common_grams", [1, 100])
def test_repeated_phrase_yields_one_row_per_line_and_ngram(
    spark, monkeypatch, common_grams
):
    monkeypatch.setattr(line_dedup, "COMMON_GRAMS", common_grams)
    monkeypatch.setattr(line_dedup, "COMMON_GRAM_SAMPLE", 1.0)
    lines = [f"{'again and ' * 50} w{n}" for n in range(20)]
    nodes_df = line_dedup.fingerprint_lines(
        create_documents_df(spark, enumerate(lines))
    )
    shared_ngrams = line_dedup._find_shared_ngrams(nodes_df, 4).collect()
    assert len(shared_ngrams) == 20 * 5
    assert sum(row.times for row in shared_ngrams) == 20 * 100


def test_ngrams_shared_by_same_lines_map_to_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_without_nested_buckets", lambda members_df: members_df
    )
    passage = " ".join(f"w{i}" for i in range(300))
    docs_df = create_documents_df(spark, [(1, f"{passage} a"), (2, f"{passage} b")])
    nodes_df = line_dedup.fingerprint_lines(docs_df)
    assert (
        line_dedup._shared_buckets(nodes_df, line_dedup.LineMatchConfig()).count() == 2
    )
