"""Tests for the PartEnum similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ASCII_LOWER,
    create_documents_df,
    apply_random_edits,
    generate_words,
    generate_sentence,
    reference_components,
    with_conflicting_columns,
    split_words,
)
from wireloom.llm import jaccard_join, partenum
from wireloom.llm.batches import RaggedArray
from wireloom.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs


def shingles(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(sets):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 7 * len(sets[a] & sets[b]) >= 3 * (len(sets[a]) + len(sets[b]))
    }


def expected_groups(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows if doc_id is not None}
    labels = reference_components(sets, brute_force_similar_pairs(sets))
    return sorted(
        (doc_id, len(sets[doc_id]), labels[doc_id])
        for doc_id, _ in rows
        if doc_id is not None
    )


def build_edge_case_corpus():
    base_words = generate_words(1, 90)
    passage = generate_sentence(2, 60)
    sliding_words = generate_words(3, 400)
    long_words = generate_words(4, 30_000)
    texts = [
        None,
        "",
        " \n\t",
        "",
        "One two",
        "one\x0bTWO ",
        "É two",
        "é two",
        "a\xa0b c",
        "a b c",
    ]
    texts += [
        " ".join(apply_random_edits(base_words, seed, seed % 6)) for seed in range(70)
    ]
    texts += [
        f"{passage} {generate_sentence(100 + seed, 3 + seed)}" for seed in range(45)
    ]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    texts += [
        " ".join(long_words),
        " ".join(apply_random_edits(long_words, 0, 200)),
        "ho " * 500,
        "ho " * 7,
    ]
    # A Jaccard similarity of 12/16 is exactly at the threshold; 11/16 is below it.
    texts += [
        generate_sentence(5, 20),
        generate_sentence(5, 16),
        generate_sentence(6, 20),
        generate_sentence(6, 15),
    ]
    doc_ids = random.Random(0).sample(range(-50, 1000), len(texts))
    return list(zip(doc_ids, texts, strict=True))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 300), st.floats(0, 1), st.sampled_from([50, 75, 90, 100]), st.data()
)
def test_similar_sets_always_share_a_signature(
    n_common, left_fraction, threshold_percent, data
):
    n_differing = n_common * (100 - threshold_percent) // threshold_percent
    rng = np.random.default_rng(data.draw(st.integers(0, 2**32)))
    # A narrow hash range concentrates the sets in a few partitions, which is the worst case.
    hashes = rng.integers(
        0, 2 ** data.draw(st.sampled_from([40, 61, 64])), 600, np.uint64
    )
    n_left_only = int(left_fraction * n_differing)
    left = hashes[: n_left_only + n_common]
    right = hashes[n_left_only : n_common + n_differing]

    sets = RaggedArray(np.concatenate([left, right]), np.array([len(left), len(right)]))
    set_indices, signatures = partenum.compute_signatures(sets, threshold_percent)
    assert set(signatures[set_indices == 0]) & set(signatures[set_indices == 1])


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rows = build_edge_case_corpus()
    rows += [rows[12], rows[0], (None, rows[12][1])]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "n_shingles", "node", "bucket", "component_id"
    )
    assert sorted(
        map(tuple, find_near_duplicate_groups(docs_df).collect())
    ) == expected_groups(rows)


def test_hot_signatures_and_oversized_buckets_preserve_groups(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CROWD", 3)
    monkeypatch.setattr(jaccard_join, "CROWD_SAMPLE", 0.3)
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 6)
    rows = build_edge_case_corpus()
    actual = find_near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == expected_groups(rows)


def test_hot_signature_spread_across_batches_is_salted(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 20)
    monkeypatch.setattr(jaccard_join, "CROWD_SAMPLE", 0.5)
    duplicates_df = spark.range(0, 160, 1, 8).selectExpr(
        "id AS doc_id", f"'{generate_sentence(1, 40)}' AS text"
    )
    signature_rows = (
        jaccard_join._SignatureGenerator(5, 75)
        .salted_signatures(duplicates_df)
        .collect()
    )

    assert {row.doc_id for row in signature_rows} == set(range(160))
    assert all(row.crowded for row in signature_rows)
    assert len({row.signature for row in signature_rows}) == len(signature_rows)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 10)
    rows = build_edge_case_corpus()
    pairs_df, membership_df = find_similar_pairs(create_documents_df(spark, rows))

    representatives = {
        shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    assert {row.doc_id: row.representative for row in membership_df.collect()} == {
        doc_id: representatives[shingles(text)] if shingles(text) else doc_id
        for doc_id, text in rows
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in representatives.items()}
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (*k, v) for k, v in expected.items()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_or_text_has_no_near_duplicates(spark, rows):
    actual = find_near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == expected_groups(rows)
