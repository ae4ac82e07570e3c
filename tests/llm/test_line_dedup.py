"""Tests for line deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_no_python_workers,
    create_documents_df,
    apply_random_edits,
    generate_words,
    generate_sentence,
    reference_components,
    with_conflicting_columns,
)
from wireloom.llm import components, line_dedup, queries
from wireloom.llm.line_dedup import LineMatchConfig, deduplicate_lines


def normalise_line(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def brute_force_similar_pairs(lines, config):
    max_edit_percent = 100 - config.min_similarity_percent
    return [
        (a, b)
        for a, b in combinations(lines, 2)
        if 100 * edit_distance(a, b) <= max_edit_percent * max(len(a), len(b))
    ]


def brute_force_deduplicate(rows, config):
    lines = {
        (doc_id, line_number): words
        for doc_id, text in rows
        for line_number, line in enumerate((text or "").split("\n"))
        if (words := normalise_line(line))
    }
    distinct_lines = set(lines.values())
    labels = reference_components(
        distinct_lines, brute_force_similar_pairs(distinct_lines, config)
    )
    first_positions = {
        labels[words]: position
        for position, words in sorted(lines.items(), reverse=True)
    }
    duplicate_positions = {
        position
        for position, words in lines.items()
        if first_positions[labels[words]] != position
    }
    return {
        doc_id: text
        and "\n".join(
            s
            for n, s in enumerate(text.split("\n"))
            if (doc_id, n) not in duplicate_positions
        )
        for doc_id, text in rows
    }


def build_edge_case_corpus():
    base_words = generate_words(1, 45)
    cookie_notice = "We use cookies, of course."
    # Both near-duplicate groups use the same words, so only word order distinguishes them.
    lines = [
        " ".join(apply_random_edits(words, n, n % 3))
        for n in range(14)
        for words in (base_words, base_words[::-1])
    ]
    texts = [
        f"{generate_sentence(n, 12)}\n{line}\n\n---\n{cookie_notice}"
        for n, line in enumerate(lines, 100)
    ]
    texts += [
        None,
        "",
        "\n\n",
        "WE  USE COOKIES -- of course!\r",
        "Straße É\nstraße é\nStraße E",
    ]
    return list(enumerate(reversed(texts)))


def test_removes_lines_at_similarity_threshold_and_keeps_those_below(spark):
    rows, expected_duplicate_ids = [], set()
    for n_words in (5, 10, 25, 60, 200):
        for edit_template in ("new", "", "{} new"):
            words = [f"w{len(rows)}x{i}" for i in range(n_words)]
            # Evenly spaced edits leave the fewest n-grams intact.
            edit_interval = 4 if "{}" in edit_template else 5
            similar = [
                edit_template.format(w) if i % edit_interval == 2 else w
                for i, w in enumerate(words)
            ]
            dissimilar = [
                "other" if i % 5 == 4 or i == 0 else w for i, w in enumerate(words)
            ]
            expected_duplicate_ids.add(len(rows) + 1)
            rows += enumerate(map(" ".join, (words, similar, dissimilar)), len(rows))
    actual = deduplicate_lines(create_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in actual if row.removed_lines} == expected_duplicate_ids


@pytest.mark.parametrize("percent", [40, 60, 80])
def test_candidate_filters_have_no_false_negatives(spark, monkeypatch, percent):
    monkeypatch.setattr(line_dedup, "WORDS_PER_PASS", 2000)
    rng, config, lines = random.Random(percent), LineMatchConfig(percent), set()
    for seed in range(70):
        vocabulary = [f"w{i}" for i in range(rng.choice([1, 3, 20, 5000]))]
        words = rng.choices(vocabulary, k=rng.randint(1, 40))
        n_edits = max(1, len(words) * (100 - percent) // 100)
        lines |= {tuple(words), tuple(apply_random_edits(words, seed, n_edits))}
    lines = sorted(lines)
    occurrences_df = line_dedup.fingerprint_lines(
        create_documents_df(spark, enumerate(map(" ".join, lines)))
    )
    node_by_line = {
        lines[row.document.doc_id]: row.node for row in occurrences_df.collect()
    }
    nodes_df = line_dedup._linkable_nodes(occurrences_df, config)
    members_df = line_dedup._shared_buckets(nodes_df, config).join(
        line_dedup._build_sketches(nodes_df), "node"
    )
    pairs_df = members_df.join(
        members_df.selectExpr("bucket", "node AS dst", "sketch AS other"), "bucket"
    )
    candidates_df = pairs_df.filter(
        line_dedup._may_be_similar(config, F.col("sketch"), F.col("other"))
    )
    expected = {
        (node_by_line[a], node_by_line[b])
        for a, b in brute_force_similar_pairs(lines, config)
    }
    assert len(expected) > 40
    assert expected <= set(map(tuple, candidates_df.select("node", "dst").collect()))


def test_keeps_first_occurrence_of_each_duplicate_group(spark):
    rows = build_edge_case_corpus()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + rows[3:9]),
        "row",
        "_document",
        "removed_lines",
    )
    actual = deduplicate_lines(docs_df).collect()

    expected = brute_force_deduplicate(rows, LineMatchConfig())
    assert len(actual) == len(rows) + 6
    assert all(row.text == expected[row.doc_id] for row in actual)
    assert {(row["row"], row["_document"], row["extra.column"]) for row in actual} == {
        ("mine",) * 3
    }
    assert {row.doc_id: row.removed_lines for row in actual if row.doc_id < 5} == {
        0: [1],
        **dict.fromkeys(range(1, 5), []),
    }


def test_stricter_threshold_and_large_data_paths_match_brute_force(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(components, "TILE_SIDE", 8)
    monkeypatch.setattr(line_dedup, "PAIRS_PER_SALT", 3)
    rows = build_edge_case_corpus()
    config = LineMatchConfig(min_similarity_percent=95)
    actual = deduplicate_lines(create_documents_df(spark, rows), config).collect()
    assert {row.doc_id: row.text for row in actual} == brute_force_deduplicate(
        rows, config
    )


def test_handles_very_long_lines_and_null_ids(spark):
    long_words = generate_words(7, 12_000)
    rows = [
        (5, " ".join(long_words)),
        (None, " ".join(apply_random_edits(long_words, 0, 5))),
        (5, "Another text"),
    ]
    actual = (
        deduplicate_lines(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert set(map(tuple, actual)) == {(5, ""), *rows[1:]}


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []


def test_query_uses_no_python_workers(spark, tiny_dir):
    assert_no_python_workers(spark, lambda: queries.unrepeated_texts(spark, tiny_dir))
