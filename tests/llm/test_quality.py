"""Tests for text statistics, certified thresholds, and rule ensemble accuracy on held-out data."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_no_python_workers,
    create_documents_df,
    generate_words,
    read_sample_rows,
    generate_sentence,
    with_conflicting_columns,
    split_words,
)
from wireloom.llm import queries
from wireloom.llm.quality_rules import apply_quality_rules, binomial_cdf
from wireloom.llm.rule_ensemble import (
    Condition,
    classify_quality,
    fit_rule_ensemble,
    extract_tree_paths,
)
from wireloom.runtime import create_local_dataframe

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n \n \n\t",
    "a\xa0b 😀#\x0b<|>\na\r\na\na\r\n\n\n",
    "ho " * 8,
    "ho " * 9,
    f"{generate_sentence(1, 8)} x {generate_sentence(1, 7)} y {generate_sentence(1, 11)}\n{generate_sentence(1, 10)}",
    f"{generate_sentence(2, 15)} {generate_sentence(3, 70)} {generate_sentence(2, 15)}",
    f"{generate_sentence(2, 15)} {generate_sentence(3, 69)} {generate_sentence(2, 15)}",
    generate_sentence(4, 19),
    generate_sentence(4, 20),
    f"{generate_sentence(5, 40_000)} {generate_sentence(5, 900)}",
]


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def build_noisy_corpus(size_by_lang):
    """Build labeled rows where bad texts tend to have more symbols, but good code has many too."""
    rng, rows = random.Random(0), []
    for lang, size in size_by_lang.items():
        for _ in range(size):
            is_good = rng.random() < 0.6
            n_symbols = rng.gauss((25 if lang == "code" else 6) if is_good else 35, 6)
            text = " ".join(generate_words(len(rows), 25)) + "#" * max(
                int(n_symbols), 0
            )
            rows.append((len(rows), text, lang, int(is_good)))
    return rows


def test_counts_and_base_rules_match_brute_force_on_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, EDGE_CASE_TEXTS[6]),
        (None, generate_sentence(9, 30)),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "lang", F.lit(None).cast("string")
    )
    labels_df = create_labels_df(
        spark, [(7, 1), (7, 0), (10, None), (None, 1), (11, 1), (11, 1)]
    )
    actual = apply_quality_rules(
        with_conflicting_columns(docs_df, "counts", "kept", "stratum"), labels_df
    ).collect()

    assert Counter(
        (row.doc_id, *(row[name] for name in BASE_COLUMNS)) for row in actual
    ) == Counter((doc_id, *expected_base_counts(text)) for doc_id, text in rows)
    assert all(row.kept != row.base_failed for row in actual)
    assert apply_quality_rules(docs_df.limit(0), labels_df.limit(0)).collect() == []


def test_binomial_cdf_matches_exact_sum(spark):
    cases = [(0, 1), (0, 90), (3, 200), (40, 500), (7, 7)]
    result = create_local_dataframe(spark, cases, "k bigint, n bigint")
    result = result.select(binomial_cdf(F.col("k"), F.col("n"), 0.05)).collect()
    expected = [
        sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    assert [row[0] for row in result] == pytest.approx(expected, rel=1e-9)


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    rows = build_noisy_corpus({"en": 5000, "code": 1200, None: 1500, "rare": 60})
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string, quality int"
    )
    result_df = apply_quality_rules(docs_df, docs_df.filter("doc_id % 2 = 0"))
    kept_by_id = dict(result_df.select("doc_id", "kept").collect())

    def rejection_rate(lang, quality):
        held_out_rejections = [
            not kept_by_id[doc_id]
            for doc_id, _, *lang_and_quality in rows
            if doc_id % 2 and lang_and_quality == [lang, quality]
        ]
        return sum(held_out_rejections) / len(held_out_rejections)

    assert max(rejection_rate(lang, 1) for lang in ("en", "code", None, "rare")) <= 0.05
    assert (
        min(rejection_rate("en", 0), rejection_rate(None, 0))
        > 0.7
        > rejection_rate("code", 0)
        > 0
    )
    assert rejection_rate("rare", 0) == 0


def test_rules_query_matches_brute_force_without_python_workers(spark, small_dir):
    assert_no_python_workers(spark, lambda: queries.quality_verdicts(spark, small_dir))
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, small_dir).collect()
    }
    for row in read_sample_rows(small_dir, "documents"):
        assert tuple(
            results_by_id[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == expected_base_counts(row["text"])
    good_rows = [
        results_by_id[row["doc_id"]]
        for row in read_sample_rows(small_dir, "labels")
        if row["quality"]
    ]
    assert any(row.failed_rules for row in results_by_id.values())
    assert sum(not (row.kept or row.base_failed) for row in good_rows) <= 0.05 * len(
        good_rows
    )


def test_extracts_one_rule_per_tree_node():
    debug_string = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 20.5)
   If (feature 0 <= 3.0E-1)
    Predict: 0.0
   Else (feature 0 > 3.0E-1)
    Predict: 1.0
  Else (feature 0 > 20.5)
   Predict: 0.0
"""
    left_branch = Condition("n_words", False, 20.5)
    assert list(extract_tree_paths(debug_string)) == [
        (left_branch,),
        (Condition("n_words", False, 0.3),),
        (left_branch, Condition("n_words", True, 0.3)),
        (Condition("n_words", True, 20.5),),
    ]


def test_ensemble_is_sparse_and_invariant_to_partitioning_and_dirty_labels(spark):
    rows = build_noisy_corpus({"en": 600})
    docs_df = create_documents_df(spark, [row[:2] for row in rows])
    labels = [(row[0], row[3]) for row in rows]
    model = fit_rule_ensemble(docs_df, create_labels_df(spark, labels), max_rows=400)
    dirty_labels_df = create_labels_df(
        spark, [*labels, *labels[:9], (None, 1), (9999, 0), (3, None)]
    )
    refit_model = fit_rule_ensemble(
        docs_df.union(docs_df).repartition(7), dirty_labels_df, max_rows=400
    )
    assert (
        model == refit_model
        and 0 < len(model.weights) < 40
        and "symbol_share" in str(model)
    )

    edge_case_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), "score", "predicted"
    )
    scores = {
        row.doc_id: row.score for row in classify_quality(edge_case_df, model).collect()
    }
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())
    assert classify_quality(edge_case_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(0, 1)], 1), ([(0, 0)], 0), ([(0, 0), (1, 1)], 0.5)]
)
def test_uninformative_labels_yield_constant_score(spark, labels, score):
    docs_df = create_documents_df(spark, [(0, "alike"), (1, "alike"), (2, None)])
    model = fit_rule_ensemble(docs_df, create_labels_df(spark, labels))
    assert {row.score for row in classify_quality(docs_df, model).collect()} == {score}


def test_classifier_query_is_accurate_on_held_out_labels(spark, small_dir):
    results_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, small_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in results_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in results_by_id.values())
    held_out_labels = [
        row
        for row in read_sample_rows(small_dir, "labels")
        if results_by_id[row["doc_id"]].held_out
    ]
    assert sum(
        results_by_id[row["doc_id"]].predicted == row["quality"]
        for row in held_out_labels
    ) >= 0.92 * len(held_out_labels)
