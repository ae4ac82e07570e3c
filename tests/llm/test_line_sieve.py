"""Tests that the line prefilter is cheap and drops only lines with no possible match."""

import random

import pytest

from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    generate_sentence,
)
from tests.llm.test_line_dedup import brute_force_similar_pairs
from wireloom.llm import line_dedup
from wireloom.llm.line_dedup import LineMatchConfig


def count_shuffled_rows(spark, action):
    sc = spark.sparkContext
    job_group = f"step-{random.random()}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_prefilter_shuffle_size_scales_with_lines_not_words(spark):
    rows = [(n, generate_sentence(n, 200)) for n in range(50)]
    lines_df = line_dedup.fingerprint_lines(create_documents_df(spark, rows))
    n_shuffled = count_shuffled_rows(
        spark, lambda: line_dedup._linkable_nodes(lines_df, LineMatchConfig()).count()
    )
    assert 50 <= n_shuffled < 1000


@pytest.mark.parametrize("tag_bits", [6, 38, 58])
def test_tag_and_ngram_collisions_cause_no_false_negatives(
    spark, monkeypatch, tag_bits
):
    monkeypatch.setattr(line_dedup, "TAG_MASK", 2**tag_bits - 1)
    monkeypatch.setattr(line_dedup, "GRAMS_PER_BUNDLE", 4)
    monkeypatch.setattr(line_dedup, "WORDS_PER_PASS", 500)
    monkeypatch.setattr(line_dedup, "COMMON_GRAM_SAMPLE", 0.3)
    originals = [generate_words(n, 5 + n) for n in range(20)] + [
        generate_words(n, 2) * 10 for n in range(20, 30)
    ]
    near_duplicates = [
        apply_random_edits(words, n, len(words) // 5)
        for n, words in enumerate(originals)
    ]
    lines = sorted(set(map(tuple, originals + near_duplicates)))
    occurrences_df = line_dedup.fingerprint_lines(
        create_documents_df(spark, enumerate(map(" ".join, lines)))
    )
    node_by_line = {
        lines[row.document.doc_id]: row.node for row in occurrences_df.collect()
    }
    actual = line_dedup._linkable_nodes(occurrences_df, LineMatchConfig()).collect()
    expected = {
        node_by_line[line]
        for pair in brute_force_similar_pairs(lines, LineMatchConfig())
        for line in pair
    }
    assert len(expected) > 50
    assert expected <= {row.node for row in actual}
