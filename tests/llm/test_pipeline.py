"""Tests for each corpus pipeline stage on the sample data with injected test documents."""

from itertools import pairwise

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from wireloom.llm.storage import store
from wireloom.runtime import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
JUNK, EXACT_COPY, NEAR_COPY, LEAK, REPEATED = range(10**6, 10**6 + 5)


def run_stages(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, data_dir))
        yield name, docs_df


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    sample_docs = {
        row["doc_id"]: row for row in read_sample_rows(small_dir, "documents")
    }
    good_texts = [
        sample_docs[row["doc_id"]]["text"]
        for row in read_sample_rows(small_dir, "labels")
        if row["quality"]
    ]
    # Reversing the word order creates distinct documents that look as clean as the sample ones.
    original_words, other_words, repeated_words = [
        split_words(text)[::-1] for text in good_texts if 1500 < len(text) < 2500
    ][:3]
    benchmark_text = max(
        (row["text"] for row in read_sample_rows(small_dir, "benchmark")), key=len
    )

    def wrap_words(words, width):
        return "\n".join(
            " ".join(words[i : i + width]) for i in range(0, len(words), width)
        )

    injected_docs = [
        (-1, wrap_words(original_words, 40)),
        (JUNK, "### ".join(other_words)),
        (EXACT_COPY, wrap_words(original_words, 40)),
        (NEAR_COPY, wrap_words(original_words[3:], 97)),
        (
            LEAK,
            wrap_words(
                [*other_words[:150], *split_words(benchmark_text), *other_words[150:]],
                110,
            ),
        ),
        *[(REPEATED, wrap_words(repeated_words, 40))] * 2,
        (None, None),
        (-2, ""),
    ]
    rows = [tuple(row.values()) for row in sample_docs.values()] + [
        (*doc, None, None, None) for doc in injected_docs
    ]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "given",
        "spans",
        "n_words",
    )
    return {"input": docs_df, **dict(run_stages(spark, docs_df, small_dir))}


def ids(df):
    return [row.doc_id for row in df.select("doc_id").collect()]


def test_injected_documents_are_dropped_at_expected_stages(stages):
    injected_ids = {-1, JUNK, EXACT_COPY, NEAR_COPY, LEAK, REPEATED}
    ids_by_stage = [set(ids(df)) for df in stages.values()]
    assert all(after <= before for before, after in pairwise(ids_by_stage))
    dropped_by_stage = [
        (before - after) & injected_ids for before, after in pairwise(ids_by_stage)
    ]
    assert dropped_by_stage == [{JUNK}, {EXACT_COPY}, {NEAR_COPY}, {LEAK}, set()]
    assert ids_by_stage[-1] == ids_by_stage[-2] and len(ids_by_stage[-1]) > 0.65 * len(
        ids_by_stage[0]
    )
    assert ids(stages["ngram_jaccard_join"]).count(REPEATED) == 1


def test_intermediate_stages_preserve_input_schema(stages):
    for df in list(stages.values())[1:-1]:
        assert df.dtypes == stages["input"].dtypes
        assert df.filter(
            "score != 'mine' OR given != 'mine' OR spans != 'mine'"
        ).isEmpty()
    assert stages["line_dedup"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_near_duplicate_with_same_line_breaks_is_fully_removed(spark, tiny_dir):
    original_lines = [generate_words(seed, 30) for seed in range(12)]

    def build_variant(replacement, n_edited_lines):
        return "\n".join(
            " ".join(
                replacement if n < n_edited_lines and i % 10 == 5 else w
                for i, w in enumerate(line)
            )
            for n, line in enumerate(original_lines)
        )

    unrelated_text = " ".join(generate_words(99, 60))
    rows = [
        (1, build_variant("", 0)),
        (2, build_variant("some", 2)),
        (3, build_variant("every", 12)),
        (4, unrelated_text),
    ]
    docs_df = create_documents_df(spark, rows)
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_copies,
    ):
        docs_df = store(stage(spark, docs_df, tiny_dir))
    assert sorted(map(tuple, docs_df.collect())) == [rows[0], rows[3]]


def test_pipeline_handles_empty_corpus(spark, tiny_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{tiny_dir}/{table}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
