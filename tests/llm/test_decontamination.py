"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    ASCII_LOWER,
    create_documents_df,
    generate_words,
    read_sample_rows,
    generate_sentence,
    with_conflicting_columns,
)
from wireloom.llm import queries
from wireloom.llm.decontamination import find_contamination
from wireloom.runtime import create_local_dataframe


def split(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
    )


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = split(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def collect_contamination_summary(result_df):
    return sorted(
        map(
            tuple,
            result_df.select(
                "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
            ).collect(),
        )
    )


@pytest.mark.parametrize("max_bytes", [10**6, 400])
def test_hits_match_brute_force_with_single_or_multiple_automata(spark, max_bytes):
    rng = random.Random(0)
    long_item_words = generate_words(0, 40)

    def generate_two_symbol_text(n_words):
        return " ".join(rng.choices(["h", "t"], k=n_words))

    items = [
        (10, " ".join(long_item_words)),
        (9, "Two, words"),
        (2, generate_sentence(1, 13)),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (None, generate_sentence(2, 14)),
        (10, "ho " * 15),
        items[1],
        (5, generate_two_symbol_text(150)),
    ]
    texts = [
        None,
        "",
        "TWO-words",
        "two wordsmith",
        "two\xa0words",
        "ho " * 12,
        "ho " * 40,
    ]
    texts += [
        f"x {' '.join(long_item_words[start : start + n])} y"
        for start in range(28)
        for n in (12, 13, 15)
    ]
    texts += [
        f"{generate_sentence(3, n)} {generate_sentence(1, 13)}"
        for n in (247, 248, 50_000)
    ]
    texts += [
        generate_sentence(2, 13),
        *(generate_two_symbol_text(300) for _ in range(20)),
    ]
    rows = [*enumerate(texts), (2, texts[2])]

    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "n_hit"
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, items), max_benchmark_bytes=max_bytes
    )
    assert collect_contamination_summary(result_df) == sorted(
        brute_force_contamination(rows, items)
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = [(1, "what is café au lait", "milk coffee")]
    benchmark_df = create_local_dataframe(
        spark, items, "item_id int, question string, answer string"
    )
    text = "😀 É... WHAT  is\ncafé (au lait)? Mostly: Milk-coffee"
    row = find_contamination(
        create_documents_df(spark, [(None, text)]), benchmark_df, ["question", "answer"]
    ).first()
    assert [
        (s.first_word, s.n_words, text[s.start :][: s.length]) for s in row.spans
    ] == [
        (2, 5, "WHAT  is\ncafé (au lait"),
        (8, 2, "Milk-coffee"),
    ]


def test_handles_empty_benchmark_and_empty_documents(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])
    empty_benchmark_df = create_benchmark_df(spark, [])
    assert collect_contamination_summary(
        find_contamination(docs_df, empty_benchmark_df)
    ) == [(1, 2, 0, [], False)]
    assert (
        collect_contamination_summary(
            find_contamination(docs_df.limit(0), create_benchmark_df(spark, [(1, "a")]))
        )
        == []
    )


def test_benchmark_overlap_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(small_dir, "benchmark")
    ]
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *id_and_counts, item_ids, contaminated in brute_force_contamination(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, queries.benchmark_overlap(spark, small_dir).collect())
    ) == sorted(expected)
