"""Tests for tokenization and sequence packing: lossless round trips and sequence counts."""

import os
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    read_sample_rows,
    generate_sentence,
    with_conflicting_columns,
)
from wireloom.llm import queries, tokenization
from wireloom.llm.packing import assemble_sequences, pack_pieces
from wireloom.llm.packing_plan import best_fit_decreasing, group_lengths, plan_sequences
from wireloom.llm.tokenization import tokenize_pieces
from wireloom.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ΟΔΟΣ İstanbul\xa0é ́x 12,345 😀 \x1c\x00  ",
    "a<|endoftext|>b <|startoftext|>",
    "x" * 3000,
    generate_sentence(0, 5000),
]


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, path, max_length):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_sequences(layouts):
    return sum(layout.sequences for layout in layouts)


def assert_contiguous_offsets(packed_rows, capacity):
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for expected_id, (sequence_id, rows) in enumerate(
        groupby(sorted_rows, lambda row: row.sequence_id)
    ):
        end = 0
        for row in rows:
            assert row.offset == end
            end += row.length
        assert sequence_id == expected_id and end <= capacity


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(
        st.integers(1, 64), st.sampled_from([1, 2, 7, 1000, 10**11]), max_size=25
    ),
    st.integers(1, 12),
    st.sampled_from([1 / 8, 1 / 3]),
)
def test_plan_assigns_each_piece_exactly_once(length_counts, n_groups, small_fraction):
    assigned_counts = Counter()
    for layout in plan_sequences(length_counts, 64, n_groups, small_fraction):
        assert layout.sequences > 0 and 0 <= layout.room < 64
        assert sum(length * count for length, count in layout.slots) == 64 - layout.room
        for length, count in layout.slots:
            assigned_counts[length] += count * layout.sequences
    assert assigned_counts == length_counts


def test_groups_have_equal_cardinality_and_round_up():
    assert group_lengths({90: 3, 80: 2, 70: 4, 60: 3}, 3) == {
        90: {90: 3, 80: 1},
        80: {80: 1, 70: 3},
        70: {70: 1, 60: 3},
    }


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    length_counts = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert count_sequences(best_fit_decreasing([], length_counts, 100)) == 11_000
    assert count_sequences(plan_sequences(length_counts, 100, 5, 1 / 5)) == 9000


@pytest.mark.parametrize(
    "name, wordwise", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_reference_tokenizer(spark, name, wordwise):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "piece", "length"
    )
    actual = tokenize_pieces(docs_df, tokenizer_path(name), 1, 100, wordwise).collect()
    assert Counter(map(tuple, actual)) == Counter(
        expected_pieces(rows, tokenizer_path(name), 100)
    )


@pytest.mark.parametrize("remembered_bytes", [0, 3000, 2**20])
def test_word_cache_does_not_change_token_ids(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", remembered_bytes)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = tokenization._CachedWordEncoder(tokenizer.to_str())
    for text in (generate_sentence(seed % 3, 90 + seed) for seed in range(8)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).values.tolist() == expected


def test_pieces_round_trip_through_assembled_sequences(spark):
    rows = [
        *enumerate(generate_sentence(n, n % 37) for n in range(150)),
        (7, "twice"),
        (7, "twice"),
    ]
    pieces_df = tokenize_pieces(
        create_documents_df(spark, rows), tokenizer_path(), 1, 64, True
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "rank", "row"), 64
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()

    assert_contiguous_offsets(packed_rows, 64)
    assert len(packed_rows) == pieces_df.count() and {
        row["rank"] for row in packed_rows
    } == {"mine"}
    for row in packed_rows:
        assert (
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
            == row.token_ids
        )


def test_packing_is_independent_of_partitioning_with_skewed_lengths(spark):
    rng = random.Random(0)
    rows = [(n, 0, 40 if n % 3 == 0 else rng.randint(1, 100)) for n in range(3000)]
    pieces_df = create_local_dataframe(
        spark, rows, "doc_id bigint, piece int, length bigint"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(pieces_df.repartition(n), 100).collect()) for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert_contiguous_offsets(single_partition_rows, 100)
    with pytest.raises(ValueError):
        pack_pieces(pieces_df, 99)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            queries.build_document_pieces(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_query_packs_sample_within_one_percent_of_lower_bound(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    packed_rows = queries.packed_sequences(spark, small_dir).collect()
    expected = [
        (*fields, zlib.crc32(token_bytes))
        for *fields, token_bytes in expected_pieces(rows, tokenizer_path(), 4096)
    ]

    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert_contiguous_offsets(packed_rows, 4096)
    assert (
        max(row.sequence_id for row in packed_rows)
        <= 1.01 * sum(row.length for row in packed_rows) / 4096
    )
