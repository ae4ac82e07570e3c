"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. A
*window* is a word n-gram of a benchmark item, or the entire item if it has fewer than n words.

Items are split into seeds of half a window, so every window contains at least one seed. Only seeds
are added to the automaton, so it has one state per benchmark byte rather than one per byte per
window. Each seed match is then extended word by word in both directions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import takewhile
from operator import eq

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wireloom.llm.batches import (
    ALPHANUMERIC_BYTE_TABLE,
    as_bytes,
    bounds,
    iter_chunk_slices,
)
from wireloom.llm.storage import store

# An automaton uses about 50 bytes of memory per byte of benchmark text.
MAX_BENCHMARK_BYTES = 8 * 2**20

SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "length")]
)
FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(SPAN_TYPE)),
    ]
)

BenchmarkItem = tuple[str, bytes]


def _to_padded_phrase(words: Sequence[bytes]) -> str:
    """Join words with spaces, pad both ends, and decode as one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _find_run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


class _BenchmarkMatcher:
    def __init__(self, items: Sequence[BenchmarkItem], window: int) -> None:
        self.window = window
        seed_index = defaultdict(list)
        for item_id, text in items:
            if words := text.translate(ALPHANUMERIC_BYTE_TABLE).split():
                size = (window + 1) // 2 if len(words) > window else len(words)
                for start in range(0, len(words) - size + 1, size):
                    seed_index[_to_padded_phrase(words[start : start + size])].append(
                        (item_id, words, start)
                    )
        self.automaton = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self.automaton.add_word(seed, (seed.count(" ") - 1, postings))
        self.automaton.make_automaton()

    def _occurrences(self, words: list[bytes]) -> Iterator[tuple[str, int, int]]:
        """Yield ``(item_id, start, end)`` word ranges that cover all matching windows."""
        phrase = _to_padded_phrase(words)
        prev_offset = 0
        end = 0
        for offset, (size, postings) in (
            self.automaton.iter(phrase) if len(self.automaton) else ()
        ):
            end = end + phrase.count(" ", prev_offset, offset)
            prev_offset = offset
            first = end - size
            max_extension = self.window - size
            before = words[max(first - max_extension, 0) : first][::-1]
            after = words[end : end + max_extension]
            for item_id, item_words, start in postings:
                left = _common_prefix_length(
                    before, item_words[max(start - max_extension, 0) : start][::-1]
                )
                right = _common_prefix_length(
                    after, item_words[start + size : start + size + max_extension]
                )
                if left + size + right >= min(self.window, len(item_words)):
                    yield item_id, first - left, end + right

    def scan(self, text: bytes, previous: dict | None) -> dict:
        """Find benchmark matches in a text and merge them with the previous scan's results."""
        words = text.translate(ALPHANUMERIC_BYTE_TABLE).split()
        is_hit = np.zeros(len(words), bool)
        item_ids = set(previous["item_ids"] if previous else ())
        for span in previous["spans"] if previous else ():
            is_hit[span["first_word"] :][: span["n_words"]] = True
        for item_id, start, end in self._occurrences(words):
            is_hit[start:end] = True
            item_ids.add(item_id)
        spans = _map_to_original_spans(text, is_hit) if item_ids else []
        return {"n_words": len(words), "item_ids": sorted(item_ids), "spans": spans}


def _map_to_original_spans(
    text: bytes, is_hit: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Map each run of matched words to code point offsets in the original text."""
    code_points = bounds(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    in_word = np.frombuffer(text.translate(ALPHANUMERIC_BYTE_TABLE), np.uint8) != ord(
        " "
    )
    starts, ends = code_points[_find_run_boundaries(in_word)].T.tolist()
    return [
        (i, j - i, starts[i], ends[j - 1] - starts[i])
        for i, j in _find_run_boundaries(is_hit).tolist()
    ]


def _chunk_benchmark_items(
    benchmark_df: DataFrame, text_cols: Sequence[str], max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Greedily batch benchmark texts up to ``max_bytes``. An oversized item gets its own chunk."""
    texts_df = benchmark_df.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")),
        F.explode(F.array(*(F.col(name).cast("binary") for name in text_cols))).alias(
            "text"
        ),
    )
    items, chunk_bytes = [], 0
    for item_id, text in (
        texts_df.where("text IS NOT NULL").distinct().toLocalIterator()
    ):
        if items and chunk_bytes + len(item_id) + len(text) > max_bytes:
            yield items
            items, chunk_bytes = [], 0
        items.append((item_id, bytes(text)))
        chunk_bytes += len(item_id) + len(text)
    yield items


def _scan(documents_df: DataFrame, items: list[BenchmarkItem], window: int) -> Column:
    broadcast_items = documents_df.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(from_arrow_type(FINDINGS_TYPE))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = _BenchmarkMatcher(broadcast_items.value, window)
        for texts, previous in batches:
            for chunk in iter_chunk_slices(texts):
                findings = map(
                    matcher.scan, as_bytes(texts[chunk]), previous[chunk].to_pylist()
                )
                yield pa.array(list(findings), FINDINGS_TYPE)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return scan.asNondeterministic()("text", "spans")


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = 13,
    min_hit_percent: int = 5,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` that are covered by a matching benchmark window.

    ``text_cols`` are the benchmark's text columns, such as a question and an answer. Adds
    ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings, the ``spans`` of matched words with
    zero-based code point offsets into the original text, and ``contaminated``, which is true if at
    least one word and at least ``min_hit_percent`` percent of all words match.

    Documents are read once, without a shuffle. A benchmark larger than ``max_benchmark_bytes`` is
    split across multiple automata, each requiring its own scan; the result is the same.

    Null or empty texts in either input have no words, and a null ``item_id`` is treated as empty.
    Benchmark items are deduplicated. All document rows are preserved, including duplicates, as are
    all columns whose names do not collide with the added ones. An empty benchmark matches nothing.
    """
    scanned_df = documents_df.withColumn(
        "spans", F.lit(None).cast(from_arrow_type(FINDINGS_TYPE))
    )
    for chunk_index, items in enumerate(
        _chunk_benchmark_items(benchmark_df, text_cols, max_benchmark_bytes)
    ):
        scanned_df = store(scanned_df) if chunk_index else scanned_df
        scanned_df = scanned_df.withColumn("spans", _scan(scanned_df, items, window))
    result_cols = {name: F.col("spans")[name] for name in FINDINGS_TYPE.names}
    return (
        scanned_df.withColumns(result_cols)
        .withColumn(
            "n_hit", F.expr("aggregate(spans.n_words, 0L, (total, n) -> total + n)")
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )
