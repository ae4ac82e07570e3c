"""License detection: retrieve candidate templates with MinHash LSH, then verify by containment.

A template matches when a span of a document, at most 25% longer than the template, contains enough
of its word shingles. Templates of similar length share an index. Documents are split into sliding
windows with 50% overlap, sized so that every such span fits entirely in one window. This gives a
lower bound on the Jaccard similarity of a matching window, which determines the number of bands.

Shingles outside an index's vocabulary cannot contribute to a match and are dropped from its
windows. This can only increase their similarity, and leaves most windows with too few shingles to
need a signature.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wireloom.llm import batches
from wireloom.llm.batches import RaggedArray
from wireloom.llm.license_templates import TEMPLATES

ROWS_PER_BAND = 2
SHINGLES_PER_CHUNK = 1024
MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "n_shingles": pa.int64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
    )
)


class _Template(NamedTuple):
    license: str
    shingles: frozenset[int]
    needed: int  # minimum number of distinct shingles required for a match
    reach: int  # maximum length of a matching span, in shingles


class _Match(NamedTuple):
    license: str
    containment: float
    n_shingles: int
    first_word: int
    n_words: int

    @property
    def evidence(self) -> float:
        return self.n_shingles * self.containment


def min_bands_required(similarity: float, miss_probability: float) -> int:
    """Return the fewest LSH bands that miss a pair this similar with at most ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    normalized = [
        raw.translate(batches.ALPHANUMERIC_BYTE_TABLE)
        for raw in batches.as_bytes(texts)
    ]
    return batches.hash_words(pa.array(normalized, pa.binary()).view(pa.string()))


class _BandIndex:
    """LSH index of templates with ``width``-word shingles and match spans of at most ``stride``."""

    def __init__(
        self,
        templates: list[_Template],
        width: int,
        stride: int,
        miss_probability: float,
    ) -> None:
        self.width, self.stride = width, stride
        self.vocabulary = np.array(
            list({s for t in templates for s in t.shingles}), np.uint64
        )
        self.least_needed = min(template.needed for template in templates)
        min_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        self.seeds = batches.splitmix64(
            1
            + np.arange(
                ROWS_PER_BAND * min_bands_required(min_similarity, miss_probability)
            )
        )
        self.by_band = defaultdict(list)
        for template in templates:
            for key in self._band_keys(np.array(list(template.shingles), np.uint64)):
                self.by_band[key].append(template)

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        signature = np.full(len(self.seeds), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), SHINGLES_PER_CHUNK):
            hashes = batches.splitmix64(
                shingles[start : start + SHINGLES_PER_CHUNK, None] ^ self.seeds
            )
            signature = np.minimum(signature, hashes.min(axis=0))
        return signature.reshape(ROWS_PER_BAND, -1).sum(axis=0).tolist()

    def _verify(
        self, template: _Template, positions: list[int], shingles: list[int]
    ) -> _Match | None:
        """Return the window's span with the highest containment, or None if below the threshold."""
        hits = [
            pair for pair in zip(positions, shingles) if pair[1] in template.shingles
        ]
        span_counts: Counter[int] = Counter()
        best_match, left = None, 0
        for position, shingle in hits:
            span_counts[shingle] += 1
            while (
                position - hits[left][0] >= template.reach
                or span_counts[hits[left][1]] > 1
            ):
                evicted = hits[left][1]
                span_counts[evicted] -= 1
                if not span_counts[evicted]:
                    del span_counts[evicted]
                left += 1
            if len(span_counts) >= (
                best_match.n_shingles + 1 if best_match else template.needed
            ):
                containment = len(span_counts) / len(template.shingles)
                start = hits[left][0]
                n_words = position - start + self.width
                best_match = _Match(
                    template.license, containment, len(span_counts), start, n_words
                )
        return best_match

    def search(self, positions: np.ndarray, shingles: np.ndarray) -> Iterator[_Match]:
        """Yield the matches in one document's shingles. ``positions`` must be ascending."""
        stride_ids = positions // self.stride
        for window_id in sorted({*stride_ids.tolist()}):
            window = slice(*np.searchsorted(stride_ids, [window_id, window_id + 2]))
            if window.stop - window.start >= self.least_needed:
                keys = self.by_band.keys() & self._band_keys(shingles[window])
                window_data = positions[window].tolist(), shingles[window].tolist()
                candidates = set().union(*map(self.by_band.get, keys))
                yield from filter(
                    None, (self._verify(t, *window_data) for t in candidates)
                )


def _build_indexes(
    templates: Sequence[tuple[str, str]],
    width: int,
    min_containment_percent: int,
    miss_probability: float,
) -> list[_BandIndex]:
    template_groups = defaultdict(list)
    for name, text in templates:
        words = _hash_words(pa.array([text], pa.string()))
        if effective_width := min(width, len(words.values)):
            shingles = batches.hash_shingles(words, effective_width).values.tolist()
            min_shingles = -(-min_containment_percent * len({*shingles}) // 100)
            max_span = len(shingles) * 5 // 4
            stride = 1 << (max_span - 1).bit_length()
            template_groups[effective_width, stride].append(
                _Template(name, frozenset(shingles), min_shingles, max_span)
            )
    return [
        _BandIndex(group, *key, miss_probability)
        for key, group in template_groups.items()
    ]


def _select_best_matches(matches: list[_Match]) -> list[_Match]:
    """Resolve overlaps in favor of higher-scoring matches and return the best match per license."""
    selected: list[_Match] = []
    score_by_word: dict[int, float] = {}
    for match in sorted(matches, key=lambda m: (-m.evidence, m.first_word, m)):
        span = range(match.first_word, match.first_word + match.n_words)
        if all(score_by_word.get(position, 0) <= match.evidence for position in span):
            score_by_word.update(dict.fromkeys(span, match.evidence))
            selected.append(match)
    return sorted({match.license: match for match in reversed(selected)}.values())


def _scan(indexes: Sequence[_BandIndex], texts: pa.Array) -> pa.Array:
    words = _hash_words(texts)
    matches: list[list[_Match]] = [[] for _ in range(len(texts))]
    for width in {index.width for index in indexes}:
        shingles = batches.hash_shingles(words, width)
        offsets = batches.bounds(shingles.sizes)
        for index in (index for index in indexes if index.width == width):
            in_vocabulary = pc.is_in(shingles.values, pa.array(index.vocabulary))
            hit_idx = pc.indices_nonzero(in_vocabulary).to_numpy().astype(np.int64)
            hit_offsets = np.searchsorted(hit_idx, offsets)
            for row in np.flatnonzero(np.diff(hit_offsets) >= index.least_needed):
                row_hits = hit_idx[hit_offsets[row] : hit_offsets[row + 1]]
                matches[row] += index.search(
                    row_hits - offsets[row], shingles.values[row_hits]
                )
    return pa.array(
        [row_matches and _select_best_matches(row_matches) for row_matches in matches],
        MATCHES_TYPE,
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    width: int = 5,
    min_containment_percent: int = 75,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add a column of the ``licenses`` found in each ``text``, sorted by name, without a shuffle.

    ``templates`` are (license, text) pairs; a template shorter than ``width`` words must match in
    full. Case and ASCII punctuation are ignored. Each match reports its ``containment``, the
    ``n_shingles`` matched, and its span as a zero-based ``first_word`` and ``n_words``. The LSH
    false negative rate is at most ``miss_probability``. When matches overlap, only the best is
    kept, including ties.

    Null or empty text yields no licenses. All rows, including duplicates, and all other columns
    are preserved. An existing ``licenses`` column is overwritten.
    """

    @F.arrow_udf(from_arrow_type(MATCHES_TYPE))
    def scan(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = _build_indexes(
            templates, width, min_containment_percent, miss_probability
        )
        for texts in text_batches:
            yield from (
                _scan(indexes, texts[chunk])
                for chunk in batches.iter_chunk_slices(texts)
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return documents.withColumn("licenses", scan.asNondeterministic()("text"))
