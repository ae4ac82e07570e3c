"""Extract the main text of web pages with two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block by its length, link density and stop-word density. The second
resolves ambiguous blocks using the classes of their nearest good or bad neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.llm.batches import as_bytes, iter_chunk_slices
from wireloom.llm.html_blocks import Block, split_blocks
from wireloom.llm.stop_words import STOP_WORDS

GOOD = "good"
NEAR_GOOD = "near-good"
SHORT = "short"
BAD = "bad"
WORD_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.20
    max_link_density: float = 0.2
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> str:
        """Classify a block independently of its neighbours."""
        link_limit = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.is_furniture or block.link_density > link_limit:
            return BAD
        if len(block.text) < self.short_length:
            return SHORT if in_article or not block.link_density else BAD
        words = WORD_PATTERN.findall(block.text.lower())
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        # Articles can contain tables, code and other languages, which have no known stop words.
        return NEAR_GOOD if in_article or stop_density >= self.low_stop_density else BAD


def _sum_text_lengths(
    blocks: Iterable[Block], key: Callable[[Block], int]
) -> Counter[int]:
    lengths: Counter[int] = Counter()
    for block in blocks:
        lengths[key(block)] += len(block.text)
    return lengths


def _select_semantic_article(blocks: Sequence[Block]) -> Callable[[Block], bool] | None:
    """Return a predicate for blocks in the primary article, or None if no element qualifies.

    Prefers the ``<article>`` with a title, then the one with the most text, then ``<main>``.
    """
    article_lengths = _sum_text_lengths(
        (block for block in blocks if block.article), attrgetter("article")
    )
    titled_ids = {block.article for block in blocks if block.heading == "h1"}
    best_id = max(
        article_lengths, key=lambda i: (i in titled_ids, article_lengths[i]), default=-1
    )
    for predicate in (lambda block: block.article == best_id, attrgetter("in_main")):
        lengths = _sum_text_lengths(blocks, predicate)
        # An untitled element with a small share of the page's text is a teaser, not the article.
        if lengths[True] and (
            best_id in titled_ids or 4 * lengths[True] >= lengths.total()
        ):
            return predicate
    return None


def _select_largest_container(blocks: Sequence[Block]) -> Callable[[Block], bool]:
    """Return a predicate for blocks in the container with the most text.

    Uses the parent instead if that container wraps just one of several sibling paragraphs.
    """
    lengths = _sum_text_lengths(blocks, lambda block: block.containers[-1])
    largest_id = max(lengths, key=lengths.get, default=0)
    singleton_blocks = [
        b
        for b in blocks
        if b.containers[-1] and len(b.text) == lengths[b.containers[-1]]
    ]
    parents = {block.containers[-1]: block.containers[-2] for block in singleton_blocks}
    sibling_lengths = [
        lengths[child]
        for child, parent in parents.items()
        if parent == parents.get(largest_id)
    ]
    if len(sibling_lengths) > 2 and sum(sibling_lengths) > 1.5 * lengths[largest_id]:
        largest_id = parents[largest_id] or largest_id
    return lambda block: largest_id != 0 and largest_id in block.containers


def _find_neighbour_classes(
    classes: Sequence[str], ignored: set[str], boundary_class: str
) -> list[tuple[str, str]]:
    """Return each block's nearest preceding and following classes that are not in ``ignored``."""

    def find_preceding(labels: Sequence[str]) -> list[str]:
        filled = accumulate(
            labels,
            lambda prev, label: prev if label in ignored else label,
            initial=boundary_class,
        )
        return list(filled)[:-1]

    return list(
        zip(find_preceding(classes), find_preceding(classes[::-1])[::-1], strict=True)
    )


def classify_by_context(classes: Sequence[str], boundary_class: str) -> list[str]:
    """Resolve every block to good or bad, padding both ends with ``boundary_class``.

    A near-good block needs one good neighbour. A short block needs two, or one plus a near-good
    block on its other side. Inside an article, where the boundary class is good, one is enough.
    """
    resolved_neighbours = _find_neighbour_classes(
        classes, {SHORT, NEAR_GOOD}, boundary_class
    )
    non_short_neighbours = _find_neighbour_classes(classes, {SHORT}, boundary_class)
    final_classes = []
    for label, resolved, non_short in zip(
        classes, resolved_neighbours, non_short_neighbours, strict=True
    ):
        if label in (SHORT, NEAR_GOOD):
            can_promote = (
                label == NEAR_GOOD or boundary_class == GOOD or BAD not in non_short
            )
            label = GOOD if GOOD in resolved and can_promote else BAD
        final_classes.append(label)
    return final_classes


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's good blocks, joined by spaces in document order."""
    blocks = split_blocks(html)
    link_limit = rules.max_link_density_in_article
    content_blocks = [
        b for b in blocks if not b.is_furniture and b.link_density <= link_limit
    ]
    semantic_predicate = _select_semantic_article(content_blocks)
    texts = []
    for in_article, group in groupby(
        blocks, semantic_predicate or _select_largest_container(content_blocks)
    ):
        run = list(group)
        if in_article:
            # Drop embedded boilerplate so that an ad or form does not end the article.
            run = [block for block in run if not block.is_furniture]
        elif semantic_predicate:
            continue
        classes = [rules.classify(block, in_article) for block in run]
        classes = [
            NEAR_GOOD if c == SHORT and b.heading else c for b, c in zip(run, classes)
        ]
        final_classes = classify_by_context(classes, GOOD if in_article else BAD)
        texts += [
            block.text
            for block, label in zip(run, final_classes, strict=True)
            if label == GOOD
        ]
    return " ".join(texts)


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Extract the main content of each full ``html`` page into ``text``, without a shuffle.

    Character references are decoded and whitespace is collapsed. Null or empty HTML, or a page
    without main content, produces an empty string. Malformed markup is parsed on a best-effort
    basis. All rows, including duplicates, and all other columns are preserved; an existing ``text``
    column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch):
                html_pages = (
                    raw.decode(errors="replace") for raw in as_bytes(batch[chunk])
                )
                yield pa.array(
                    [extract_page_text(html, rules) for html in html_pages], pa.string()
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return pages_df.withColumn("text", extract.asNondeterministic()("html"))
