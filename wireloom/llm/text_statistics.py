"""Text statistics (counts and ratios) as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wireloom.llm.columns import let, null_to_empty, split_non_empty
from wireloom.llm.stop_words import STOP_WORDS

WHITESPACE_CHARS = r"\x20\x09-\x0D"
REPEAT_WINDOW = 8

# Maps each ratio name to its (numerator, denominator) fields in the counts struct.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "duplicate_word_share": ("n_dup_words", "n_words"),
    "repeated_passage_share": ("n_repeat_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any repeated n-gram, comparing n-grams by 64-bit hash."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word_hashes) - REPEAT_WINDOW)
        return F.transform(
            starts,
            lambda i: F.xxhash64(
                *(word_hashes[i + offset] for offset in range(REPEAT_WINDOW))
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.hash.isin(
                F.get(sorted_ngrams, i - 1).hash, F.get(sorted_ngrams, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts, lambda s, i: F.least(F.get(starts, i + 1) - s, F.lit(REPEAT_WINDOW))
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    def count_from_ngrams(ngram_hashes: Column) -> Column:
        indexed_ngrams = F.transform(
            ngram_hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed_ngrams), find_duplicate_starts)
        return F.when(
            _count_duplicates(ngram_hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    ngram_hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngram_hashes, count_from_ngrams)
    ).otherwise(0)


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` and
    ``n_dup_words`` count duplicates after the first occurrence. ``n_repeat_words`` counts the words
    covered by any occurrence of an 8-gram that appears more than once in the text.
    """
    text = null_to_empty(text)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_words": _count_duplicates(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(*sorted(STOP_WORDS)))
            ),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_punctuation": count_matches("[.,;:!?]"),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    words = split_non_empty(text, f"[{WHITESPACE_CHARS}]+")
    return let(
        words,
        lambda bound_words: let(
            lines, lambda bound_lines: build_counts(bound_words, bound_lines)
        ),
    )


def compute_ratio(counts: Column, name: str) -> Column:
    """Compute one of the ``RATIOS`` from ``compute_text_counts`` output; 0 if the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))
