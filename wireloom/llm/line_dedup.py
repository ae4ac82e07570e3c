"""Corpus-wide removal of exact and near-duplicate lines, using only Spark SQL functions.

Each line is normalized to lower-cased tokens of letters and digits. Lines that are equal after
normalization form one node, identified by a 64-bit hash. Two nodes are connected by an edge if
their word-level edit similarity meets the threshold.

Candidates come from prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), which has no false
negatives. An n-gram is a sequence of ``width`` words, and one edit changes at most ``width`` of a
line's n-grams. A line's prefix is its rarest n-grams, one more than the allowed edits can change,
so the prefixes of two similar lines both contain their rarest shared n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm.columns import quoted_columns, let, split_non_empty
from wireloom.llm.components import (
    connected_components,
    generate_candidate_pairs,
    find_unresolved_members,
    with_component,
)
from wireloom.llm.storage import store, materialize_with_cleanup
from wireloom.operators.joins import balanced_join, lookup_join
from wireloom.runtime import collect_scalar, setting, max_partition_bytes

# When enabled, each new executor builds case tables for all of Unicode before processing any rows.
ICU_CASE_MAPPINGS_KEY = "spark.sql.icu.caseMappings.enabled"
# The JVM does not JIT-compile larger methods. This limit makes Spark generate smaller ones instead.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_BYTES = "8000"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Above this many groups, a task falls back to sort-based aggregation to collect rows into arrays.
SORT_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
# Performance tuning parameters. They do not affect the result.
PAIRS_PER_SALT = 1000
WORDS_PER_PASS, MAX_PASSES = 5_000_000, 2
GRAMS_PER_BUNDLE = 2**16
BUNDLES_PER_TASK = 24
MAX_OPEN_BUNDLES = 2**17
SPLIT_BYTES = 16 * 2**20
TAG_MASK = 2**38 - 1
NGRAM_SIZE = 4
COMMON_GRAMS, COMMON_GRAM_SAMPLE = 20_000, 0.01
PROBE_GROWTH = 32
SKETCH_LONGS = 4


@dataclass(frozen=True)
class LineMatchConfig:
    """Edit similarity threshold for near-duplicate lines, relative to the longer line."""

    min_similarity_percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity_percent <= 100:
            raise ValueError(
                "The least similarity must be above 0 and at most 100 percent."
            )

    @property
    def edit_percent(self) -> int:
        """Maximum edit distance, as a percentage of the longer line's word count."""
        return 100 - self.min_similarity_percent

    def gram_width(self, max_width: int) -> int:
        """Return the largest width up to ``max_width`` where similar lines must share an n-gram."""
        return min(max_width, 100 // max(self.edit_percent, 1))

    def spoilable(self, width: int) -> str:
        """Return SQL for the most n-grams of an ``n_words`` line that a similar line can lack.

        Comparing with a longer line allows more edits, but each extra word is an insertion, which
        changes one fewer n-gram. For widths up to ``gram_width``, this offsets the extra edits.
        """
        return f"n_words * {width * self.edit_percent}L DIV 100"

    def least_shared(self, width: int) -> str:
        """Return SQL for the minimum n-gram overlap of an ``n_words`` line with a similar line."""
        return f"n_words + {width - 1} - {self.spoilable(width)}"


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def _words(line: Column) -> Column:
    return split_non_empty(F.lower(line), r"[^\p{L}\p{M}\p{N}]+")


def fingerprint_lines(documents: DataFrame) -> DataFrame:
    """Return ``document``, ``line_no``, ``node``, ``n_words`` and ``codes`` per line with a word.

    The result is materialized. Each word code is a 20-bit hash, so it fits in a single character.
    """
    lines = (
        documents.select(_document_key().alias("document"), "text")
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        # The generator blocks filter pushdown, which would make Spark tokenize each line twice.
        .withColumn("words", F.explode(F.array(_words(F.col("line")))))
        .filter("size(words) > 0")
    )
    return store(
        lines.selectExpr(
            "document",
            "line_no",
            "xxhash64(words) AS node",
            "size(words) AS n_words",
            f"transform(words, word -> int(xxhash64(word) & {0xFFFFF})) AS codes",
        )
    )


def _count_words(lines: DataFrame) -> int:
    return collect_scalar(lines, "coalesce(sum(n_words), 0)")


def _grams(nodes: DataFrame, width: int, share: int = 0, shares: int = 1) -> DataFrame:
    """Return each node's n-gram hashes as ``gram``, including padded n-grams at both ends.

    Only shard ``share`` of ``shares`` is returned. Equal n-grams are always in the same shard.
    """
    word_exprs = [f"coalesce(get(codes, start + {i}), -1)" for i in range(width)]
    return (
        nodes.selectExpr("*", f"explode(sequence({1 - width}, n_words - 1)) AS start")
        .filter(f"pmod({' + '.join(word_exprs)}, {shares}) = {share}")
        .selectExpr("node", "n_words", f"xxhash64({', '.join(word_exprs)}) AS gram")
    )


def _estimate_frequent_ngrams(nodes: DataFrame, width: int) -> DataFrame:
    """Return a sample's top n-grams for broadcast, with an ``estimate`` of their total counts."""
    sample_counts = (
        _grams(nodes.sample(COMMON_GRAM_SAMPLE, seed=0), width).groupBy("gram").count()
    )
    top_ngrams = (
        sample_counts.filter("count > 1")
        .orderBy(F.desc("count"), "gram")
        .limit(COMMON_GRAMS)
    )
    estimate = F.ceil(F.col("count") / COMMON_GRAM_SAMPLE).alias("estimate")
    return F.broadcast(store(top_ngrams.select("gram", estimate)))


def _count_recurring_ngrams(
    ngrams: DataFrame, frequent_ngrams: DataFrame, n_bundles: int
) -> DataFrame:
    """Return, per ``tag``, an upper bound on the ``count`` of its nodes' non-unique n-grams.

    A tag is the low bits of a node id, and an entry packs an n-gram's high bits above a tag.
    Entries are shuffled and sorted as arrays, which is much cheaper than one row each. Equal
    n-grams end up adjacent in one of the ``n_bundles`` arrays. To avoid skew, ``frequent_ngrams``
    have their high bits zeroed and are distributed by node.
    """
    ngram_expr = f"if(estimate IS NULL, gram, node & {TAG_MASK})"
    shifted_arrays = (
        "entries, concat(array(0L), entries), slice(entries, 2, size(entries))"
    )
    recurrence_conditions = (
        f"entry ^ {other} BETWEEN 0 AND {TAG_MASK}"
        for other in ("0", "before", "after")
    )
    return (
        ngrams.join(frequent_ngrams, "gram", "left")
        .selectExpr(f"node & {TAG_MASK} AS tag", f"{ngram_expr} AS gram")
        .groupBy(F.expr(f"(gram & {TAG_MASK}) % {n_bundles}"))
        .agg(F.expr(f"sort_array(array_agg((gram & {~TAG_MASK}) | tag)) AS entries"))
        .selectExpr(f"inline(arrays_zip({shifted_arrays})) AS (entry, before, after)")
        .filter(" OR ".join(recurrence_conditions))
        .groupBy(F.expr(f"entry & {TAG_MASK}").alias("tag"))
        .count()
    )


def _linkable_nodes(occurrences: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Filter out nodes with more unique n-grams than the allowed edits can account for.

    This prunes most of a corpus. N-grams are counted in a few shards so that only one is on disk
    at a time. Collisions between truncated hashes can only cause false positives.
    """
    spark = occurrences.sparkSession
    width = matching.gram_width(NGRAM_SIZE)
    lines = occurrences.select("node", "n_words", "codes").filter(
        f"n_words * {matching.edit_percent}L >= {matching.min_similarity_percent}"
    )
    n_words = _count_words(lines)
    n_passes = min(MAX_PASSES, 1 + n_words // WORDS_PER_PASS)
    n_bundles = 1 + n_words // (n_passes * GRAMS_PER_BUNDLE)
    n_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), n_bundles // BUNDLES_PER_TASK
    )
    # Tasks hold their entries in memory, so keep partitions small on both sides of the shuffle.
    with (
        setting(spark, SORT_FALLBACK_THRESHOLD_KEY, str(MAX_OPEN_BUNDLES)),
        setting(spark, SHUFFLE_PARTITIONS_KEY, str(n_partitions)),
        max_partition_bytes(spark, SPLIT_BYTES),
    ):
        nodes = store(lines.distinct())
        frequent_ngrams = _estimate_frequent_ngrams(nodes, width)
        shards = (
            _grams(nodes, width, shard_id, n_passes) for shard_id in range(n_passes)
        )
        shard_counts = [
            store(_count_recurring_ngrams(ngrams, frequent_ngrams, n_bundles))
            for ngrams in shards
        ]
    tagged_nodes = nodes.withColumn("tag", F.expr(f"node & {TAG_MASK}"))
    required_counts = tagged_nodes.selectExpr(
        "tag", f"{matching.least_shared(width)} AS needed"
    )
    tag_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        shard_counts,
        required_counts,
    )
    tag_flags = tag_counts.groupBy("tag").agg(
        F.expr("sum(count) >= min(needed) AS has_enough")
    )
    candidate_tags = store(tag_flags.filter("has_enough").select("tag"))
    return lookup_join(tagged_nodes, candidate_tags, ["tag"], "left_semi").drop("tag")


def _find_shared_ngrams(nodes: DataFrame, width: int) -> DataFrame:
    """Return one row per node and frequent or shared n-gram, with its count there as ``times``.

    ``holders`` is the number of nodes containing the n-gram, and ``bucket`` identifies that set of
    nodes. Frequent n-grams use the sample estimate and their own hash instead, so their rows do
    not have to be shuffled to a single task.
    """
    node_ngrams = _grams(nodes.repartition("node"), width).groupBy(
        "node", "n_words", "gram"
    )
    return (
        node_ngrams.agg(F.count("*").alias("times"))
        .join(_estimate_frequent_ngrams(nodes, width), "gram", "left")
        .withColumn("place", F.expr("if(estimate IS NULL, gram, gram ^ node)"))
        .selectExpr(
            "node",
            "n_words",
            "times",
            "coalesce(estimate, count(*) OVER (PARTITION BY place)) AS holders",
            "if(estimate IS NULL, bit_xor(node) OVER (PARTITION BY place), gram) AS bucket",
        )
        .filter("holders > 1")
    )


def _without_nested_buckets(members: DataFrame) -> DataFrame:
    """Drop each ``bucket`` that has a single ``node`` or is found to be a subset of a larger one.

    Buckets with identical members are deduplicated first. Subsets are then detected from each
    node's largest and next larger bucket, with ties in size broken by bucket id.
    """
    bucket_sizes = store(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("digest"))
        .filter("size > 1")
        .groupBy("size", "digest")
        .agg(F.min("bucket").alias("bucket"))
        .drop("digest")
    )
    window = "OVER (PARTITION BY node ORDER BY size DESC, bucket)"
    window_exprs = [
        f"first(bucket) {window} AS largest",
        f"lag(bucket) {window} AS next",
    ]
    ranked_members = store(
        balanced_join(members, bucket_sizes, ["bucket"]).selectExpr(
            "bucket", "node", *window_exprs
        )
    )
    in_largest = "min(largest) = max(largest) AND min(largest) != bucket"
    in_next = "count(next) = count(*) AND min(next) = max(next)"
    bucket_flags = ranked_members.groupBy("bucket").agg(
        F.expr(f"({in_largest}) OR ({in_next}) AS is_nested")
    )
    outermost_buckets = store(bucket_flags.filter("NOT is_nested").select("bucket"))
    return balanced_join(
        ranked_members.select("bucket", "node"),
        outermost_buckets,
        ["bucket"],
        "left_semi",
    )


def _shared_buckets(nodes: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each ``bucket`` with more than one ``node``. Any two similar nodes share a bucket.

    A bucket contains the nodes whose prefix includes a given n-gram, or any of several n-grams
    that occur in the same nodes. A bucket that is a subset of another adds no candidate pairs.
    Any n-gram ordering finds all pairs as long as it is consistent across nodes, so an inaccurate
    frequency estimate only affects performance.
    """
    width = matching.gram_width(NGRAM_SIZE)
    # Rank by descending frequency so that n-grams unique to one node can be omitted.
    rank_expr = "sum(times) OVER (PARTITION BY node ORDER BY holders DESC, bucket DESC)"
    members = (
        _find_shared_ngrams(nodes, width)
        .repartition("node")
        .groupBy("node", "n_words", "holders", "bucket")
        .agg(F.sum("times").alias("times"))
        .withColumn("rank", F.expr(rank_expr))
        .filter(f"rank >= {matching.least_shared(width)}")
        .select("node", "bucket")
        .distinct()
    )
    return _without_nested_buckets(store(members))


def _encode_words_as_chars(nodes: DataFrame) -> DataFrame:
    """Encode each node as a ``spelling`` of one character per word, for word-level Levenshtein."""
    hex_expr = (
        f"array_join(transform(codes, code -> lpad(hex({0x10000} + code), 8, '0')), '')"
    )
    return store(
        nodes.selectExpr("node", f"decode(unhex({hex_expr}), 'UTF-32') AS spelling")
    )


def _build_sketches(nodes: DataFrame) -> DataFrame:
    """Build each node's ``sketch``: ``n_words``, a bitmap of words, and the ``commonest`` word."""
    bitmap_exprs = ", ".join(
        f"bit_or(if(code DIV 64 % {SKETCH_LONGS} = {i}, shiftleft(1L, code & 63), 0)) AS bits_{i}"
        for i in range(SKETCH_LONGS)
    )
    words = nodes.repartition("node").selectExpr("node", "explode(codes) AS code")
    # Pack count and code into one number, because max over structs would sort all the words.
    packed_max = "max(shiftleft(count, 32) | code)"
    top_word_expr = f"struct(shiftright({packed_max}, 32) AS count, {packed_max} & {2**32 - 1} AS code)"
    sketch_expr = (
        f"struct(sum(count) AS n_words, {bitmap_exprs}, {top_word_expr} AS commonest)"
    )
    word_counts = words.groupBy("node", "code").count()
    return store(word_counts.groupBy("node").agg(F.expr(sketch_expr).alias("sketch")))


def _may_be_similar(matching: LineMatchConfig, left: Column, right: Column) -> Column:
    """Return a predicate that is false only if two sketches prove the edit distance is too large.

    Each bit set in only one line implies a substitution or deletion, and each word by which that
    line is shorter implies an additional insertion. If the most frequent words differ, one line's
    most frequent word can only match the remaining words of the other line.
    """
    max_length = F.greatest(left.n_words, right.n_words).cast("bigint")

    def min_edits(source: Column, target: Column) -> Column:
        missing_bits = (
            source[f"bits_{i}"].bitwiseAND(F.bitwise_not(target[f"bits_{i}"]))
            for i in bitmap_indices
        )
        surplus = source.commonest["count"] - (
            target.n_words - target.commonest["count"]
        )
        unmatched_repeats = F.when(
            source.commonest.code != target.commonest.code, surplus
        )
        return (
            F.greatest(sum(map(F.bit_count, missing_bits)), unmatched_repeats)
            + max_length
            - source.n_words
        )

    bitmap_indices = range(SKETCH_LONGS)
    edit_budget = max_length * matching.edit_percent
    return (100 * min_edits(left, right) <= edit_budget) & (
        100 * min_edits(right, left) <= edit_budget
    )


def _verify(
    pairs: DataFrame, spellings: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Keep the (``src``, ``dst``) pairs whose edit similarity meets the threshold.

    Every member of a cluster is compared with its smallest member, which skews the join. Each
    node's pairs are therefore salted in proportion to their count, and its ``spelling`` is
    replicated once per salt.
    """
    pairs = store(pairs.select("src", "dst").distinct())
    hot_nodes = store(
        pairs.selectExpr("explode(array(src, dst)) AS node")
        .groupBy("node")
        .agg(F.ceil(F.count("*") / PAIRS_PER_SALT).alias("salts"))
        .filter("salts > 1")
    )
    n_salts = F.coalesce("salts", F.lit(1))
    replicated = lookup_join(spellings, hot_nodes, ["node"], "left").select(
        "node", F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"), "spelling"
    )

    def join_spellings(df: DataFrame, endpoint: str) -> DataFrame:
        salted = lookup_join(
            df.withColumn("node", F.col(endpoint)), hot_nodes, ["node"], "left"
        ).select(*df.columns, F.pmod(F.xxhash64("src", "dst"), n_salts).alias("salt"))
        return salted.join(
            replicated.toDF(endpoint, "salt", f"{endpoint}_words"), [endpoint, "salt"]
        ).drop("salt")

    max_length = "greatest(length(src_words), length(dst_words))"
    max_edits = f"int({max_length} * {matching.edit_percent}L DIV 100)"
    encoded_pairs = reduce(join_spellings, ("dst", "src"), pairs)
    return encoded_pairs.filter(
        f"levenshtein(src_words, dst_words, {max_edits}) >= 0"
    ).select("src", "dst")


def _cluster_lines(occurrences: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Compute connected components of similar lines without enumerating all pairs in a cluster.

    Each bucket member is first compared with the bucket's smallest member, which resolves a
    duplicate cluster in linear time. Members outside the largest component are then compared with
    a growing number of the others, until they join it or all candidates are exhausted.
    """
    spark = occurrences.sparkSession
    nodes = materialize_with_cleanup(
        spark, partial(_linkable_nodes, occurrences, matching)
    )
    members = materialize_with_cleanup(spark, partial(_shared_buckets, nodes, matching))
    nodes = nodes.join(members, "node", "left_semi")
    spellings = _encode_words_as_chars(nodes)
    sketches = _build_sketches(nodes)
    prefilter = partial(_may_be_similar, matching)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return materialize_with_cleanup(
            spark, partial(_verify, pairs, spellings, matching)
        )

    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("src"), F.count("*").alias("size")
    )
    non_pivots = store(
        balanced_join(members, store(pivots), ["bucket"]).filter("node != src")
    )
    pivot_pairs = store(non_pivots.selectExpr("src", "node AS dst").distinct())
    pivot_pairs = balanced_join(
        pivot_pairs, sketches.toDF("src", "src_sketch"), ["src"]
    )
    pivot_pairs = pivot_pairs.join(sketches.toDF("dst", "dst_sketch"), "dst")
    pivot_pairs = pivot_pairs.filter(
        prefilter(F.col("src_sketch"), F.col("dst_sketch"))
    )
    components = connected_components(verify_pairs(pivot_pairs))

    pending = non_pivots.filter("size > 2")
    n_probes = PROBE_GROWTH
    while not pending.isEmpty():
        unresolved = find_unresolved_members(
            pending.select("bucket", "node"), components
        )
        if unresolved.isEmpty():
            break
        pairs = generate_candidate_pairs(
            unresolved.join(sketches, "node"), prefilter, n_probes
        )
        components = connected_components(verify_pairs(pairs), components)
        pending = unresolved.filter(F.col("n_members") > n_probes)
        n_probes = n_probes * PROBE_GROWTH
    return components


def _find_duplicate_lines(documents: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return, per ``_document``, the line numbers that are not their cluster's first occurrence."""
    occurrences = fingerprint_lines(documents)
    components = materialize_with_cleanup(
        documents.sparkSession, partial(_cluster_lines, occurrences, matching)
    )
    clustered_lines = with_component(occurrences, "node", components).selectExpr(
        "component", "struct(document, line_no) AS place"
    )
    first_occurrences = (
        clustered_lines.groupBy("component")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return (
        balanced_join(clustered_lines, store(first_occurrences), ["component"])
        .filter("place != first")
        .groupBy(F.col("place.document").alias("_document"))
        .agg(F.sort_array(F.collect_set("place.line_no")).alias("_removed"))
    )


def deduplicate_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep one occurrence per cluster of similar lines and remove the rest from ``text``.

    The first occurrence in the document with the smallest ``doc_id`` is kept; nulls sort first.
    Adds ``removed_lines``, the zero-based numbers of the removed lines. Lines without a letter or
    digit are always kept, and null or empty texts are unchanged.

    All rows are returned. Rows with the same id and text are treated as one document and get the
    same result. Other columns are preserved; an existing ``removed_lines`` column is overwritten.
    """
    spark = documents.sparkSession
    with (
        setting(spark, ICU_CASE_MAPPINGS_KEY, "false"),
        setting(spark, METHOD_LIMIT, MAX_COMPILED_BYTES),
    ):
        duplicates = materialize_with_cleanup(
            spark, partial(_find_duplicate_lines, documents, matching)
        )
    columns = quoted_columns(documents.drop("removed_lines"))
    keyed = documents.select(
        _document_key().alias("_document"), F.struct(*columns).alias("row")
    )
    joined = lookup_join(keyed, duplicates, ["_document"], "left")

    def remove_duplicates(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "_removed"
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = F.when(F.col("_removed").isNull(), F.col("row.text"))
    text = text.otherwise(let(F.split("row.text", "\n"), remove_duplicates))
    removed_lines = F.coalesce("_removed", F.array().cast("array<int>")).alias(
        "removed_lines"
    )
    return joined.select(
        F.col("row").withField("text", text).alias("row"), removed_lines
    ).select("row.*", "removed_lines")
