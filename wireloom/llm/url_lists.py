"""Filter captures against the URL blocklists and allowlists in effect at fetch time.

An entry is a host with an optional path: ``example.com/ads`` matches that host and its subdomains,
at ``/ads`` and below. Matching ignores schemes, user names, ports, queries, fragments, trailing dots
and slashes, and host case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm.columns import quoted_columns, let, split_non_empty
from wireloom.llm.storage import store
from wireloom.operators.joins import lookup_join
from wireloom.operators.ordering import add_running_totals

URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"


def _extract_host_labels(url: Column) -> Column:
    return split_non_empty(F.lower(F.regexp_extract(url, URL_PATTERN, 1)), r"\.")


def _extract_path_segments(url: Column) -> Column:
    return split_non_empty(F.rtrim(F.regexp_extract(url, URL_PATTERN, 2)), "/")


def _format_entry(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a changelog of ``list_name``, ``entry``, ``action`` and ``changed_at`` to intervals.

    An action is ``block``, ``allow`` or ``remove``, and is valid until the next different action for
    the same list and entry. Returns ``list_name``, the normalised ``entry``, ``action``,
    ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null while still active).

    For equal timestamps, the precedence is block, then allow, then remove. Duplicates, extra columns
    and rows with a null, an unknown action or no host are ignored.
    """
    key_cols = ["list_name", "entry"]
    labels = _extract_host_labels(F.col("entry"))
    deduplicated = (
        changes.select(*key_cols, "action", "changed_at")
        .dropna()
        .filter(F.col("action").isin("block", "allow", "remove") & (F.size(labels) > 0))
        .withColumn(
            "entry", _format_entry(labels, _extract_path_segments(F.col("entry")))
        )
        .groupBy(*key_cols, "changed_at")
        .agg(
            F.expr(
                "max_by(action, find_in_set(action, 'remove,allow,block')) AS action"
            )
        )
    )
    # Gaps and islands: changes in the same run have the same count of preceding other actions.
    flags = {
        action: F.expr(f"int(action != '{action}')") for action in ("block", "allow")
    }
    running_counts = add_running_totals(
        deduplicated.withColumns(flags),
        key_cols,
        ["changed_at"],
        list(flags),
        always_split=True,
    )
    run_structs = ", ".join(
        f"struct('{action}' AS kind, {action}_before AS run)" for action in flags
    )
    return (
        running_counts.selectExpr(
            *key_cols, "action", "changed_at", f"inline(array({run_structs}))"
        )
        .groupBy(*key_cols, "kind", "run")
        .agg(
            F.expr("min(if(action = kind, changed_at, NULL)) AS valid_from"),
            F.expr("min(if(action != kind, changed_at, NULL)) AS valid_to"),
        )
        .filter("valid_from IS NOT NULL")
        .selectExpr(*key_cols, "kind AS action", "valid_from", "valid_to")
    )


def _generate_candidate_entries(
    url: Column, max_labels: int, max_segments: int
) -> Column:
    """Return every entry that would match a URL, up to the given host and path depths."""

    def build_candidates(labels: Column, segments: Column) -> Column:
        def build_host_entries(n_labels: Column) -> Column:
            host = F.slice(labels, -n_labels, n_labels)
            depths = F.sequence(
                F.lit(0), F.least(F.size(segments), F.lit(max_segments))
            )
            return F.transform(
                depths, lambda depth: _format_entry(host, F.slice(segments, 1, depth))
            )

        label_counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.when(
            F.size(labels) > 0, F.flatten(F.transform(label_counts, build_host_entries))
        )

    return let(
        _extract_host_labels(url),
        lambda labels: let(
            _extract_path_segments(url), lambda path: build_candidates(labels, path)
        ),
    )


def _join_intervals_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each probe row to the ``interval`` valid at fetch time for its list and entry.

    Both sides are unioned in time order and the latest interval is forward-filled. Skewed hosts are
    range-partitioned by time, and probe rows do not fan out over an entry's other intervals.
    """
    join_keys = ["list_name", "entry"]
    interval_starts = intervals.selectExpr(
        *join_keys,
        "valid_from AS at",
        "struct(valid_from, valid_to, action) AS interval",
    )
    fetches = probes.withColumn("at", F.col("capture.fetched_at"))
    events = interval_starts.unionByName(fetches, allowMissingColumns=True)
    forward_filled = add_running_totals(
        events, join_keys, ["at", "capture"], [], ["interval"], always_split=True
    )
    return forward_filled.selectExpr(
        "capture", *join_keys, "at", "interval_peak.*"
    ).filter("capture IS NOT NULL AND valid_from <= at AND nvl(at < valid_to, true)")


def filter_urls(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each row's ``url`` against ``build_validity_intervals`` output as of ``fetched_at``.

    The entry with the longest host takes precedence, then the longest path. Ties between lists
    prefer a block, then the list name that sorts last. Adds the match's ``list_name``, ``entry``,
    ``action``, ``valid_from`` and ``valid_to`` (all null if unmatched), and a ``kept`` flag that is
    true unless the URL is blocked.

    A capture without a host or a timestamp is unmatched and kept. All rows are preserved, including
    duplicates. Input columns are preserved unless their names collide with the added columns.
    """
    intervals = store(intervals)
    entry = F.col("entry")
    depths = F.size(_extract_host_labels(entry)).alias("n_labels"), F.size(
        _extract_path_segments(entry)
    ).alias("n_segments")
    max_depths = intervals.select(
        *(F.coalesce(F.max(depth), F.lit(1)) for depth in depths)
    ).first()
    capture_key = F.struct("url", "fetched_at").alias("capture")

    lists_by_entry = intervals.groupBy("entry").agg(
        F.collect_set("list_name").alias("lists")
    )
    candidates = (
        captures.select(capture_key)
        .distinct()
        .withColumn(
            "entry",
            F.explode(_generate_candidate_entries(F.col("capture.url"), *max_depths)),
        )
    )
    probes = lookup_join(candidates, store(lists_by_entry), ["entry"]).selectExpr(
        "capture", "entry", "explode(lists) AS list_name"
    )
    match_cols = ["list_name", "entry", "action", "valid_from", "valid_to"]
    precedence = F.struct(*depths, F.expr("action = 'block' AS blocks"), "list_name")
    best_matches = (
        _join_intervals_as_of(probes, intervals)
        .groupBy("capture")
        .agg(F.max_by(F.struct(*match_cols), precedence).alias("verdict"))
    )
    row = F.struct(*quoted_columns(captures.drop(*match_cols, "kept")))
    keyed_captures = captures.select(capture_key, row.alias("row"))
    return lookup_join(
        keyed_captures, store(best_matches), ["capture"], "left"
    ).selectExpr("row.*", "verdict.*", "NOT verdict.action <=> 'block' AS kept")
