"""Format conversations as training windows within a token budget, using only Spark SQL functions.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. ``&`` and ``<|`` are escaped in
roles and texts, so content cannot be mistaken for a marker and ``parse_turns`` restores it exactly.

Prefix sums of token counts split each conversation into segments of bounded size, and each segment
is packed greedily into windows. Typical conversations are shuffled once. Long ones are range
partitioned for the prefix sum, so no single task processes the entire conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.llm.columns import let, null_to_empty
from wireloom.llm.storage import store
from wireloom.operators.joins import lookup_join
from wireloom.operators.ordering import add_running_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MARKER_TOKENS = 4
TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", "&#10;"))
WINDOWS_PER_SEGMENT = 16
MAX_BYTES_IN_ONE_TASK = 4 * 2**20

_TURN_SORT_KEYS = ("is_unnumbered", "turn", "is_spoken", "head", "body")
_OPENING_SYSTEM_TURN_SQL = "if(segment = 0 AND NOT turns[0].is_spoken, turns[0], NULL)"


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied to a role or text in a formatted window."""
    return _replace_all(text, (pair[::-1] for pair in reversed(ROLE_ESCAPES)))


def parse_turns(window_text: Column) -> Column:
    """Parse a formatted window into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(window_text, re.escape(TURN_END)), ""), parse_turn
    )


def estimate_tokens(text: Column) -> Column:
    """Count one token per run of up to four alphanumerics, and per other non-space character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column], target: str
) -> DataFrame:
    """Render each turn's escaped ``head`` and ``body``, with its sort keys and token count."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    return turns.select(
        "conversation",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        (role != "system").alias("is_spoken"),
        F.concat(
            F.lit(TURN_START), _replace_all(role, ROLE_ESCAPES), F.lit("\n")
        ).alias("head"),
        _replace_all(text, TEXT_ESCAPES).alias("body"),
        (role == target).alias("is_target"),
        (count_tokens(role) + count_tokens(text) + MARKER_TOKENS)
        .cast("bigint")
        .alias("tokens"),
    )


def _collect_segments(totals_df: DataFrame, length: int, history: int) -> DataFrame:
    """Collect ``turns`` into one row per segment of ``length`` tokens, including prior history."""
    turn_sql = "struct(tokens_before AS at, tokens, head, body, is_spoken, is_target)"
    first_segment = f"tokens_before DIV {length}"
    last_segment = f"(tokens_before + {history}) DIV {length}"
    return (
        totals_df.selectExpr(
            "*", f"explode(sequence({first_segment}, {last_segment})) AS segment"
        )
        .groupBy("conversation", "segment", F.col("tokens_total").alias("total"))
        .agg(F.expr(f"sort_array(collect_list({turn_sql})) AS turns"))
    )


def _segment_short_conversations(
    rendered_df: DataFrame, length: int, history: int
) -> DataFrame:
    conv_window = Window.partitionBy("conversation")
    running_window = conv_window.orderBy(*_TURN_SORT_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset = F.sum("tokens").over(running_window) - F.col("tokens")
    total = F.sum("tokens").over(conv_window)
    totals_df = rendered_df.withColumns(
        {"tokens_before": offset, "tokens_total": total}
    )
    system_turn = F.first(F.expr(_OPENING_SYSTEM_TURN_SQL), ignorenulls=True).over(
        conv_window
    )
    return _collect_segments(totals_df, length, history).withColumn(
        "system", system_turn
    )


def _segment_long_conversations(
    rendered_df: DataFrame, length: int, history: int
) -> DataFrame:
    indexed_df = rendered_df.withColumn("row", F.monotonically_increasing_id())
    sort_keys = [*_TURN_SORT_KEYS, "row"]
    totals_df = add_running_totals(
        indexed_df, ["conversation"], sort_keys, ["tokens"], always_split=True
    )
    segments_df = store(_collect_segments(totals_df, length, history))
    system_turns_df = segments_df.filter("segment = 0").selectExpr(
        "conversation", f"{_OPENING_SYSTEM_TURN_SQL} system"
    )
    return lookup_join(segments_df, system_turns_df, ["conversation"], "left")


def _segment_conversations(
    turns: DataFrame,
    render: Callable[[DataFrame], DataFrame],
    length: int,
    history: int,
) -> DataFrame:
    """Split conversations into segments and attach the opening ``system`` turn to each."""
    keyed_df = turns.select(
        F.struct("conv_id").alias("conversation"), "turn", "role", "text"
    )
    turn_bytes = F.octet_length(F.concat_ws("", "role", "text")) + len(
        TURN_START + TURN_END
    )
    sizes_df = keyed_df.groupBy("conversation").agg(F.sum(turn_bytes).alias("size"))
    long_convs_df = store(
        sizes_df.filter(F.col("size") > MAX_BYTES_IN_ONE_TASK).drop("size")
    )

    def render_subset(how: str) -> DataFrame:
        return render(lookup_join(keyed_df, long_convs_df, ["conversation"], how))

    segments_df = _segment_short_conversations(
        render_subset("left_anti"), length, history
    )
    if long_convs_df.isEmpty():
        return segments_df
    return segments_df.unionByName(
        _segment_long_conversations(render_subset("left_semi"), length, history)
    )


def _window_spans(new_turns: Column, capacity: Column, history: int) -> Column:
    """Greedily pack turns into windows of ``capacity`` tokens.

    Each window starts at token offset ``origin``, and its new turns start at ``at``.
    """

    def add_turn(spans: Column, turn: Column) -> Column:
        fits = (
            turn.at + turn.tokens
            <= F.try_element_at(spans, F.lit(-1)).origin + capacity
        )
        overlap = F.greatest(F.least(F.lit(history), capacity - turn.tokens), F.lit(0))
        candidates = F.filter(
            "turns", lambda candidate: candidate.at >= turn.at - overlap
        )
        span = F.struct(candidates[0].at.alias("origin"), turn.at.alias("at"))
        return F.when(fits, spans).otherwise(F.concat(spans, F.array(span)))

    return F.aggregate(
        new_turns, F.array().cast("array<struct<origin: bigint, at: bigint>>"), add_turn
    )


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    """Return the character span of each target turn's text, excluding turns repeated as context."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn["head"])
        length = F.length(turn.body)
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        is_new_target = turn.is_target & (acc.seen >= n_repeated)
        return F.struct(
            (acc.seen + 1).alias("seen"),
            (start + length + len(TURN_END)).alias("end"),
            F.when(is_new_target, F.concat(acc.spans, span))
            .otherwise(acc.spans)
            .alias("spans"),
        )

    empty_spans_sql = "cast(array() AS array<struct<start: int, length: int>>)"
    initial = F.expr(f"struct(0 AS seen, 0 AS end, {empty_spans_sql} AS spans)")
    return F.aggregate(turns, initial, add_turn).spans


def format_chat_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    target_role: str = "assistant",
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Each window contains the conversation's opening system turn, up to ``history`` tokens of
    preceding turns, and as many new turns as fit in ``budget``. The output columns are ``conv_id``;
    ``position``, the sort key within a conversation; ``text``; ``n_tokens``; ``n_turns``;
    ``n_repeated``, the number of leading turns repeated from an earlier window; and ``loss_spans``,
    the zero-based code point span of each new target text. Every target turn therefore contributes
    to the loss exactly once.

    Turns are never truncated: an oversized turn gets its own window, flagged ``over_budget``. Null
    roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last; ties sort system turns first, then by role and text. Duplicate rows
    are kept as separate turns. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("The history must be shorter than the budget.")
    length = WINDOWS_PER_SEGMENT * budget
    render = partial(_render_turns, count_tokens=count_tokens, target=target_role)
    segments_df = _segment_conversations(turns, render, length, history)

    system_tokens = F.coalesce("system.tokens", F.lit(0))
    capacity = budget - system_tokens
    new_turns = F.filter("turns", lambda turn: turn.at >= F.col("segment") * length)
    system_only_spans = F.array(
        F.struct(system_tokens.alias("origin"), system_tokens.alias("at"))
    )
    spans = F.when(F.size("turns") > 0, _window_spans(new_turns, capacity, history))
    spans = spans.when(
        (F.col("segment") == 0) & (F.col("total") == system_tokens), system_only_spans
    )

    def is_in_window(turn: Column) -> Column:
        fits = (turn.at >= F.col("origin")) & (
            turn.at + turn.tokens <= F.col("origin") + capacity
        )
        return fits | (turn.at == F.col("at"))

    def build_window(window_turns: Column) -> Column:
        turn_texts = F.transform(
            window_turns, lambda t: F.concat(t["head"], t.body, F.lit(TURN_END))
        )
        n_repeated = F.size(
            F.filter(window_turns, lambda turn: turn.at < F.col("position"))
        )
        return F.struct(
            F.array_join(turn_texts, "").alias("text"),
            F.aggregate(
                window_turns.tokens, F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ).alias("n_tokens"),
            F.size(window_turns).alias("n_turns"),
            n_repeated.alias("n_repeated"),
            let(n_repeated, lambda n: _loss_spans(window_turns, n)).alias("loss_spans"),
        )

    window_turns = F.array_compact(
        F.concat(F.array("system"), F.filter("turns", is_in_window))
    )
    return (
        segments_df.withColumn(
            "turns", F.filter("turns", lambda turn: turn.at >= system_tokens)
        )
        .select("conversation", "system", "turns", F.inline(spans))
        .withColumn(
            "position", F.when(F.col("at") > system_tokens, F.col("at")).otherwise(0)
        )
        .select(
            "conversation.conv_id",
            "position",
            let(window_turns, build_window).alias("window"),
        )
        .selectExpr(
            "conv_id",
            "position",
            "window.*",
            f"window.n_tokens > {budget} AS over_budget",
        )
    )
