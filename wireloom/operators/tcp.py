"""Compute relative TCP sequence numbers and scaled window sizes.

Both depend on earlier frames of the connection: each endpoint's latest SYN, falling back to its
first observed sequence number. One connection can fill a file, so files are split into chunks of
frames (the ``stretch`` column). A window function tracks state within each chunk, and a one-row
summary per chunk carries that state forward to later chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.functions.packets import FLAG_BITS
from wireloom.operators.frames import decode_headers
from wireloom.runtime import stage

FRAMES_PER_STRETCH = 20_000
MAX_WINDOW_SHIFT = 14

_CONNECTION_KEY = ["file_path", "low_end", "high_end"]
_CONNECTION_CHUNK_KEY = [*_CONNECTION_KEY, "stretch"]
_LATEST_STATE_COLUMNS = ("low_syn", "high_syn")
_EARLIEST_STATE_COLUMNS = ("low_first", "high_first")
_IS_SYN = f"raw_flags & {FLAG_BITS['syn']} > 0"
_IS_ACK = f"raw_flags & {FLAG_BITS['ack']} > 0"


def _extract_endpoint_state(headers: DataFrame) -> DataFrame:
    """Add each frame's chunk key and the state it provides for the low and high endpoints."""
    syn = "named_struct('seq', raw_seq, 'shift', window_shift)"
    state_exprs = []
    for side, is_sender in (
        ("low", "sender <= receiver"),
        ("high", "sender >= receiver"),
    ):
        state_exprs += [
            f"CASE WHEN {is_sender} AND {_IS_SYN} THEN {syn} END AS {side}_syn",
            f"CASE WHEN {is_sender} THEN raw_seq WHEN {_IS_ACK} THEN raw_ack END AS {side}_first",
        ]
    return headers.selectExpr(
        "*",
        "least(sender, receiver) AS low_end",
        "greatest(sender, receiver) AS high_end",
        f"frame_number DIV {FRAMES_PER_STRETCH} AS stretch",
        *state_exprs,
    )


def _carry_forward_state(frame_state: DataFrame) -> DataFrame:
    """Return each connection's state at the start of every chunk after its first."""

    def build_agg(agg_func: str, col: str) -> Column:
        return F.expr(
            f"{agg_func}({col}, if({col} IS NULL, NULL, frame_number)) AS {col}"
        )

    chunk_summaries = (
        frame_state.filter("sender IS NOT NULL")
        .groupBy(*_CONNECTION_CHUNK_KEY)
        .agg(
            *(build_agg("max_by", col) for col in _LATEST_STATE_COLUMNS),
            *(build_agg("min_by", col) for col in _EARLIEST_STATE_COLUMNS),
        )
    )
    window = (
        Window.partitionBy(*_CONNECTION_KEY)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunk_summaries.select(
        *_CONNECTION_CHUNK_KEY,
        *(
            F.last(col, True).over(window).alias(f"carried_{col}")
            for col in _LATEST_STATE_COLUMNS
        ),
        *(
            F.first(col, True).over(window).alias(f"carried_{col}")
            for col in _EARLIEST_STATE_COLUMNS
        ),
    ).filter("coalesce(carried_low_first, carried_high_first) IS NOT NULL")


def compute_relative_fields(headers: DataFrame) -> DataFrame:
    """Convert ``decode_headers`` rows to ``file_path`` and the 18 packet fields."""
    frame_state = _extract_endpoint_state(headers)
    window = (
        Window.partitionBy(*_CONNECTION_CHUNK_KEY)
        .orderBy("frame_number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_state = frame_state.join(
        _carry_forward_state(frame_state), _CONNECTION_CHUNK_KEY, "left"
    ).withColumns(
        {
            col: F.coalesce(F.last(col, True).over(window), f"carried_{col}")
            for col in _LATEST_STATE_COLUMNS
        }
        | {
            col: F.coalesce(f"carried_{col}", F.first(col, True).over(window))
            for col in _EARLIEST_STATE_COLUMNS
        }
    )

    def select_by_sender(low: str, high: str) -> str:
        return f"if(sender <= receiver, {low}, {high})"

    low_base, high_base = (
        f"nvl({side}_syn.seq, {side}_first - 1)" for side in ("low", "high")
    )
    seq = f"pmod(raw_seq - {select_by_sender(low_base, high_base)}, {2**32})"
    ack = f"pmod(raw_ack - {select_by_sender(high_base, low_base)}, {2**32})"
    is_scaled = (
        f"NOT {_IS_SYN} AND low_syn.shift IS NOT NULL AND high_syn.shift IS NOT NULL"
    )
    shift = f"least({select_by_sender('low_syn.shift', 'high_syn.shift')}, {MAX_WINDOW_SHIFT})"
    return filled_state.selectExpr(
        "*",
        f"{seq} AS tcp_seq",
        f"if(NOT {_IS_ACK}, 0, {ack}) AS tcp_ack",
        f"shiftleft(raw_window, if({is_scaled}, {shift}, 0)) AS tcp_window_size",
    ).select("file_path", *schemas.PACKET)


def decode_packets(frames: DataFrame) -> DataFrame:
    """Decode each frame to a packet row. Payloads are read once; only TCP headers are shuffled."""
    headers = stage(decode_headers(frames))
    common_columns = [
        "file_path",
        *(name for name in schemas.PACKET if name in headers.columns),
    ]
    non_tcp_packets = headers.filter("tcp_srcport IS NULL").select(*common_columns)
    tcp_packets = compute_relative_fields(headers.filter("tcp_srcport IS NOT NULL"))
    return tcp_packets.unionByName(non_tcp_packets, allowMissingColumns=True)
