"""Bin-pack document pieces into as few fixed-length sequences as possible, without splitting them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wireloom.llm.columns import quoted_columns
from wireloom.llm.packing_plan import Layout, plan_sequences
from wireloom.llm.storage import store
from wireloom.runtime import collect_bounded, create_local_dataframe

NUM_SALT_BUCKETS = 256
SLOTS_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, offset long"


def _assign_slot_ranges(layouts: Sequence[Layout]) -> Iterator[tuple[int, ...]]:
    """Assign each layout slot a range of ranks among the pieces of its length."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.slots:
            first_rank = next_rank[length]
            next_rank[length] += copies * layout.sequences
            yield length, first_rank, next_rank[length], copies, first_sequence, offset
            offset += length * copies
        first_sequence += layout.sequences


def _rank_within_length(salted_df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length, ordered by salt bucket first."""
    length_window = Window.partitionBy("length").orderBy("salt")
    bucket_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select(
            "length",
            "salt",
            (F.sum("count").over(length_window) - F.col("count")).alias("before"),
        )
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    return salted_df.join(bucket_offsets_df, ["length", "salt"]).withColumn(
        "rank", F.col("before") + F.row_number().over(bucket_window) - 1
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 4096,
    n_groups: int = 256,
    small_piece_ratio: float = 1 / 3,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces longer than ``small_piece_ratio * capacity`` are split into ``n_groups`` groups of equal
    cardinality, rounded up to the group's maximum length and packed optimally. The actual pieces
    are then assigned to those slots, and small pieces fill the remaining space by best fit.
    Sequence ids are contiguous and start at 0.

    Only the length histogram is collected and only the plan is broadcast; ``capacity`` bounds the
    size of both. Ties are broken by id, so the result does not depend on partitioning. Duplicate
    rows are packed separately, and empty input gives empty output. Other columns are preserved,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Raises ValueError if a length
    is null or outside 1 to ``capacity``.
    """
    row = F.struct(*quoted_columns(pieces_df.drop("sequence_id", "offset")))
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUM_SALT_BUCKETS))
    salted_df = store(pieces_df.select("length", salt.alias("salt"), row.alias("row")))
    length_counts = dict(
        collect_bounded(salted_df.groupBy("length").count(), capacity, "lengths")
    )
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")

    layouts = plan_sequences(length_counts, capacity, n_groups, small_piece_ratio)
    slots_df = create_local_dataframe(
        pieces_df.sparkSession, _assign_slot_ranges(layouts), SLOTS_SCHEMA
    )
    return (
        _rank_within_length(salted_df)
        .join(F.broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
