"""Incrementally merge batches of packets into the silver and gold tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.functions.times import utc_now
from wireloom.operators.flows import build_flows, with_label
from wireloom.operators.joins import lookup_join
from wireloom.operators.sessions import (
    MERGE_STATE_SCHEMA,
    SESSION_KEY,
    merge_totals,
    aggregate_session_totals,
    with_session_columns,
)
from wireloom.runtime import (
    collect_bounded,
    create_local_dataframe,
    add_codegen_barrier,
    max_partition_bytes,
    stage,
)
from wireloom.sources.tables import Table

log = logging.getLogger(__name__)

LABEL_HISTORY_SCHEMA = {
    "first_label": "string",
    "batches": "int",
    "label_changes": "int",
}
MERGEABLE_SILVER_SCHEMA = {
    **schemas.SILVER,
    **MERGE_STATE_SCHEMA,
    "label": "string",
    **LABEL_HISTORY_SCHEMA,
}
MERGED_GOLD_SCHEMA = {
    **schemas.GOLD,
    "protocol": "int",
    "packet_count": "bigint",
    **LABEL_HISTORY_SCHEMA,
}

UNDATED_PARTITION = "undated"
MAX_DAYS = 100_000

# Each task sorts its input split by session, where packets take about 20x their on-disk size.
MAX_SPLIT_BYTES = 16 * 2**20

# ``ids`` is a bitmap in which bit n represents packet id ``64 * block + n``.
PACKET_IDS_SCHEMA = {"batch": "string", "block": "bigint", "ids": "bigint"}


class IncrementalLayers:
    """Silver and gold tables in which each batch upserts only the affected sessions.

    Silver rows also store the partial aggregates needed for merging, and both tables include the
    ``LABEL_HISTORY_SCHEMA`` columns. Writes are tagged with the batch name, so they are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.silver = Table(
            spark, f"{folder}/silver", MERGEABLE_SILVER_SCHEMA, key=SESSION_KEY
        )
        self.gold = Table(
            spark, f"{folder}/gold", MERGED_GOLD_SCHEMA, key=("flow_id", "protocol")
        )
        self._packet_ids = Table(
            spark, f"{folder}/merged_packet_ids", PACKET_IDS_SCHEMA
        )

    def applied_batches(self) -> list[str]:
        """Return the names of the batches committed to both tables, in commit order."""
        return _get_upserted_batches(self.gold)

    def merge_batch(self, packets: DataFrame, batch: str) -> None:
        """Merge packets under a batch name, skipping the batch if that name was already applied."""
        self._catch_up_gold()
        if batch not in self.applied_batches():
            self._merge(_materialize_session_totals(packets), batch)

    def merge_daily(self, packets: DataFrame) -> None:
        """Merge unprocessed packets in one batch per ``loaded_at`` date, oldest first.

        Each batch's packet ids are recorded as bitmaps, and its name is the date plus their hash.
        Late-arriving packets for an already merged date form a new batch, regardless of their ids.
        """
        self._catch_up_gold()
        day = F.coalesce(
            F.col("loaded_at").cast("date").cast("string"), F.lit(UNDATED_PARTITION)
        )
        packets = packets.withColumns(
            {
                "day": day,
                "block": F.expr("id >> 6"),
                "bit": F.expr("1L << int(id & 63)"),
            }
        )
        new_ids_df = stage(self._unmerged_ids(packets))
        batch_name = F.expr(
            "concat(day, '+', hex(bit_xor(xxhash64(block, ids)))) AS batch"
        )
        batch_names_df = new_ids_df.groupBy("day").agg(batch_name)
        batches = sorted(collect_bounded(batch_names_df, MAX_DAYS, "load dates"))
        if not batches:
            return
        self._packet_ids.append(new_ids_df.join(F.broadcast(batch_names_df), "day"))
        if self.applied_batches():
            packets = lookup_join(packets, new_ids_df, ["day", "block"]).filter(
                "ids & bit != 0"
            )
        # Aggregate all dates in a single scan.
        totals = _materialize_session_totals(packets, "day")
        for day, batch in batches:
            self._merge(totals.filter(F.col("day") == day).drop("day"), batch)

    def _unmerged_ids(self, packets: DataFrame) -> DataFrame:
        """Return the bitmap of packet ``ids`` not in any applied batch, per ``day`` and ``block``."""
        batch_rows = [(batch,) for batch in self.applied_batches()]
        applied_batches_df = create_local_dataframe(
            packets.sparkSession, batch_rows, "batch string"
        )
        applied_ids_df = lookup_join(
            self._packet_ids.read(), applied_batches_df, ["batch"]
        )
        merged_ids_df = applied_ids_df.groupBy("block").agg(
            F.bit_or("ids").alias("merged")
        )
        input_ids_df = packets.groupBy("day", "block").agg(
            F.bit_or("bit").alias("present")
        )
        return (
            input_ids_df.join(merged_ids_df, "block", "left")
            .selectExpr("day", "block", "present & ~coalesce(merged, 0) AS ids")
            .filter("ids != 0")
        )

    def _merge(self, totals: DataFrame, batch: str) -> None:
        state_columns = ", ".join([*totals.columns, "label", *LABEL_HISTORY_SCHEMA])
        existing_df = self.silver.read(matching=totals).selectExpr(
            f"struct({state_columns}) AS earlier"
        )
        join_condition = " AND ".join(
            f"{name} <=> earlier.{name}" for name in SESSION_KEY
        )
        joined_df = add_codegen_barrier(
            totals.join(existing_df, F.expr(join_condition), "left")
        )
        merged_df = add_codegen_barrier(merge_totals(joined_df, "earlier"))
        sessions = with_label(with_session_columns(merged_df)).selectExpr(
            "* EXCEPT (earlier)",
            "coalesce(earlier.first_label, label) AS first_label",
            "coalesce(earlier.batches, 0) + 1 AS batches",
            "coalesce(earlier.label_changes + int(label != earlier.label), 0) AS label_changes",
        )
        upserted_df = self.silver.upsert(
            sessions.withColumn("created_at", utc_now()), batch
        )
        self._upsert_gold(upserted_df, batch)
        log.info("Merged batch %s", batch)

    def _upsert_gold(self, sessions: DataFrame, batch: str) -> None:
        passthrough_columns = [
            name for name in MERGED_GOLD_SCHEMA if name not in schemas.FLOW
        ]
        self.gold.upsert(build_flows(sessions, passthrough_columns), batch)

    def _catch_up_gold(self) -> None:
        """Complete any batch that was interrupted between its silver and gold writes."""
        for batch in _get_upserted_batches(self.silver)[len(self.applied_batches()) :]:
            self._upsert_gold(self.silver.read_tagged([batch]), batch)


def _materialize_session_totals(packets: DataFrame, *within: str) -> DataFrame:
    """Aggregate session totals and stage them, partitioned by the ``within`` columns."""
    totals = aggregate_session_totals(packets, within)
    with max_partition_bytes(packets.sparkSession, MAX_SPLIT_BYTES):
        return stage(totals.hint("rebalance", *within) if within else totals, within)


def _get_upserted_batches(table: Table) -> list[str]:
    return [version.tag for version in table.history() if version.mode == "upsert"]
