"""Incrementally update tables from a stream of bronze packets. Late packets are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wireloom import schemas
from wireloom.functions.times import utc_now
from wireloom.operators.segments import (
    IDLE_TIMEOUT_SECONDS,
    build_activity_spans,
    merge_spans,
)
from wireloom.operators.sessions import SESSION_KEY, sessionize
from wireloom.operators.traffic import (
    IS_FLOOD,
    aggregate_syn_traffic,
    aggregate_traffic_windows,
)
from wireloom.runtime import stage
from wireloom.sources.tables import Table
from wireloom.streaming.runner import start_stream, stream_to_table


class SessionStream:
    """Aggregate sessions in Spark state and upsert each batch's changes into ``silver``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.silver = Table(
            spark, f"{output_dir}/silver", schemas.SILVER, key=SESSION_KEY
        )

    def start(
        self, packets_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        sessions_df = sessionize(packets_df).withColumn("created_at", utc_now())
        return stream_to_table(sessions_df, self.silver, interval)


class IdleFlowStream:
    """Split sessions on idle timeout into labelled ``idle_flows``, including flows still open.

    A late packet can merge two stored flows, so a batch replaces all flows of affected sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        idle_seconds: float = IDLE_TIMEOUT_SECONDS,
    ):
        self.flows = Table(spark, f"{output_dir}/idle_flows", key=["session_id"])
        self.idle_seconds = idle_seconds

    def start(
        self, packets_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return start_stream(
            packets_df, self._merge, f"{self.flows.path}/_stream", interval=interval
        )

    def _merge(self, packets_df: DataFrame, tag: str) -> None:
        spans_df = build_activity_spans(packets_df, self.idle_seconds)
        if self.flows.current():
            spans_df = stage(spans_df)
            spans_df = spans_df.union(
                self.flows.read(matching=spans_df).select(*spans_df.columns)
            )
        self.flows.upsert(merge_spans(spans_df, self.idle_seconds), tag)


class TrafficStream:
    """Aggregate volume by five-minute window and traffic kind into ``traffic_windows``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        key_columns = ["window_start", "traffic_kind"]
        self.windows = Table(spark, f"{output_dir}/traffic_windows", key=key_columns)

    def start(
        self, packets_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return stream_to_table(
            aggregate_traffic_windows(packets_df), self.windows, interval
        )


class SynFloodStream:
    """Maintain ``syn_flood_alerts``. Late responses can retract an alert by clearing ``active``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.alerts = Table(
            spark, f"{output_dir}/syn_flood_alerts", key=["window_start", "target_ip"]
        )

    def start(
        self, packets_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        alerts_df = aggregate_syn_traffic(packets_df).selectExpr(
            "*", f"{IS_FLOOD} AS active"
        )
        return stream_to_table(alerts_df, self.alerts, interval)

    def active_alerts(self) -> DataFrame:
        """Return the currently active alerts."""
        return self.alerts.read().filter("active").drop("active")
