"""Streaming jobs that label flows, score them and match predictions to reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wireloom import schemas
from wireloom.functions.numeric import sum_or_zero
from wireloom.functions.risk import BLOCKING_LEVELS
from wireloom.functions.times import period_start, utc_now
from wireloom.models.bundle import SCORE_COLUMNS, Bundle
from wireloom.operators.flows import build_flows, with_label
from wireloom.operators.reviews import (
    prepare_predictions,
    prepare_reviews,
    match_reviews,
)
from wireloom.runtime import collect_bounded, run_concurrently, repartition_if_needed
from wireloom.sources.tables import Table
from wireloom.streaming.runner import start_stream, stream_to_table

NULL_HOUR_PARTITION = -1
MAX_DAYS = 4_000_000


class GoldStream:
    """Maintain the ``gold`` and ``hourly_classes`` tables from a stream of completed sessions."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.gold = Table(spark, f"{output_dir}/gold", schemas.GOLD)
        self.hourly = Table(
            spark, f"{output_dir}/hourly_classes", key=["hour_start", "label"]
        )

    def start(
        self, sessions_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume one stream for each table."""
        flows_df = build_flows(sessions_df).withColumn("created_at", utc_now())
        hour_start = F.coalesce(
            period_start("start_time", 3600), F.lit(NULL_HOUR_PARTITION)
        )
        hourly_df = (
            with_label(sessions_df)
            .groupBy(hour_start.alias("hour_start"), "label")
            .agg(
                F.count("*").alias("sessions"),
                sum_or_zero("packet_count").alias("packets"),
                sum_or_zero("total_bytes").alias("total_bytes"),
            )
        )
        return [
            stream_to_table(flows_df, self.gold, interval),
            stream_to_table(hourly_df, self.hourly, interval),
        ]


class ScoringStream:
    """Score streaming flows into ``scored_flows``, adding those at blocking levels to ``alerts``."""

    def __init__(self, spark: SparkSession, output_dir: str, bundle_path: str):
        self.bundle = Bundle.load(spark, bundle_path)
        self.scored = Table(spark, f"{output_dir}/scored_flows")
        self.alerts = Table(spark, f"{output_dir}/alerts")

    def start(self, flows_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        features_df = flows_df.select("flow_id", *self.bundle.model.card.features)
        return start_stream(
            features_df, self._score, f"{self.scored.path}/_stream", interval=interval
        )

    def _score(self, flows_df: DataFrame, tag: str) -> None:
        scores_df = self.bundle.score(
            repartition_if_needed(flows_df, "flow_id")
        ).select("flow_id", *SCORE_COLUMNS)
        stored_df = self.scored.append(scores_df, tag)
        self.alerts.append(
            stored_df.filter(F.col("confidence_level").isin(*BLOCKING_LEVELS)), tag
        )


class AgreementStream:
    """Maintain ``review_agreement`` by joining predictions to reviews made up to a day later.

    Either side may arrive arbitrarily late, so each is persisted once in a table partitioned by
    day. A batch reads only its own and adjacent day partitions.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.pairs = Table(spark, f"{output_dir}/review_agreement")
        self.predictions = Table(spark, f"{output_dir}/seen_predictions", part="day")
        self.reviews = Table(spark, f"{output_dir}/seen_reviews", part="day")

    def start(
        self,
        predictions_df: DataFrame,
        reviews_df: DataFrame,
        verdict_classes_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the join of the two streams. Either side may arrive first."""
        events_df = predictions_df.selectExpr("struct(*) AS prediction").unionByName(
            reviews_df.selectExpr("struct(*) AS review"), allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, tag: str) -> None:
            scored_df = batch_df.filter("prediction.scored_at IS NOT NULL").select(
                "prediction.*"
            )
            reviewed_df = batch_df.filter("review.reviewed_at IS NOT NULL").select(
                "review.*"
            )
            self._match(
                prepare_predictions(scored_df),
                prepare_reviews(reviewed_df, verdict_classes_df),
                tag,
            )

        return start_stream(
            events_df, process_batch, f"{self.pairs.path}/_stream", interval=interval
        )

    def _match(
        self, predictions_df: DataFrame, reviews_df: DataFrame, tag: str
    ) -> None:
        if self.reviews.current():
            reviews_df = reviews_df.join(
                self.reviews.read_parts(_get_day_partitions(reviews_df, 0)),
                "review_id",
                "anti",
            )
        predictions_df, reviews_df = run_concurrently(
            self.pairs.spark,
            lambda: self.predictions.append(
                predictions_df.withColumn("batch", F.lit(tag)), tag
            ),
            lambda: self.reviews.append(reviews_df, tag),
        )
        prior_predictions_df = self.predictions.read_parts(
            _get_day_partitions(reviews_df, -1)
        ).filter(F.col("batch") != tag)
        new_prediction_matches_df = match_reviews(
            predictions_df,
            self.reviews.read_parts(_get_day_partitions(predictions_df, 1)),
        )
        self.pairs.append(
            new_prediction_matches_df.union(
                match_reviews(prior_predictions_df, reviews_df)
            ),
            tag,
        )


def _get_day_partitions(df: DataFrame, offset_days: int) -> set[int]:
    """Return the distinct days in ``df``, plus each of them shifted by ``offset_days``."""
    days = collect_bounded(df.select("day").distinct(), MAX_DAYS, "days")
    return {day + offset for (day,) in days for offset in (0, offset_days)}
