"""Rule-based overrides of model predictions, the analyst review queue and review verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.labels import BENIGN, MALICIOUS
from wireloom.functions.risk import THRESHOLDS
from wireloom.operators.joins import lookup_join
from wireloom.operators.ordering import add_row_numbers
from wireloom.runtime import materialize, stage

OVERRIDE_PACKET_THRESHOLD = 1_000_000

# Target number of predictions per salt bucket of a (flow_id, day) key when joining to reviews.
PREDICTIONS_PER_TASK = 50_000


def override_verdicts(predictions: DataFrame, trusted_hosts: DataFrame) -> DataFrame:
    """Override predictions to benign for trusted hosts, else malicious for high-volume sessions."""
    df = predictions
    trusted_ips = materialize(trusted_hosts.select("ip").distinct())
    for side in ("src", "dst"):
        trusted = trusted_ips.selectExpr(f"ip AS {side}_ip", f"true AS {side}_trusted")
        df = lookup_join(df, trusted, [f"{side}_ip"], "left")
    is_trusted = F.col("src_trusted") | F.col("dst_trusted")
    is_large = F.col("packet_count") > OVERRIDE_PACKET_THRESHOLD
    predicted = F.col("predicted_class")
    final_class = (
        F.when(is_trusted, BENIGN).when(is_large, MALICIOUS).otherwise(predicted)
    )
    decided_by = (
        F.when(is_trusted, "trusted_host").when(is_large, "volume").otherwise("model")
    )
    return df.select(
        "prediction_id",
        final_class.alias("final_class"),
        decided_by.alias("decided_by"),
        (~final_class.eqNullSafe(predicted)).alias("changed"),
    )


def get_latest_predictions(
    predictions: DataFrame, by: Sequence[str], *columns: str
) -> DataFrame:
    """Return ``columns`` from the latest prediction for each flow in each ``by`` group."""
    latest_struct = F.max(F.struct("scored_at", "prediction_id", *columns)).alias(
        "last"
    )
    latest = predictions.groupBy("flow_id", *by).agg(latest_struct)
    return latest.select(*by, "flow_id", *(f"last.{name}" for name in columns))


def build_review_queue(
    scores: DataFrame, reviews: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Rank unreviewed flows scored between the low and high thresholds, highest risk first.

    ``scores`` must have one row per flow in each ``by`` group. Each group is ranked separately.
    """
    probability = F.col("malicious_probability")
    uncertain = (probability >= THRESHOLDS["low"]) & (probability < THRESHOLDS["high"])
    reviewed = reviews.filter("verdict IS NOT NULL").select("flow_id").distinct()
    pending = (
        scores.filter(uncertain)
        .join(reviewed, "flow_id", "left_anti")
        .select(*scores.columns)
    )
    return add_row_numbers(
        pending, by, [probability.desc(), "flow_id"], "queue_position"
    )


def _normalize_verdict() -> Column:
    return F.lower(F.trim("verdict"))


def validate_reviews(
    reviews: DataFrame, flows: DataFrame, verdict_classes: DataFrame
) -> DataFrame:
    """Deduplicate reviews and add ``reviewed_class`` and a rejection ``reason`` (null if valid)."""
    classes = verdict_classes.selectExpr(
        "verdict AS plain_verdict", "label AS reviewed_class"
    )
    df = reviews.distinct().withColumn("plain_verdict", _normalize_verdict())
    known_flows = (
        reviews.select("flow_id").distinct().join(flows, "flow_id", "left_semi")
    )
    df = lookup_join(df, classes, ["plain_verdict"], "left")
    df = lookup_join(
        df, known_flows.withColumn("known", F.lit(True)), ["flow_id"], "left"
    )
    reason = (
        F.when(F.isnull("known"), "unknown_flow")
        .when(F.isnull("verdict"), "missing_verdict")
        .when(F.isnull("reviewed_class"), "unknown_verdict")
    )
    return df.select(*reviews.columns, "reviewed_class", reason.alias("reason"))


def apply_reviews(flows: DataFrame, validated_reviews: DataFrame) -> DataFrame:
    """Update each flow's label, review id and review time from its latest valid review.

    Older reviews never overwrite newer ones, so reviews can be applied in any order.
    ``revised`` flags the rows updated by this call.
    """
    if "review_id" not in flows.columns:
        flows = flows.selectExpr(
            "*",
            "bigint(NULL) AS review_id",
            "CAST(NULL AS timestamp_ntz) AS reviewed_at",
        )
    latest_reviews = (
        validated_reviews.filter("reason IS NULL")
        .groupBy("flow_id")
        .agg(
            F.expr(
                "max(struct(reviewed_at, review_id, reviewed_class AS label)) AS new"
            )
        )
    )
    is_newer = F.expr(
        "new IS NOT NULL AND (new.reviewed_at, new.review_id) > (reviewed_at, review_id)"
    )
    update_columns = ("label", "review_id", "reviewed_at")
    return (
        flows.join(latest_reviews, "flow_id", "left")
        .withColumn("revised", is_newer)
        .withColumns(
            {
                name: F.expr(f"if(revised, new.{name}, {name})")
                for name in update_columns
            }
        )
        .drop("new")
    )


def prepare_reviews(reviews: DataFrame, verdict_classes: DataFrame) -> DataFrame:
    """Return distinct reviews that map to a ``reviewed_class``, with their epoch ``day``."""
    classes = verdict_classes.selectExpr(
        "verdict AS plain_verdict", "label AS reviewed_class"
    )
    normalized = reviews.withColumn("plain_verdict", _normalize_verdict())
    columns = ("review_id", "flow_id", "reviewed_at", "reviewed_class")
    classified = lookup_join(normalized, classes, ["plain_verdict"])
    return classified.selectExpr(
        *columns, "unix_date(date(reviewed_at)) AS day"
    ).distinct()


def prepare_predictions(predictions: DataFrame) -> DataFrame:
    """Return predictions that have a non-null class, with their epoch ``day``."""
    columns = ("prediction_id", "flow_id", "model_name", "predicted_class", "scored_at")
    classified = predictions.filter("predicted_class IS NOT NULL")
    return classified.selectExpr(*columns, "unix_date(date(scored_at)) AS day")


def match_reviews(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each review to its flow's predictions from the preceding 24 hours.

    Inputs come from ``prepare_predictions`` and ``prepare_reviews``. The join key includes the
    scoring day and a salt to reduce skew from frequently scored flows.
    """
    salt_count = F.ceil(F.count("*") / PREDICTIONS_PER_TASK).alias("salts")
    skewed_keys = stage(
        predictions.groupBy("flow_id", "day").agg(salt_count).filter("salts > 1")
    )
    scored, reviewed = (
        lookup_join(df, skewed_keys, ["flow_id", "day"], "left").fillna(1, "salts")
        for df in (
            predictions,
            reviews.withColumn("day", F.expr("explode(array(day - 1, day))")),
        )
    )
    scored = scored.withColumn("salt", F.expr("pmod(xxhash64(prediction_id), salts)"))
    reviewed = reviewed.withColumn("salt", F.expr("explode(sequence(0L, salts - 1))"))
    return (
        scored.join(reviewed, ["flow_id", "day", "salt"])
        .filter(
            "reviewed_at >= scored_at AND reviewed_at <= scored_at + INTERVAL 24 HOURS"
        )
        .selectExpr(
            "prediction_id",
            "review_id",
            "model_name",
            "predicted_class",
            "reviewed_class",
            "predicted_class = reviewed_class AS agrees",
        )
    )
