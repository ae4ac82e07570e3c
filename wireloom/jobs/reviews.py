"""Maintain a copy of the flow table with labels updated from analyst reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.operators.reviews import apply_reviews, validate_reviews
from wireloom.runtime import run_concurrently, materialize
from wireloom.sources.tables import Table

REVIEWED_FLOWS_SCHEMA = {
    **schemas.GOLD,
    "original_label": "string",
    "review_id": "bigint",
    "reviewed_at": "timestamp_ntz",
}


class ReviewedFlowStore:
    """The ``reviewed_flows`` and ``unusable_reviews`` tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.flows = Table(
            spark, f"{folder}/reviewed_flows", REVIEWED_FLOWS_SCHEMA, key=["flow_id"]
        )
        self.unusable = Table(
            spark, f"{folder}/unusable_reviews", {**schemas.REVIEWS, "reason": "string"}
        )

    def merge(
        self, flows: DataFrame, reviews: DataFrame, verdict_classes: DataFrame
    ) -> DataFrame:
        """Insert new flows, apply the reviews and return the updated table.

        Only new and revised flows are upserted, so merging the same reviews again adds no rows.
        """
        existing_flows = self.flows.read()
        new_flows = flows.join(existing_flows, "flow_id", "left_anti").withColumns(
            {"original_label": F.col("label"), "arrived": F.lit(True)}
        )
        all_flows = existing_flows.unionByName(new_flows, allowMissingColumns=True)
        validated_reviews = materialize(
            validate_reviews(reviews, all_flows, verdict_classes)
        )
        changed_flows = apply_reviews(all_flows, validated_reviews).filter(
            "arrived OR revised"
        )
        invalid_reviews = validated_reviews.filter("reason IS NOT NULL").drop(
            "reviewed_class"
        )
        run_concurrently(
            self.spark,
            lambda: self.flows.upsert(changed_flows),
            lambda: self.unusable.append(
                invalid_reviews.subtract(self.unusable.read())
            ),
        )
        return self.flows.read()
