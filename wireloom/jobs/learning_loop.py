"""Production feedback loop: extract, score, queue, merge reviews, monitor drift and retrain."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.functions.features import BEHAVIOURAL_FEATURES
from wireloom.functions.risk import BLOCKING_LEVELS, THRESHOLDS
from wireloom.jobs.ingest import decode_captures
from wireloom.jobs.scoring import build_flows_per_file
from wireloom.jobs.training import Experiment
from wireloom.models.bundle import SCORE_COLUMNS, Bundle
from wireloom.models.evaluation import held_out, compute_model_metrics
from wireloom.models.presets import LIGHT_FOREST, ModelSettings
from wireloom.models.splits import labelled
from wireloom.operators.flows import select_features
from wireloom.operators.joins import lookup_join
from wireloom.operators.reviews import (
    apply_reviews,
    validate_reviews,
    build_review_queue,
)
from wireloom.profiling.drift import compute_population_stability
from wireloom.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from wireloom.sources.tables import Table

log = logging.getLogger(__name__)

MAX_WEEKS = 10_000

CYCLE_LOG_SCHEMA = {
    "cycle_no": "int",
    "files": "bigint",
    "failed_files": "bigint",
    "flows": "bigint",
    "blocked_flows": "bigint",
    "queued_flows": "bigint",
    "labelled_flows": "bigint",
    "reviewed_flows": "bigint",
    "training_digest": "bigint",
    "model_cycle": "int",
    "test_accuracy": "double",
    "max_psi": "double",
    "drifted_features": "bigint",
}


class Evidence(NamedTuple):
    """Input data for one cycle. May include captures and reviews from earlier cycles."""

    captures: DataFrame
    history: DataFrame
    reviews: DataFrame
    verdict_classes: DataFrame


class LearningLoop:
    """A detector that is retrained on analyst feedback, with all state stored in one folder.

    Models train on the labelled history and reviews, never on their own predictions, and are
    retrained from scratch whenever the training set changes. A cycle checkpoints its file list
    first and writes its log entry last, so an interrupted cycle resumes with the same files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: ModelSettings = LIGHT_FOREST
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.cycles = Table(spark, f"{folder}/cycles", CYCLE_LOG_SCHEMA)
        self.files = Table(spark, f"{folder}/files", {"file_path": "string"})
        self.ingest_report = Table(spark, f"{folder}/ingest_report")
        self.flows = Table(
            spark, f"{folder}/flows", {"file_path": "string", **schemas.FLOW}
        )
        self.training_set = Table(spark, f"{folder}/training_set")
        self.scores = Table(spark, f"{folder}/scores")
        self.queue = Table(spark, f"{folder}/review_queue")
        self.drift = Table(spark, f"{folder}/drift")

    def run_cycle(self, inputs: Evidence) -> None:
        """Process new captures incrementally and append a row to ``cycles``."""
        cycle_no = len(self.cycles.history()) + 1
        tag = f"cycle-{cycle_no}"
        flows, file_counts = self._extract(inputs.captures, tag)
        training_set = self.training_set.replace(self._merge_labels(inputs), tag)
        (bundle, model_metrics), drift_metrics = run_concurrently(
            self.spark,
            lambda: self._current_model(training_set, cycle_no),
            lambda: self._watch_drift(training_set, flows, tag),
        )
        score_counts = self._score(bundle, flows, inputs.reviews, tag)
        log_entry = (
            {"cycle_no": cycle_no}
            | file_counts
            | model_metrics
            | drift_metrics
            | score_counts
        )
        row = [log_entry[name] for name in CYCLE_LOG_SCHEMA]
        self.cycles.append(
            create_local_dataframe(self.spark, [row], schemas.to_ddl(CYCLE_LOG_SCHEMA)),
            tag,
        )
        log.info("Finished a learning cycle: %s", log_entry)

    def replay_weekly(self, inputs: Evidence) -> DataFrame:
        """Backfill one cycle per ``modified_at`` week, with captures and reviews as of its end.

        Weeks that already have a completed cycle are skipped. Returns the cycle log.
        """
        week_end = F.next_day(F.col("modified_at").cast("date"), "Monday")
        weeks = collect_bounded(
            inputs.captures.select(week_end).distinct(), MAX_WEEKS, "weeks"
        )
        for (cutoff_date,) in sorted(weeks)[len(self.cycles.history()) :]:
            self.run_cycle(
                inputs._replace(
                    captures=inputs.captures.filter(
                        F.col("modified_at").cast("date") < cutoff_date
                    ),
                    reviews=inputs.reviews.filter(
                        F.col("reviewed_at").cast("date") < cutoff_date
                    ),
                )
            )
        return self.cycles.read()

    def _extract(self, captures: DataFrame, tag: str) -> tuple[DataFrame, dict]:
        new_files = captures.select("file_path").join(
            self.files.read(), "file_path", "left_anti"
        )
        cycle_files = self.files.append(new_files, tag)
        if not self.flows.holds(tag):
            decoded = decode_captures(
                lookup_join(captures, cycle_files, ["file_path"], "left_semi")
            )
            self.ingest_report.append(decoded.report, tag)
            self.flows.append(build_flows_per_file(decoded.packets), tag)
        report = self.ingest_report.read_tagged([tag])
        file_counts = _collect_metrics(
            report, "count(*) AS files", "count_if(NOT ok) AS failed_files"
        )
        return self.flows.read_tagged([tag]), file_counts

    def _merge_labels(self, inputs: Evidence) -> DataFrame:
        """Return the labelled history with reviews applied, plus the reviewed captured flows."""
        history = select_features(
            inputs.history, BEHAVIOURAL_FEATURES, ["flow_id", "label"]
        )
        # Deduplicate flows that span several files by keeping the largest per-file record.
        per_file_flows = select_features(
            self.flows.read(), BEHAVIOURAL_FEATURES, ["flow_id"]
        )
        captured_flows = (
            per_file_flows.join(
                inputs.reviews.select("flow_id").distinct(), "flow_id", "left_semi"
            )
            .groupBy("flow_id")
            .agg(F.max(F.struct(*BEHAVIOURAL_FEATURES)).alias("largest"))
            .join(history, "flow_id", "left_anti")
            .select("flow_id", "largest.*")
        )
        all_flows = history.unionByName(
            materialize(captured_flows), allowMissingColumns=True
        )
        validated_reviews = validate_reviews(
            inputs.reviews, all_flows, inputs.verdict_classes
        )
        return labelled(apply_reviews(all_flows, validated_reviews)).drop("revised")

    def _current_model(
        self, training_set: DataFrame, cycle_no: int
    ) -> tuple[Bundle, dict]:
        row_json_sql = (
            f"to_json(struct(flow_id, label, {', '.join(BEHAVIOURAL_FEATURES)}))"
        )
        training_stats = _collect_metrics(
            training_set,
            "count(*) AS labelled_flows",
            "count(review_id) AS reviewed_flows",
            f"bit_xor(xxhash64({row_json_sql})) AS training_digest",
        )
        previous_cycle = self.cycles.read_tagged([f"cycle-{cycle_no - 1}"]).first()
        is_unchanged = (
            previous_cycle is not None
            and previous_cycle.training_digest == training_stats["training_digest"]
        )
        model_cycle = previous_cycle.model_cycle if is_unchanged else cycle_no
        bundle_path = f"{self.folder}/bundles/cycle-{model_cycle}"
        if Bundle.exists(self.spark, bundle_path):
            bundle = Bundle.load(self.spark, bundle_path)
        else:
            experiment = Experiment.on(training_set)
            model = self.settings.fit(experiment.train, experiment.features)
            test_metrics = compute_model_metrics(
                model.predict(held_out(experiment.flows)), []
            )
            performance = _collect_metrics(
                test_metrics, "accuracy AS test_accuracy", "macro_f1 AS test_macro_f1"
            )
            bundle = Bundle(model, f"cycle-{cycle_no}", performance)
            bundle.save(self.spark, bundle_path)
        return bundle, training_stats | bundle.performance | {
            "model_cycle": model_cycle
        }

    def _watch_drift(self, training_set: DataFrame, flows: DataFrame, tag: str) -> dict:
        baseline_df, current_df = (
            select_features(df, BEHAVIOURAL_FEATURES).withColumn("cycle", F.lit(name))
            for df, name in ((training_set, "training"), (flows, tag))
        )
        psi_df = compute_population_stability(
            baseline_df.union(current_df), BEHAVIOURAL_FEATURES, "cycle", "training"
        )
        # Small samples can show drift by chance, so each row also records the flow count.
        stored_psi_df = self.drift.append(psi_df, tag)
        return _collect_metrics(
            stored_psi_df,
            "max(psi) AS max_psi",
            "count_if(drifted) AS drifted_features",
        )

    def _score(
        self, bundle: Bundle, flows: DataFrame, reviews: DataFrame, tag: str
    ) -> dict:
        scores = bundle.score(flows).select("file_path", "flow_id", *SCORE_COLUMNS)
        scores = self.scores.append(scores, tag)
        review_candidates = (
            self.scores.read()
            .filter(F.col("malicious_probability") >= THRESHOLDS["low"])
            .groupBy("flow_id")
            .agg(F.max("malicious_probability").alias("malicious_probability"))
        )
        queue = self.queue.replace(build_review_queue(review_candidates, reviews), tag)
        blocked_count_sql = (
            f"count_if(confidence_level IN {BLOCKING_LEVELS}) AS blocked_flows"
        )
        return _collect_metrics(scores, "count(*) AS flows", blocked_count_sql) | {
            "queued_flows": queue.count()
        }


def _collect_metrics(df: DataFrame, *expressions: str) -> dict:
    """Evaluate SQL expressions that produce a single row and return that row as a dict."""
    return df.selectExpr(*expressions).first().asDict()
