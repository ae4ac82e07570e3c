"""Command-line interface. Each subcommand is a function whose parameters define its arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.jobs import ingest, scoring, training
from wireloom.jobs.findings import AnomalyStore
from wireloom.jobs.incremental import IncrementalLayers
from wireloom.jobs.layers import (
    LayerStore,
    export_gold,
    report_stored_labels,
    store_evidence,
)
from wireloom.jobs.learning_loop import Evidence, LearningLoop
from wireloom.jobs.profile import profile_feature_files, profile_features
from wireloom.jobs.retraining import retrain_monthly
from wireloom.jobs.reviews import ReviewedFlowStore
from wireloom.operators.flows import get_feature_columns
from wireloom.plans.catalog import QUERIES
from wireloom.session import build_session
from wireloom.sources.captures import list_folder_captures
from wireloom.sources.datasets import stream_parquet
from wireloom.sources.tables import Table, read_table
from wireloom.streaming import flows as flow_streams
from wireloom.streaming import packets as packet_streams
from wireloom.streaming.captures import CaptureStream
from wireloom.streaming.runner import await_streams

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command(function: Callable) -> Callable:
    """Register a function as a subcommand, replacing underscores in its name with dashes."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_flows(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table, filling null flow ids of CSV rows from file path and line number."""
    flows = read_table(spark, path)
    if "line_no" not in flows.columns:
        return flows
    flow_id = F.coalesce("flow_id", F.concat_ws(":", "file_path", "line_no"))
    return flows.withColumn("flow_id", flow_id).drop("file_path", "line_no")


@command
def ingest_captures(spark: SparkSession, folders: list[str], output: str):
    """Decode the capture files in the given folders into one packet CSV export."""
    return ingest.export_captures(spark, folders, output)


@command
def load_bronze(spark: SparkSession, csv_paths: list[str], output: str):
    """Append packet CSV files to the bronze table, skipping files already loaded."""
    return ingest.BronzeStore(spark, output).load_files(csv_paths)


@command
def load_features(spark: SparkSession, csv_paths: list[str], output: str):
    """Load labelled feature CSV files into a typed table."""
    return ingest.load_feature_files(spark, csv_paths, output)


@command
def captures_to_gold(
    spark: SparkSession,
    folders: list[str],
    output: str,
    run_id: str = None,
    shared_ids: str = "keep",
):
    """Build bronze, silver and gold from capture files. Reuse a run id to resume that run."""
    return LayerStore(spark, output, run_id, shared_ids).rebuild_from_folders(folders)


@command
def rebuild_layers(
    spark: SparkSession,
    bronze: str,
    output: str,
    run_id: str = None,
    shared_ids: str = "keep",
):
    """Rebuild silver and gold from bronze, with reports. Reuse a run id to resume that run."""
    packets = read_table(spark, bronze, schemas.BRONZE)
    return LayerStore(spark, output, run_id, shared_ids).rebuild(packets)


@command
def refresh_silver(spark: SparkSession, bronze: str, output: str):
    """Overwrite the silver table with sessions aggregated from a bronze table."""
    return LayerStore(spark, output).refresh_silver(
        read_table(spark, bronze, schemas.BRONZE)
    )


@command
def refresh_gold(
    spark: SparkSession, silver: str, output: str, shared_ids: str = "keep"
):
    """Overwrite gold with flows built from silver. Set --shared-ids to keep or refuse duplicate ids."""
    sessions = read_table(spark, silver, schemas.SILVER)
    return LayerStore(spark, output, shared_ids=shared_ids).refresh_gold(sessions)


@command
def report_labels(spark: SparkSession, silver: str, gold: str, output: str):
    """Write per-class reports from the labels in a gold table, such as one with merged reviews."""
    sessions = read_table(spark, silver, schemas.SILVER)
    return report_stored_labels(sessions, read_table(spark, gold), output)


@command
def evidence(spark: SparkSession, bronze: str, output: str):
    """Store the packets of every malicious session, in order."""
    return store_evidence(read_table(spark, bronze, schemas.BRONZE), output)


@command
def merge_layers(spark: SparkSession, bronze: str, output: str):
    """Merge bronze packets added since the last run into silver and gold."""
    IncrementalLayers(spark, output).merge_daily(
        read_table(spark, bronze, schemas.BRONZE)
    )


@command
def export_csv(spark: SparkSession, gold: str, output: str):
    """Export a gold table as full and reduced CSV."""
    return export_gold(read_table(spark, gold, schemas.GOLD), output)


@command
def profile(spark: SparkSession, features: str, output: str, columns: list[str] = None):
    """Profile a labelled feature table (all features by default) and rank model families."""
    flows = _read_flows(spark, features)
    return profile_features(flows, output, columns or get_feature_columns(flows))


@command
def profile_csv(spark: SparkSession, csv_paths: list[str], output: str):
    """Profile and prune the features found in labelled CSV files."""
    return profile_feature_files(spark, csv_paths, output)


@command
def experiment(spark: SparkSession, features: str, output: str):
    """Compare a random forest and boosted trees on the behavioural features."""
    return training.run_behavioural_experiment(_read_flows(spark, features), output)


@command
def baseline(spark: SparkSession, features: str, output: str):
    """Train baseline models that include the label-leaking features."""
    return training.run_baseline_experiment(_read_flows(spark, features), output)


@command
def train_detector(spark: SparkSession, features: str, output: str):
    """Train the malicious traffic detector and save it to OUTPUT/bundle."""
    return training.train_detector(_read_flows(spark, features), output)


@command
def cross_validate(spark: SparkSession, features: str, output: str):
    """Evaluate the random forest with five-fold cross-validation."""
    return training.cross_validate(_read_flows(spark, features), output)


@command
def retrain(spark: SparkSession, gold: str, output: str):
    """Score each unprocessed month with a new model trained on all earlier months."""
    return retrain_monthly(read_table(spark, gold), output)


@command
def score(spark: SparkSession, bundle: str, features: str, output: str):
    """Assign a class, a risk tier and an action to every flow."""
    return scoring.score_table(_read_flows(spark, features), bundle, output)


@command
def judge_captures(spark: SparkSession, bundle: str, folders: list[str], output: str):
    """Recommend an action for each capture file in the given folders."""
    return scoring.judge_captures(list_folder_captures(spark, folders), bundle, output)


@command
def load_findings(spark: SparkSession, findings: str, output: str):
    """Validate findings and upsert them into the anomaly table."""
    return AnomalyStore(spark, output).load(
        read_table(spark, findings, schemas.ANOMALIES)
    )


@command
def rule_findings(spark: SparkSession, silver: str, output: str):
    """Apply the label rules to a silver table and upsert the findings into the anomaly table."""
    sessions = read_table(spark, silver, schemas.SILVER)
    return AnomalyStore(spark, output).record_rule_findings(sessions)


@command
def merge_reviews(
    spark: SparkSession, gold: str, reviews: str, verdicts: str, output: str
):
    """Merge analyst verdicts into a stored copy of a gold table."""
    inputs = (read_table(spark, path) for path in (gold, reviews, verdicts))
    return ReviewedFlowStore(spark, output).merge(*inputs)


@command
def learn(
    spark: SparkSession,
    gold: str,
    reviews: str,
    verdicts: str,
    folders: list[str],
    output: str,
):
    """Run one cycle of the learning loop on the new captures in the given folders."""
    loop = LearningLoop(spark, output)
    tables = (read_table(spark, path) for path in (gold, reviews, verdicts))
    loop.run_cycle(Evidence(list_folder_captures(spark, folders), *tables))
    return loop.cycles.read()


@command
def stream_captures(
    spark: SparkSession, folders: list[str], output: str, interval: str = None
):
    """Stream new captures into bronze. Set a trigger interval, such as '1 minute', to keep running."""
    await_streams(CaptureStream(spark, output).watch(folders, interval))


@command
def stream_packets(
    spark: SparkSession, packets: str, output: str, interval: str = None
):
    """Update sessions, idle flows, traffic windows and SYN flood alerts from a packet stream."""
    packet_stream = stream_parquet(spark, packets, schemas.BRONZE)
    jobs = (
        packet_streams.SessionStream,
        packet_streams.IdleFlowStream,
        packet_streams.TrafficStream,
        packet_streams.SynFloodStream,
    )
    await_streams(*(job(spark, output).start(packet_stream, interval) for job in jobs))


@command
def stream_sessions(
    spark: SparkSession, sessions: str, output: str, interval: str = None
):
    """Append incoming sessions to gold and maintain hourly class counts."""
    session_stream = stream_parquet(spark, sessions, schemas.SILVER)
    await_streams(
        *flow_streams.GoldStream(spark, output).start(session_stream, interval)
    )


@command
def stream_scores(
    spark: SparkSession, bundle: str, flows: str, output: str, interval: str = None
):
    """Score incoming flows and emit those that should be blocked."""
    flow_stream = stream_parquet(spark, flows, schemas.GOLD)
    await_streams(
        flow_streams.ScoringStream(spark, output, bundle).start(flow_stream, interval)
    )


@command
def stream_agreement(
    spark: SparkSession,
    predictions: str,
    reviews: str,
    verdicts: str,
    output: str,
    interval: str = None,
):
    """Join the prediction stream with the analyst review stream."""
    stream = flow_streams.AgreementStream(spark, output).start(
        stream_parquet(spark, predictions, schemas.PREDICTIONS),
        stream_parquet(spark, reviews, schemas.REVIEWS),
        read_table(spark, verdicts, schemas.VERDICT_CLASSES),
        interval,
    )
    await_streams(stream)


@command
def query(spark: SparkSession, name: str, data_dir: str, output: str = None):
    """Run a predefined query on a dataset and optionally store its result."""
    if name not in QUERIES:
        raise SystemExit(
            f"Unknown query {name!r}; the list-queries command shows them all."
        )
    result = QUERIES[name](spark, data_dir)
    return Table(spark, output).replace(result) if output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wireloom", description="Network traffic analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list-queries", help="Name and describe the ready-made queries."
    )
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            options = {"nargs": "+" if "list" in parameter.annotation else None}
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, default=parameter.default, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("command")
    master = arguments.pop("master")
    if name == "list-queries":
        print(
            "\n".join(
                f"{name}: {query.__doc__}" for name, query in sorted(QUERIES.items())
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wireloom").setLevel(logging.INFO)
    result = COMMANDS[name](build_session(master), **arguments)
    if result is not None:
        result.show(truncate=60)
