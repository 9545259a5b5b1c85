"""Command-line interface. Each command runs one job against a namespace and prints the result as JSON."""

import json
import logging
from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from txnrisk.operators.boosting import BoostingParams
from txnrisk.operators.revisions import get_latest_deliveries
from txnrisk.plans import (
    calibration,
    dashboard,
    features,
    late_labels,
    lifecycle,
    monitoring,
    promotion,
    recurring,
    rollout,
    scoring,
    training,
    transactions,
)
from txnrisk.plans.datasets import SplitExamples, joined_examples, looked_up_examples
from txnrisk.plans.drift import Batches
from txnrisk.runtime import build_session, materialize
from txnrisk.sources import layout
from txnrisk.sources.inputs import read_input, stream_input
from txnrisk.sources.registry import Registry
from txnrisk.sources.tables import Namespace, TableSpec
from txnrisk.streaming import findings, payments, predictions

Job = Callable[[Namespace, Arguments], object]

OPTIONS = {
    "name": {"help": "module and function in txnrisk.plans, such as drift.bin_shares"},
    "--data": {"required": True, "help": "folder with the input tables"},
    "--run-id": {
        "required": True,
        "help": "name of this run; give the same one to resume it after a stop",
    },
    "--trees": {"type": int, "default": BoostingParams.n_trees},
    "--learning-rate": {"type": float, "default": BoostingParams.learning_rate},
    "--depth": {"type": int, "default": BoostingParams.max_depth},
    "--no-shortcuts": {
        "action": "store_true",
        "help": "finest bins, all inputs, one tree at a time; much slower",
    },
    "--run-at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "take in what arrived before this time",
    },
    "--batch": {"required": True, "help": "name of the new batch"},
    "--baseline": {
        "help": "batch to compare with; by default the last run's, or else the first by name"
    },
    "--start": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first event time to rebuild",
    },
    "--end": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first event time to leave alone",
    },
    "--alias": {"required": True},
    "--version": {"required": True, "type": int},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', instead of stopping when caught up"
    },
}
BOOSTING_OPTIONS = ("--trees", "--learning-rate", "--depth", "--no-shortcuts")

COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def command(*options: str) -> Callable[[Job], Job]:
    """Register the decorated function as a subcommand named after it, using its docstring as the help text."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = (job, options)
        return job

    return register


def _build_boosting_params(args: Arguments) -> BoostingParams:
    params = BoostingParams(args.trees, args.learning_rate, args.depth)
    return params.without_shortcuts() if args.no_shortcuts else params


def _read_transactions(namespace: Namespace) -> DataFrame:
    return namespace.table(layout.TRANSACTIONS).read()


def _read_predictions(namespace: Namespace) -> DataFrame:
    return monitoring.round_for_comparison(namespace.table(layout.PREDICTIONS).read())


@command("--data", "--run-id", *BOOSTING_OPTIONS)
def deploy(namespace: Namespace, args: Arguments) -> object:
    """Run the full pipeline: load, build features, train, register, score and monitor."""
    history_df = read_input(namespace.spark, args.data, "card_transactions")
    return lifecycle.deploy(
        namespace, history_df, args.run_id, _build_boosting_params(args)
    )


@command("--data")
def load(namespace: Namespace, args: Arguments) -> object:
    """Overwrite the transaction table with the input transaction history."""
    return transactions.store_transactions(
        namespace, read_input(namespace.spark, args.data, "card_transactions")
    )


@command()
def build_features(namespace: Namespace, args: Arguments) -> None:
    """Rebuild the feature table from the transaction table."""
    features.store_features(namespace, _read_transactions(namespace))


@command("--start", "--end")
def backfill_features(namespace: Namespace, args: Arguments) -> None:
    """Backfill the feature table for an event-time range."""
    features.backfill_features(
        namespace, _read_transactions(namespace), args.start, args.end
    )


@command("--run-id", *BOOSTING_OPTIONS)
def train(namespace: Namespace, args: Arguments) -> object:
    """Train a model and register it as champion if it is the first, otherwise as challenger."""
    examples = SplitExamples.of(
        looked_up_examples(namespace, _read_transactions(namespace))
    )
    return training.train_version(
        namespace, examples, args.run_id, _build_boosting_params(args)
    )


@command("--run-id", *BOOSTING_OPTIONS)
def gate(namespace: Namespace, args: Arguments) -> object:
    """Train a challenger, then register and promote it if it outperforms the champion."""
    examples = SplitExamples.of(
        joined_examples(namespace, _read_transactions(namespace))
    )
    return promotion.gate_new_challenger(
        namespace, examples, args.run_id, _build_boosting_params(args)
    )


@command()
def compare(namespace: Namespace, args: Arguments) -> object:
    """Promote the registered challenger if it outperforms the champion."""
    examples = SplitExamples.of(
        joined_examples(namespace, _read_transactions(namespace))
    )
    return promotion.gate_registered_challenger(namespace, examples.holdout)


@command("--run-id")
def roll_out(namespace: Namespace, args: Arguments) -> object:
    """Evaluate the registered challenger and, if promoted, replace the live predictions and metrics with its own."""
    return rollout.roll_out(namespace, _read_transactions(namespace), args.run_id)


@command()
def recalibrate(namespace: Namespace, args: Arguments) -> object:
    """Fit and store the calibration that maps the champion's scores to fraud probabilities."""
    return {
        "model_version": calibration.calibrate_champion(
            namespace, _read_transactions(namespace)
        )
    }


@command("--data")
def import_models(namespace: Namespace, args: Arguments) -> None:
    """Initialize the model registry from the input registry tables, which must not be moved or deleted afterwards."""
    Registry(namespace).import_from(args.data)


@command("--alias", "--version")
def set_alias(namespace: Namespace, args: Arguments) -> None:
    """Point an alias at a model version, for example to roll back the champion."""
    Registry(namespace).set_alias(args.alias, args.version)


@command()
def export(namespace: Namespace, args: Arguments) -> object:
    """Export the champion's trees, threshold and feature order."""
    return {"folder": scoring.export_champion(namespace)}


@command()
def score(namespace: Namespace, args: Arguments) -> object:
    """Score the transaction table with the champion and overwrite the predictions."""
    return scoring.store_predictions(namespace, _read_transactions(namespace))


@command("--data", "--batch")
def append_batch(namespace: Namespace, args: Arguments) -> None:
    """Score the input deliveries and append them to the predictions as one batch."""
    latest_df = get_latest_deliveries(
        read_input(namespace.spark, args.data, "txn_arrivals")
    )
    scoring.append_batch(namespace, materialize(latest_df), args.batch)


@command("--baseline")
def monitor(namespace: Namespace, args: Arguments) -> object:
    """Recompute the metrics for the stored predictions and report whether retraining is needed."""
    return monitoring.run_monitor(
        namespace, _read_predictions(namespace), args.baseline
    )


@command("--run-id", *BOOSTING_OPTIONS)
def retrain_on_alert(namespace: Namespace, args: Arguments) -> object:
    """Run monitoring and, only if an alert fires, train a challenger and evaluate it for promotion."""
    _, decision = lifecycle.retrain_if_needed(
        namespace,
        _read_predictions(namespace),
        _read_transactions(namespace),
        args.run_id,
        _build_boosting_params(args),
    )
    return decision


@command("--data")
def merge_deliveries(namespace: Namespace, args: Arguments) -> object:
    """Merge the input deliveries into the transactions, and update the features and predictions if they exist."""
    deliveries_df = read_input(namespace.spark, args.data, "txn_arrivals")
    changes_df = transactions.merge_deliveries(namespace, deliveries_df)
    if namespace.table(layout.FEATURES).exists():
        features.upsert_features(namespace, deliveries_df)
    if namespace.table(layout.PREDICTIONS).exists():
        scoring.refresh_predictions(namespace)
    return {"changed_transactions": changes_df.count()}


@command("--data", "--baseline")
def merge_labels(namespace: Namespace, args: Arguments) -> object:
    """Merge late-arriving labels into the transactions and predictions, and refresh the quality metrics."""
    for spec in (layout.TRANSACTIONS, layout.PREDICTIONS):
        late_labels.merge_verdicts(
            namespace, read_input(namespace.spark, args.data, "label_arrivals"), spec
        )
    return monitoring.refresh_quality(
        namespace, _read_predictions(namespace), args.baseline
    )


@command("--data", "--run-at")
def refresh(namespace: Namespace, args: Arguments) -> object:
    """Ingest the deliveries and labels received since the last refresh, update all tables and run monitoring."""
    deliveries_df, labels_df = (
        read_input(namespace.spark, args.data, name)
        for name in ("txn_arrivals", "label_arrivals")
    )
    return recurring.refresh_run(namespace, deliveries_df, labels_df, args.run_at)


@command()
def publish_trend(namespace: Namespace, args: Arguments) -> None:
    """Rebuild the per-batch summary table from the stored predictions and metrics."""
    dashboard.publish_trend(namespace)


@command("--data", "--every")
def stream_ingest(namespace: Namespace, args: Arguments) -> None:
    """Ingest the deliveries that have arrived since the last run."""
    deliveries_df = stream_input(namespace.spark, args.data, "txn_arrivals")
    payments.start_ingest(namespace, deliveries_df, args.every).awaitTermination()


@command("--data", "--every")
def stream_features(namespace: Namespace, args: Arguments) -> None:
    """Build features for the transactions that have arrived since the last run."""
    transactions_df = stream_input(namespace.spark, args.data, "card_transactions")
    payments.start_features(namespace, transactions_df, args.every).awaitTermination()


@command("--data", "--every")
def stream_score(namespace: Namespace, args: Arguments) -> None:
    """Score the deliveries that have arrived since the last run."""
    deliveries_df = stream_input(namespace.spark, args.data, "txn_arrivals")
    payments.start_scoring(namespace, deliveries_df, args.every).awaitTermination()


@command("--data", "--every")
def stream_monitor(namespace: Namespace, args: Arguments) -> None:
    """Stream the prediction log and labels to compute hourly scores, daily drift, labelled predictions and quality."""
    logged_batches = Batches.logged(namespace.spark, args.data)
    streaming_batches = Batches(
        stream_input(namespace.spark, args.data, "prediction_log"),
        logged_batches.baseline_name,
    )
    labels_df = stream_input(namespace.spark, args.data, "label_arrivals")
    queries = [
        predictions.start_hourly_scores(namespace, streaming_batches.rows, args.every),
        predictions.start_drift_monitor(
            namespace, logged_batches.baseline, streaming_batches.others, args.every
        ),
        findings.start_label_join(
            namespace, streaming_batches.rows, labels_df, args.every
        ),
        findings.start_quality_monitor(
            namespace, logged_batches.rows, labels_df, args.every
        ),
    ]
    # Poll each query in turn so that any failure is raised, even while the other queries are still running.
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]


@command("name", "--data")
def report(namespace: Namespace, args: Arguments) -> object:
    """Compute a report from the input tables and save it as a table in the namespace."""
    module_name, _, report_name = args.name.partition(".")
    report_df = getattr(import_module(f"txnrisk.plans.{module_name}"), report_name)(
        namespace.spark, args.data
    )
    table = namespace.table(TableSpec(f"report_{report_name}"))
    table.replace(report_df)
    return {"folder": table.locations()[""], "n_rows": table.read().count()}


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = ArgumentParser(prog="txnrisk", description=__doc__)
    parser.add_argument(
        "--namespace",
        required=True,
        help="folder that holds the tables; created if missing",
    )
    parser.add_argument(
        "--database", help="also offer the tables by name in this catalog database"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and print its result as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    result = args.job(Namespace(build_session(), args.namespace, args.database), args)
    print(json.dumps(asdict(result) if is_dataclass(result) else result or {}))
