"""Generators for small edge-case input tables. All customers, payments and models are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.columns import MODEL_INPUTS, CATEGORICAL_INPUTS
from txnrisk.sources.inputs import SCHEMAS, input_path

START = datetime(2025, 12, 18)

# Falls in the daylight saving gap of the time zone used to read the edge-case tables.
SKIPPED_HOUR = datetime(2025, 3, 9, 2, 30)

# The two "café" values differ in Unicode normalization. The last two strings sort differently in UTF-8 and UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " fuel",
    "Grocery",
    "café",
    "café",
    "it's \\ a/b=c",
    "x" * 1900,
    "～",
    "😀",
]
CATEGORIES = ["grocery", "fuel", "travel", "online"] * 6 + EDGE_CASE_STRINGS
CHANNELS = ["in_person", "online"] * 6 + [None, "", "online "]
CUSTOMERS = [1] * 6 + [2, 2, 3, 3, 4, 5, 6, -7, 2**40, None]
EDGE_CASE_AMOUNTS = [None, None, 0.0, -12.5, 10.0, 10.0, 250_000.01]
WINDOW_DURATIONS = [
    timedelta(0),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=7),
]
BOUNDARY_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
]

Tables = dict[str, list[dict]]


def write_file(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write every input table to `data_dir`. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_file(Path(input_path(str(data_dir), name)), name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> Tables:
    rng = random.Random(seed)
    history = _generate_transactions(rng, range(1000, 1500), days=24)
    prediction_log = _generate_prediction_log(rng)
    transaction_ids = [
        row["transaction_id"] for row in history + prediction_log
    ] + list(range(2000, 2080))
    return {
        "card_transactions": _with_duplicates(rng, history),
        "txn_arrivals": _generate_txn_arrivals(rng, history),
        "prediction_log": _with_duplicates(rng, prediction_log),
        "label_arrivals": _with_duplicates(
            rng, _generate_label_arrivals(rng, transaction_ids, prediction_log)
        ),
        "customer_profiles": [
            {"customer_id": customer_id, "avg_amount": avg_amount, "active_hour": hour}
            for customer_id, avg_amount, hour in [
                (1, 30.5, 2),
                (2, 0.0, 23),
                (3, None, 0),
                (4, 8.0, None),
                (99, 5.0, 9),
            ]
        ],
        "profile_snapshots": _with_duplicates(rng, _generate_snapshots(rng, history)),
        "score_requests": _generate_lookup_requests(rng, history),
        "category_risk": [
            {"merchant_category": name, "risk_weight": weight}
            for name, weight in [
                ("grocery", 0.5),
                ("fuel", 1.0),
                ("online", 3.0),
                ("", 0.1),
                ("unused", 2.0),
            ]
        ],
        **generate_registry_tables(rng),
        "stored_label_times": _with_duplicates(
            rng, _generate_label_times(rng, history)
        ),
    }


def generate_registry_tables(rng: random.Random) -> Tables:
    """Generate four model versions created out of order, and alias changes with a timestamp tie and a rollback."""
    tree_counts = {1: 3, 2: 45, 5: 20, 7: 8}
    thresholds = {1: None, 2: 0.5, 5: 0.55, 7: None}
    alias_changes = [
        ("champion", 1, 3),
        ("champion", 7, 9),
        ("champion", 2, 9),
        ("champion", 7, 15),
        ("champion", 2, 18),
    ]
    alias_changes += [("challenger", 5, 19), ("Champion", 1, 30)]
    trees = [
        {
            "model_version": version,
            "tree_no": tree_no,
            "nodes": generate_random_tree(rng, rng.choice([1, 4, 12, 31])),
        }
        for version, n_trees in tree_counts.items()
        for tree_no in range(n_trees)
    ]
    rng.shuffle(trees)
    return {
        "model_versions": [
            {
                "model_version": version,
                "run_name": f"run {version}",
                "created_at": START + timedelta(days=version % 5),
                "feature_order": rng.sample(MODEL_INPUTS, len(MODEL_INPUTS)),
                "decision_threshold": thresholds[version],
            }
            for version in tree_counts
        ],
        "model_aliases": [
            {
                "change_id": i,
                "alias_name": alias,
                "model_version": version,
                "set_at": START + timedelta(days=day),
            }
            for i, (alias, version, day) in enumerate(alias_changes)
        ],
        "model_trees": [{"tree_id": i, **tree} for i, tree in enumerate(trees)],
    }


def generate_random_tree(rng: random.Random, n_leaves: int) -> list[dict]:
    nodes = [{"leaf_value": rng.uniform(-0.4, 0.4)}]
    for _ in range(n_leaves - 1):
        leaf_index = rng.choice(
            [i for i, node in enumerate(nodes) if "leaf_value" in node]
        )
        feature = rng.choice(MODEL_INPUTS)
        if feature in CATEGORICAL_INPUTS:
            split = {
                "categories": [
                    value
                    for value in rng.sample(CATEGORIES + CHANNELS, 3)
                    if value is not None
                ]
            }
        elif feature in ("amount_zscore", "amount_sum_24h"):
            split = {"threshold": rng.uniform(-1, 2) * rng.choice([1, 100])}
        else:
            split = {"threshold": rng.choice([0.0, 1.0, 3.0, 10.0, 45.5])}
        children = {"left_node": len(nodes), "right_node": len(nodes) + 1}
        nodes[leaf_index] = {
            "feature": feature,
            "null_left": rng.random() < 0.5,
            **split,
            **children,
        }
        nodes += [{"leaf_value": rng.uniform(-0.4, 0.4)} for _ in children]
    return nodes


def _amount(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_AMOUNTS)
        if rng.random() < 0.15
        else round(rng.uniform(1, 90), 2)
    )


def _random_timestamp(rng: random.Random, days: int) -> datetime:
    return START + timedelta(seconds=rng.randrange(days * 86_400))


def _generate_transactions(
    rng: random.Random, transaction_ids: range, days: int
) -> list[dict]:
    """Generate transactions that exercise window boundaries.

    Many follow an earlier transaction of the same customer by exactly one window duration, or a microsecond either way.
    """
    rows: list[dict] = []
    for transaction_id in rng.sample(transaction_ids, len(transaction_ids)):
        customer_id = rng.choice(CUSTOMERS)
        event_ts = _random_timestamp(rng, days)
        if rng.random() < 0.1:
            event_ts = START + timedelta(days=rng.randrange(days))
        elif rows and rng.random() < 0.4:
            earlier = rng.choice(rows)
            if earlier["event_ts"] < START + timedelta(days=days - 7):
                customer_id = earlier["customer_id"]
                event_ts = (
                    earlier["event_ts"]
                    + rng.choice(WINDOW_DURATIONS)
                    + rng.choice(BOUNDARY_OFFSETS)
                )
        amount = _amount(rng)
        is_fraud = int(rng.random() < (0.8 if amount and amount > 75 else 0.05))
        rows.append(
            {
                "transaction_id": transaction_id,
                "event_ts": event_ts,
                "customer_id": customer_id,
                "amount": amount,
                "merchant_category": rng.choice(CATEGORIES),
                "channel": (
                    rng.choice(CHANNELS)
                    if event_ts < START + timedelta(days=22)
                    else "app"
                ),
                "is_fraud": None if rng.random() < 0.1 else is_fraud,
            }
        )
    return rows


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 40
    return rng.sample(all_rows, len(all_rows))


def _generate_txn_arrivals(rng: random.Random, history: list[dict]) -> list[dict]:
    """Generate new and late-arriving transactions, plus redeliveries that change at most one field."""
    new_rows = _generate_transactions(rng, range(2000, 2060), days=40)
    redelivered = (
        rng.choices(new_rows, k=30) + rng.sample(history, 25) + [history[0]] * 12
    )
    corrected = []
    for row in redelivered:
        field = rng.choice(
            [
                "is_fraud",
                "event_ts",
                "customer_id",
                "amount",
                "merchant_category",
                "channel",
            ]
        )
        corrected.append({**row, field: rng.choice(new_rows)[field]})
    rows = rng.sample(new_rows + corrected, len(new_rows) + len(corrected))
    rows.append(
        {
            **new_rows[0],
            "transaction_id": 2070,
            "event_ts": SKIPPED_HOUR,
            "customer_id": 2,
        }
    )
    rows.append(
        {
            **rows[-1],
            "transaction_id": 2071,
            "event_ts": SKIPPED_HOUR + timedelta(minutes=90),
        }
    )
    return [
        {
            **row,
            "arrival_id": i,
            "arrived_at": START + timedelta(days=40 + rng.randrange(3)),
        }
        for i, row in enumerate(rows)
    ]


def _generate_prediction_log(rng: random.Random) -> list[dict]:
    """Generate a baseline batch with one all-null feature, plus edge-case batches.

    These include a copy of the baseline and batches with drift, a single class, a single row or an all-null column.
    """

    def make_batch(
        name: str, transaction_ids: range, scale: float = 1.0, **overrides: object
    ) -> list[dict]:
        return [
            {
                **row,
                "fraud_probability": rng.choice(
                    [None, 0.0, 0.3, 0.5, 0.7, 1.0, *[round(rng.random(), 8)] * 9]
                ),
                "amount_zscore": rng.choice(
                    [None, 0.0, -0.0, *[round(rng.gauss(0, scale), 8)] * 9]
                ),
                "txn_count_1h": rng.choice([0] * 20 + [None, 3]),
                "txn_count_24h": rng.randrange(int(6 * scale)),
                "amount_sum_24h": _amount(rng),
                "is_night": rng.randrange(2),
                "batch": name,
                **overrides,
            }
            for row in _generate_transactions(rng, transaction_ids, days=9)
        ]

    baseline = make_batch("Base", range(3000, 3120), amount_sum_24h=None)
    return [
        *baseline,
        *({**row, "batch": "again"} for row in baseline),
        *make_batch("drifted", range(3100, 3200), scale=3.0),
        *make_batch("one class", range(3200, 3230), is_fraud=0, channel=None),
        *make_batch("only/fraud", range(3230, 3240), is_fraud=1, amount=None),
        *make_batch(
            "unscored",
            range(3240, 3250),
            fraud_probability=None,
            merchant_category="new",
        ),
        *make_batch(
            "über",
            range(3250, 3251),
            event_ts=SKIPPED_HOUR,
            is_fraud=None,
            fraud_probability=0.2,
        ),
    ]


def _generate_label_arrivals(
    rng: random.Random, transaction_ids: list[int], prediction_log: list[dict]
) -> list[dict]:
    """Generate labels, some of which conflict at the same timestamp or arrive exactly at a maturity cutoff."""
    keys = [
        (rng.choice(transaction_ids), START + timedelta(days=rng.randrange(45)))
        for _ in range(900)
    ]
    keys += [
        (prediction_log[0]["transaction_id"], _random_timestamp(rng, 30))
        for _ in range(40)
    ]
    keys += [
        (
            row["transaction_id"],
            row["event_ts"]
            + rng.choice(WINDOW_DURATIONS)
            + rng.choice(BOUNDARY_OFFSETS),
        )
        for row in prediction_log
    ]
    keys += rng.sample(keys, 150)
    return [
        {
            "label_id": label_id,
            "transaction_id": transaction_id,
            "labeled_at": labeled_at,
            "is_fraud": rng.choice([0, 0, 0, 1, None]),
            "label_source": rng.choice(["analyst", "chargeback", None]),
        }
        for label_id, (transaction_id, labeled_at) in enumerate(
            rng.sample(keys, len(keys))
        )
    ]


def _generate_label_times(rng: random.Random, history: list[dict]) -> list[dict]:
    """Generate `known_at` times for stored labels: mostly within a day, a few exactly on a week boundary or null."""
    week_boundary = datetime(2025, 12, 29)
    return [
        {
            **row,
            "known_at": rng.choice(
                [
                    None,
                    week_boundary,
                    *[row["event_ts"] + rng.choice(WINDOW_DURATIONS[:3])] * 18,
                ]
            ),
        }
        for row in history[10:]
    ]


def _generate_snapshots(rng: random.Random, history: list[dict]) -> list[dict]:
    keys = [
        (row["customer_id"], row["event_ts"] + rng.choice(BOUNDARY_OFFSETS))
        for row in rng.sample(history, 60)
    ]
    keys += [*rng.sample(keys, 20), (1, None), (None, None), (3, SKIPPED_HOUR)]
    return [
        {
            "snapshot_id": snapshot_id,
            "customer_id": customer_id,
            "snapshot_ts": snapshot_ts,
            "avg_amount": _amount(rng),
            "active_hour": rng.choice([None, 0, 12, 23]),
        }
        for snapshot_id, (customer_id, snapshot_ts) in enumerate(
            rng.sample(keys, len(keys))
        )
    ]


def _generate_lookup_requests(rng: random.Random, history: list[dict]) -> list[dict]:
    requested = rng.sample(history, 60) + [history[1]] * 30
    keys = [
        (
            row["transaction_id"],
            row["event_ts"] + rng.choice(BOUNDARY_OFFSETS + WINDOW_DURATIONS),
        )
        for row in requested
    ]
    keys += [
        (None, START),
        (history[1]["transaction_id"], None),
        (None, None),
        (-1, START),
    ]
    return [
        {"request_id": i, "transaction_id": txn_id, "lookup_ts": ts}
        for i, (txn_id, ts) in enumerate(keys)
    ]
