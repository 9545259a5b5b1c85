"""Tests for tie-breaking and boundary conditions in reports, using synthetic rows and hand-computed results."""

from datetime import datetime, timedelta

import pytest

from tests.awkward import write_tables
from tests.compare import assert_same_rows
from txnrisk.columns import LABEL, SCORE
from txnrisk.plans import comparison, scoring

NOON = datetime(2025, 1, 6, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, *args, **tables: query(
        spark, write_tables(tmp_path, tables), *args
    ).collect()


def logged(*rows):
    """Build prediction records from (batch, score, label, amount) tuples, with transaction IDs starting at 0."""
    return [
        {
            "transaction_id": n,
            "event_ts": NOON,
            "batch": batch,
            SCORE: score,
            LABEL: label,
            "amount": amount,
        }
        for n, (batch, score, label, amount) in enumerate(rows)
    ]


def make_stump_model(version, right_log_odds):
    """Build a decision stump that predicts `right_log_odds` for amounts above 10 and log-odds of 0 otherwise."""
    split_node = {
        "feature": "amount",
        "threshold": 10.0,
        "null_left": True,
        "left_node": 1,
        "right_node": 2,
    }
    nodes = [split_node, {"leaf_value": 0.0}, {"leaf_value": right_log_odds}]
    return {"tree_id": version, "model_version": version, "tree_no": 0, "nodes": nodes}


def test_champion_is_effective_from_timestamp_of_latest_alias_change(answer):
    history = [
        {"transaction_id": n, "event_ts": ts, "amount": 20.0}
        for n, ts in enumerate([NOON - ONE_MICROSECOND, NOON])
    ]
    alias_changes = [
        {
            "change_id": change_id,
            "alias_name": "champion",
            "model_version": version,
            "set_at": NOON,
        }
        for change_id, version in [(2, 1), (1, 2)]
    ]
    tables = {
        "card_transactions": history,
        "model_aliases": alias_changes,
        "model_trees": [make_stump_model(1, 0.0), make_stump_model(2, 9.0)],
    }
    assert_same_rows(
        answer(scoring.score_with_past_champions, **tables),
        [(0, None, None), (1, 1, 0.5)],
    )


def test_gate_replay_orders_by_creation_time_and_keeps_champion_on_tie(answer):
    history = [
        {
            "transaction_id": n,
            "event_ts": NOON,
            "amount": 20.0 if n == 9 else 5.0,
            LABEL: int(n == 9),
        }
        for n in range(10)
    ]
    versions = [
        {
            "model_version": version,
            "created_at": NOON - ONE_MICROSECOND * (version == 3),
        }
        for version in (1, 2, 3)
    ]
    trees = [
        make_stump_model(1, 1.0),
        make_stump_model(2, 2.0),
        make_stump_model(3, -1.0),
    ]
    decisions = answer(
        comparison.gate_replay,
        card_transactions=history,
        model_versions=versions,
        model_trees=trees,
    )
    assert decisions == [
        (3, 0.5, None, None, True, 3),
        (1, 1.0, 3, 0.5, True, 1),
        (2, 1.0, 1, 1.0, False, 1),
    ]
