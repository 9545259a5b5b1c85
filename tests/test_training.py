"""Tests for training, the model registry and the promotion gate. Models are small, except in one full-size test."""

import random

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import average_precision, run_sql
from txnrisk.columns import LABEL, SCORE
from txnrisk.operators.boosting import BoostingParams
from txnrisk.plans import shared_sql
from txnrisk.sources.registry import CHAMPION, Registry

SMALL_PARAMS = BoostingParams(n_trees=4, learning_rate=0.3, max_depth=3)
PARAM_GRID = [
    BoostingParams(n_trees, 0.3, depth) for n_trees in (1, 3) for depth in (1, 3)
]


@pytest.fixture(scope="module")
def flipped_dir(awkward_dir, tmp_path_factory):
    """Write the edge-case tables with the transactions shuffled and every holdout label flipped."""
    holdout_ids = {
        key
        for (key,) in run_sql(
            f"SELECT transaction_id FROM {shared_sql.HOLDOUT}", awkward_dir
        )
    }
    tables = generate_edge_case_tables()
    history = tables["card_transactions"]
    flipped = [
        {**row, LABEL: 1 - row[LABEL]} if row["transaction_id"] in holdout_ids else row
        for row in history
    ]
    random.Random(5).shuffle(flipped)
    return write_tables(
        tmp_path_factory.mktemp("flipped"), {**tables, "card_transactions": flipped}
    )


@pytest.fixture
def registry(namespace, awkward_dir):
    return Registry(namespace).import_from(awkward_dir)


def compute_lift(rows, score_col=SCORE):
    return (
        average_precision((row[score_col], row[LABEL]) for row in rows)
        * len(rows)
        / sum(row[LABEL] for row in rows)
    )


def test_set_alias_rejects_unregistered_version(namespace):
    with pytest.raises(LookupError, match="not registered"):
        Registry(namespace).set_alias(CHAMPION, 1)
