"""Check that scoring with bitmask lookup tables matches a reference tree traversal."""

import pickle
import random

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from tests.awkward import generate_random_tree
from tests.compare import reference_score
from txnrisk.operators import ensemble
from txnrisk.operators.ensemble import TreeNode, TreeEnsemble, score_with_selected_model
from txnrisk.sources.inputs import read_input


def make_random_ensemble(leaf_counts, seed=0):
    rng = random.Random(seed)
    return TreeEnsemble(
        [
            [TreeNode(**node) for node in generate_random_tree(rng, count)]
            for count in leaf_counts
        ]
    )


def approx_reference_score(trees, row):
    return pytest.approx(reference_score(trees, row), rel=1e-12)


@pytest.fixture
def rows(spark, awkward_dir):
    return read_input(spark, awkward_dir, "prediction_log")


@pytest.mark.parametrize(
    "leaf_counts",
    [[1], [2, 31, 32, 5] * 10, [33, 200, 64, 1]],
    ids=["leaf", "usual", "large"],
)
def test_scores_match_tree_traversal(rows, leaf_counts):
    model = make_random_ensemble(leaf_counts)
    for row in rows.withColumn("score", model.probability()).collect():
        assert row.score == approx_reference_score(model.trees, row)


def test_staged_and_ablated_scores(rows):
    model = make_random_ensemble([8, 40, 8, 8])
    score_columns = {
        "staged": model.staged_probabilities([1, 2, 4]),
        "ablated": model.probability(without="channel"),
    }
    for row in rows.withColumns(score_columns).collect():
        assert row.staged == [
            approx_reference_score(model.trees[:n_trees], row) for n_trees in (1, 2, 4)
        ]
        assert row.ablated == approx_reference_score(
            model.trees, {**row.asDict(), "channel": None}
        )


def test_selects_model_per_row(rows):
    models = {
        "online": make_random_ensemble([9, 9], seed=1),
        "in_person": make_random_ensemble([20], seed=2),
    }
    for row in rows.withColumn(
        "score", score_with_selected_model(col("channel"), models)
    ).collect():
        assert row.score == (
            approx_reference_score(models[row.channel].trees, row)
            if row.channel in models
            else None
        )


def test_scorer_unpickles_on_executors_without_importing_package(tmp_path):
    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("txnrisk")
            return super().find_class(module, name)

    pickle_path = tmp_path / "scorer"
    pickle_path.write_bytes(cloudpickle.dumps(make_random_ensemble([4])._scorer.scores))
    with pickle_path.open("rb") as file:
        assert callable(RestrictedUnpickler(file).load())


def test_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(ensemble, "MAX_TABLE_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        make_random_ensemble([31] * 20).probability()
