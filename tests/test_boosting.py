"""Test the tree trainer against reference gradient boosting calculations and against MLlib on holdout data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.compare import average_precision, reference_leaf_index, reference_score
from txnrisk.columns import LABEL, NUMERIC_INPUTS, CATEGORICAL_INPUTS
from txnrisk.operators import boosting
from txnrisk.operators.boosting import MAX_DELTA_STEP, BoostingParams, Trainer
from txnrisk.operators.encoding import category_codes
from txnrisk.plans.datasets import SplitExamples, filter_labelled
from txnrisk.plans.features import build_history_features

SMALL_PARAMS = BoostingParams(n_trees=4, learning_rate=0.3, max_depth=3)


def test_leaf_values_equal_newton_step_on_residuals(examples):
    params = BoostingParams(n_trees=8, learning_rate=0.6, max_depth=4)
    model = Trainer(examples.train).fit(params)
    rows = examples.train.collect()
    trees = model.ensemble.trees
    l2_penalty = params.leaf_shrinkage * model.class_weight
    assert {node.feature for tree in trees for node in tree} >= {
        "amount",
        *CATEGORICAL_INPUTS,
    }
    for tree_index, tree in enumerate(trees):
        residuals, hessians = Counter(), Counter()
        for row in rows:
            score = reference_score(trees[:tree_index], row)
            weight = model.class_weight if row[LABEL] else 1
            residuals[reference_leaf_index(tree, row)] += weight * (row[LABEL] - score)
            hessians[reference_leaf_index(tree, row)] += weight * score * (1 - score)
        for leaf, residual in residuals.items():
            step = max(
                -MAX_DELTA_STEP,
                min(MAX_DELTA_STEP, residual / (hessians[leaf] + l2_penalty)),
            )
            assert tree[leaf].leaf_value == pytest.approx(
                params.learning_rate * step, abs=1e-9
            )


def test_holdout_average_precision_is_comparable_to_mllib(spark, larger_sample_dir):
    examples = SplitExamples.of(
        filter_labelled(build_history_features(spark, larger_sample_dir))
    )
    model = Trainer(examples.train).fit(BoostingParams(n_trees=20, learning_rate=0.2))
    holdout_ap = average_precision(
        examples.holdout.select(model.ensemble.probability(), LABEL).collect()
    )

    code_columns = [f"{name}_code" for name in CATEGORICAL_INPUTS]
    stages = [
        StringIndexer(
            inputCols=list(CATEGORICAL_INPUTS),
            outputCols=code_columns,
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=[*NUMERIC_INPUTS, *code_columns], outputCol="features"
        ),
        GBTClassifier(
            labelCol=LABEL,
            weightCol="weight",
            maxIter=20,
            stepSize=0.2,
            maxBins=64,
            seed=0,
        ),
    ]
    weight = when(col(LABEL) == 1, model.class_weight).otherwise(1.0)
    mllib_model = Pipeline(stages=stages).fit(
        examples.train.fillna(0).withColumn("weight", weight)
    )
    scored_df = mllib_model.transform(examples.holdout.fillna(0))
    assert holdout_ap > 0.95 * average_precision(
        scored_df.select(vector_to_array(scored_df.probability)[1], LABEL).collect()
    )


def test_model_is_independent_of_partitioning(examples, monkeypatch):
    single_task_model = Trainer(examples.train).fit(SMALL_PARAMS)
    monkeypatch.setattr(boosting, "TREE_CELLS_PER_TASK", 10)
    monkeypatch.setattr(boosting, "MAX_FETCHED_TASKS", 0)
    assert Trainer(examples.train.repartition(5)).fit(SMALL_PARAMS) == single_task_model


def test_aggregation_preserves_training_row_weights(examples):
    trainer = Trainer(examples.train.union(examples.train))
    class_counts = dict(examples.train.groupBy(LABEL).count().collect())
    assert trainer.cells.count() <= examples.n_train
    assert trainer.cells.agg(F.sum("cleans"), F.sum("frauds")).first() == (
        2 * class_counts[0],
        2 * class_counts[1],
    )
    assert trainer.balance.scale_pos_weight == class_counts[0] / class_counts[1]


def test_detects_fraud_in_rare_category_of_high_cardinality_feature(spark):
    train_df = spark.range(20_000).selectExpr(
        "if(id < 10, 'rare', concat('shop ', id % 999)) AS merchant_category",
        "'online' AS channel",
        f"bigint(id < 10) AS {LABEL}",
        *(f"0D AS {name}" for name in NUMERIC_INPUTS),
    )
    model = Trainer(train_df).fit(
        BoostingParams(n_trees=9, learning_rate=0.3, max_depth=3)
    )
    assert (
        average_precision(
            train_df.select(model.ensemble.probability(), LABEL).collect()
        )
        == 1
    )
    model_codes = {
        (name, category, code)
        for name, categories in model.category_codes.items()
        for code, category in enumerate(categories)
    }
    assert model_codes == set(
        map(tuple, category_codes(train_df, CATEGORICAL_INPUTS).collect())
    )


def test_root_splits_maximize_gain_without_approximations(spark):
    train_df = spark.range(600).selectExpr(
        *(f"double(pmod(hash(id, '{name}'), 40)) AS {name}" for name in NUMERIC_INPUTS),
        *(f"'same' AS {name}" for name in CATEGORICAL_INPUTS),
    )
    train_df = train_df.selectExpr(
        "*", f"bigint(amount + txn_count_24h + amount_zscore > 75) AS {LABEL}"
    )
    params = BoostingParams(
        n_trees=3, learning_rate=0.5, max_depth=2
    ).without_shortcuts()
    model = Trainer(train_df, params.resolution).fit(params)
    rows = train_df.collect()
    labels = np.array([row[LABEL] for row in rows])
    weights = np.where(labels, model.class_weight, 1)

    def compute_split_gain(scores, feature, threshold):
        left_mask = np.array([row[feature] <= threshold for row in rows])
        residuals = weights * (labels - scores)
        hessians = weights * scores * (1 - scores)
        l2_penalty = params.leaf_shrinkage * model.class_weight
        return sum(
            residuals[mask].sum() ** 2 / (hessians[mask].sum() + l2_penalty)
            for mask in (left_mask, ~left_mask)
        )

    for tree_index, (root, *_) in enumerate(model.ensemble.trees):
        scores = np.array(
            [reference_score(model.ensemble.trees[:tree_index], row) for row in rows]
        )
        best_gain = max(
            compute_split_gain(scores, name, threshold)
            for name in NUMERIC_INPUTS
            for threshold in range(40)
        )
        assert compute_split_gain(
            scores, root.feature, root.threshold
        ) == pytest.approx(best_gain)


def test_unseen_category_is_scored_as_null(examples):
    score = (
        Trainer(examples.train)
        .fit(BoostingParams(n_trees=9, learning_rate=0.3))
        .ensemble.probability()
    )
    seen, unseen, missing = (
        sorted(
            examples.holdout.withColumn("merchant_category", category)
            .select("transaction_id", score)
            .collect()
        )
        for category in (
            col("merchant_category"),
            lit("never seen"),
            lit(None).cast("string"),
        )
    )
    assert seen != unseen == missing


@pytest.mark.parametrize("condition", ["is_fraud = 0", "is_fraud = 1", "false"])
def test_single_class_or_empty_training_set_gives_constant_model(examples, condition):
    model = Trainer(examples.train.where(condition)).fit(SMALL_PARAMS).ensemble
    ((score,),) = examples.holdout.select(model.probability()).distinct().collect()
    assert 0 < score < 1
