"""Tests for running totals, ranks, exact quantiles and the time-based split against in-memory references."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows
from txnrisk.operators.quantiles import compute_exact_edges
from txnrisk.operators.running import with_running_totals
from txnrisk.operators.split import find_time_split, with_split
from txnrisk.runtime import create_local_df


def make_events_df(spark, keys):
    rows = [
        {"event_ts": event_ts, "transaction_id": transaction_id}
        for event_ts, transaction_id in keys
    ]
    return create_local_df(spark, rows, "event_ts timestamp_ntz, transaction_id long")


@pytest.mark.parametrize("sign", [1, -1], ids=["ascending", "descending"])
def test_grouped_and_global_running_totals(spark, sign):
    rng = random.Random(1)
    values = [-1e300, 0.0, 1e-300, *(rng.gauss(0, 1) for _ in range(200))]
    rows = [
        {"g": g, "v": v, "a": rng.randrange(5), "b": 1}
        for g in ("x", "y", None)
        for v in rng.sample(values, 150)
    ]
    counts_df = create_local_df(spark, rows, "g string, v double, a long, b long")
    result_df = with_running_totals(
        counts_df, "v", {"a": ["g"], "b": []}, descending=sign < 0
    )

    def expected_totals(row, weight_col, group_rows):
        preceding_sum = sum(
            other[weight_col]
            for other in group_rows
            if sign * other["v"] < sign * row["v"]
        )
        tied_sum = sum(
            other[weight_col] for other in group_rows if other["v"] == row["v"]
        )
        return (
            preceding_sum,
            preceding_sum + tied_sum,
            sum(other[weight_col] for other in group_rows),
        )

    expected = [
        (
            row["g"],
            row["v"],
            *expected_totals(row, "a", [r for r in rows if r["g"] == row["g"]]),
            *expected_totals(row, "b", rows),
        )
        for row in rows
    ]
    output_cols = [
        f"{weight_col}_{suffix}"
        for weight_col in "ab"
        for suffix in ("before", "running", "total")
    ]
    assert_same_rows(result_df.select("g", "v", *output_cols).collect(), expected)


def test_exact_edges_match_numpy_quantiles(spark):
    rng = random.Random(2)
    samples = {
        size: [round(rng.expovariate(0.1), rng.choice([0, 2])) for _ in range(size)]
        for size in (1, 2, 11, 997)
    }
    rows = [
        {"size": size, "x": x}
        for size, sample in samples.items()
        for x in [*sample, None]
    ]
    edges_df = compute_exact_edges(
        create_local_df(spark, [*rows, {"size": 0}], "size int, x double"),
        ["x"],
        ["size"],
    )
    assert {row.size: row.edges for row in edges_df.collect()} == {
        size: pytest.approx(list(np.quantile(sample, np.arange(1, 10) / 10)))
        for size, sample in samples.items()
    }


@pytest.mark.parametrize("n_rows, n_train", [(10, 8), (3, 2), (1, 0), (0, 0)])
def test_split_sizes(spark, n_rows, n_train):
    events_df = make_events_df(
        spark, [(datetime(2025, 1, 1 + n), n) for n in range(n_rows)]
    )
    split = find_time_split(events_df)
    assert (split.n_train, split.n_holdout) == (n_train, n_rows - n_train)
    assert (
        events_df.where(split.is_train).count()
        == with_split(events_df).where("split = 'train'").count()
        == n_train
    )


@pytest.mark.parametrize("at_one_instant", [0, 400])
def test_split_finds_exact_boundary_within_dense_day_or_tied_timestamps(
    spark, at_one_instant
):
    rng = random.Random(3)
    start = datetime(1969, 12, 31)
    timestamps = [
        start + timedelta(seconds=rng.uniform(0, 200_000)) for _ in range(300)
    ]
    timestamps += [start + timedelta(seconds=150_000)] * at_one_instant
    keys = list(zip(timestamps, rng.sample(range(-(2**61), 2**61), len(timestamps))))
    events_df = make_events_df(spark, keys)
    expected_train_keys = sorted(keys)[: len(keys) * 4 // 5]
    assert_same_rows(
        events_df.where(find_time_split(events_df, max_sorted=3).is_train).collect(),
        expected_train_keys,
    )
    ranked_df = with_split(events_df).where("split = 'train'").drop("split")
    assert_same_rows(
        ranked_df.collect(),
        [(*key, rank) for rank, key in enumerate(expected_train_keys, start=1)],
    )
