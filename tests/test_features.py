"""Test point-in-time features: window boundaries, exact arithmetic, and independence from partitioning."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from txnrisk.columns import MODEL_INPUTS
from txnrisk.functions.clock import MINUTE
from txnrisk.operators.features import (
    compute_current_customer_features,
    with_features,
    with_weekly_batch,
    with_weekly_spending,
)
from txnrisk.operators.skew import DEFAULT_HOT_KEY_ROWS
from txnrisk.operators.trailing import row_count
from txnrisk.runtime import create_local_df
from txnrisk.sources.inputs import SCHEMAS

COMPUTED_COLUMNS = [
    "transaction_id",
    "txn_count_1h",
    "txn_count_24h",
    "amount_sum_24h",
    "amount_zscore",
    "is_night",
]


def transactions(spark, events):
    """Build a DataFrame from (customer_id, event_ts, amount) tuples, with transaction ids starting at 0."""
    rows = [
        {
            "transaction_id": n,
            "customer_id": customer_id,
            "event_ts": datetime.fromisoformat(str(event_ts)),
            "amount": amount,
        }
        for n, (customer_id, event_ts, amount) in enumerate(events)
    ]
    return create_local_df(spark, rows, SCHEMAS["card_transactions"])


def brute_force_features(events):
    for n, (customer_id, event_ts, amount) in enumerate(events):
        prior_events = [
            (event_ts - t, a)
            for c, t, a in events
            if c is not None and c == customer_id and t < event_ts
        ]
        amounts_1h, amounts_24h, amounts_7d = (
            [a for age, a in prior_events if age <= timedelta(hours=h)]
            for h in (1, 24, 168)
        )
        amounts_7d = [a for a in amounts_7d if a is not None]
        stddev = max(statistics.stdev(amounts_7d), 1) if len(amounts_7d) > 1 else 1
        zscore = (
            (amount - statistics.mean(amounts_7d)) / stddev
            if amounts_7d and amount is not None
            else 0.0
        )
        yield n, len(amounts_1h), len(amounts_24h), float(
            sum(a or 0 for a in amounts_24h)
        ), zscore, int(event_ts.hour < 6)


def test_features_use_only_prior_transactions(spark):
    events = [
        (1, "2025-01-01 10:00", 100.0),
        (1, "2025-01-01 11:00", 50.0),
        (1, "2025-01-02 09:00", 25.0),
    ]
    features_df = with_features(transactions(spark, events))
    assert set(MODEL_INPUTS) <= set(features_df.columns)
    expected = [
        (0, 0, 0, 0.0, 0.0, 0),
        (1, 1, 1, 100.0, -50.0, 0),
        (2, 0, 2, 150.0, -(2**0.5), 0),
    ]
    assert_same_rows(features_df.select(COMPUTED_COLUMNS).collect(), expected)


@pytest.mark.parametrize("busy", [{}, {7: 1, 9: 10**12}], ids=["whole", "in lanes"])
def test_window_boundaries(spark, busy):
    cases = [
        ((7, "2025-03-03 05:00:00", 10.0), (0, 0, 0.0, 0.0, 1)),
        ((7, "2025-03-03 05:00:00", 10.0), (0, 0, 0.0, 0.0, 1)),
        ((7, "2025-03-03 06:00:00", 13.0), (2, 2, 20.0, 3.0, 0)),
        ((7, "2025-03-03 06:00:01", 11.0), (1, 3, 33.0, 0.0, 0)),
        ((8, "2025-03-03 05:59:59", 99.0), (0, 0, 0.0, 0.0, 1)),
        ((7, "2025-03-10 06:00:01", 20.0), (0, 0, 0.0, 9.0, 0)),
        ((9, "2025-03-03 12:00:00.2", 5.0), (0, 0, 0.0, 0.0, 0)),
        ((9, "2025-03-03 12:00:00.7", 8.0), (1, 1, 5.0, 3.0, 0)),
    ]
    features_df = with_features(
        transactions(spark, [event for event, _ in cases]), busy=busy
    )
    assert_same_rows(
        features_df.select(COMPUTED_COLUMNS).collect(),
        [(n, *values) for n, (_, values) in enumerate(cases)],
    )


times = st.builds(
    lambda hours, seconds, micros: datetime(1969, 12, 28)
    + timedelta(0, seconds, micros, hours=hours),
    st.sampled_from([0, 1, 2, 24, 25, 100, 168, 169, 192]),
    st.sampled_from([0, 0, 1, 119, 120, 1800, 3599]),
    st.sampled_from([0, 0, 1, -1]),
)
amounts = (
    st.none()
    | st.integers(-10_000, 30_000_000).map(lambda cents: cents / 100)
    | st.floats(-50, 50)
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    events=st.lists(
        st.tuples(st.sampled_from([1, 1, 2, None]), times, amounts),
        min_size=30,
        max_size=80,
    ),
    busy=st.dictionaries(
        st.sampled_from([1, 2, None]),
        st.integers(1, 4000).map(lambda n: n * DEFAULT_HOT_KEY_ROWS),
    ),
)
def test_features_match_brute_force_with_hot_keys_and_duplicates(spark, events, busy):
    df = transactions(spark, events)
    duplicated_df = df.union(df.where("transaction_id < 10"))
    assert_same_rows(
        with_features(duplicated_df, busy=busy).select(COMPUTED_COLUMNS).collect(),
        brute_force_features(events),
    )


@pytest.mark.parametrize("has_copies", [True, False])
@pytest.mark.usefixtures("every_key_busy")
def test_features_match_brute_force_with_skewed_timestamps(spark, has_copies):
    start = datetime(2025, 1, 1)
    rng = random.Random(7)
    midnight_events = [
        (rng.choice([1, 1, None]), start + timedelta(days=rng.randrange(9)))
        for _ in range(500)
    ]
    uniform_events = [
        (rng.choice([1, 2]), start + timedelta(seconds=rng.randrange(800_000)))
        for _ in range(200)
    ]
    events = [
        (*event, rng.choice([None, rng.randrange(9_000) / 100]))
        for event in midnight_events + uniform_events
    ]
    events.append((1, start - timedelta(days=3), 4e13))
    df = transactions(spark, events)
    features_df = with_features(
        df.union(df) if has_copies else df, has_copies=has_copies
    )
    assert_same_rows(
        features_df.select(COMPUTED_COLUMNS).collect(), brute_force_features(events)
    )


@pytest.mark.parametrize("huge", [9e11 + 0.01, 1e15, 1e40])
@pytest.mark.usefixtures("every_key_busy")
def test_huge_amount_does_not_affect_stats_after_seven_days(spark, huge):
    later_events = [
        (1, datetime(2025, 1, 9) + timedelta(minutes=7 * n), 0.1) for n in range(40)
    ]
    spending_df = with_weekly_spending(
        transactions(spark, [(1, "2025-01-01", huge), *later_events])
    )
    last_row = spending_df.where("transaction_id = 40").first()
    assert (last_row.n_amounts_7d, last_row.amount_mean_7d, last_row.amount_std_7d) == (
        39,
        0.1,
        0.0,
    )


@pytest.mark.parametrize("busy", [{}, {0: 1, 1: 1, 2: 1}], ids=["whole", "in lanes"])
def test_amounts_not_representable_in_cents_affect_only_their_window(spark, busy):
    cases = [
        (1e22, [2e13, 10.0, 20.0]),
        (1e160, [30.0, 10.0, 20.0]),
        (9e12 + 0.004, [0.001, 0.002, 0.004]),
    ]
    events = [
        (
            customer_id,
            datetime(2025, 1, 1) + timedelta(days=day, minutes=5 * day),
            amount,
        )
        for customer_id, (expired_amount, window_amounts) in enumerate(cases)
        for day, amount in zip(
            [0, 30, 31, 32, 33], [expired_amount, *window_amounts, None]
        )
    ]
    start = datetime(2025, 6, 1)
    epsilon = timedelta(microseconds=1)
    events += [(0, start, 3e13), (0, start, -5e13), (0, start + epsilon, 1.0)]
    events += [
        (0, start + timedelta(days) + offset, 2.0)
        for days in (1, 7)
        for offset in (timedelta(0), epsilon)
    ]
    df = transactions(spark, events)
    assert_same_rows(
        with_features(df.union(df), busy=busy).select(COMPUTED_COLUMNS).collect(),
        brute_force_features(events),
    )
    window_end_rows = (
        with_weekly_spending(df)
        .where("amount IS NULL")
        .orderBy("customer_id")
        .collect()
    )
    assert [row.amount_std_7d for row in window_end_rows] == pytest.approx(
        [statistics.stdev(window_amounts) for _, window_amounts in cases]
    )


def test_stddev_is_numerically_stable_for_large_nearly_equal_amounts(spark):
    events = [(1, f"2025-01-0{day}", 5e9 + day / 100) for day in (1, 2, 3, 4)]
    last_row = (
        with_weekly_spending(transactions(spark, events))
        .where("transaction_id = 3")
        .first()
    )
    assert last_row.amount_std_7d == pytest.approx(0.01, rel=1e-12)


def test_windows_must_be_whole_hours():
    with pytest.raises(ValueError, match="whole hours"):
        row_count(90 * MINUTE)


def test_weekly_batch_numbering_continues_across_year_boundary(spark):
    timestamps = [
        "2025-12-24",
        "2025-12-28 23:59:59.999999",
        "2025-12-29",
        "2026-01-05",
        "2028-01-03",
    ]
    batched_df = with_weekly_batch(
        transactions(spark, [(1, ts, 1.0) for ts in timestamps])
    ).orderBy("event_ts")
    assert [row.batch for row in batched_df.collect()] == [
        "week_00",
        "week_00",
        "week_01",
        "week_02",
        "week_106",
    ]


def test_customer_features_match_transaction_features_at_midnight(spark):
    events = [
        (1, "2025-01-07 23:59", 1.0),
        (1, "2025-01-08 00:00", 2.0),
        (1, "2025-01-08 23:00", None),
    ]
    customer_row = compute_current_customer_features(
        transactions(spark, events)
    ).first()
    transaction_row = (
        with_features(transactions(spark, [*events, (1, customer_row.as_of, 5.0)]))
        .where("amount = 5")
        .first()
    )
    velocity_columns = ["txn_count_1h", "txn_count_24h", "amount_sum_24h"]
    assert (
        [customer_row[name] for name in velocity_columns]
        == [transaction_row[name] for name in velocity_columns]
        == [1, 2, 2.0]
    )
