"""Check that approximate queries stay within their documented error bounds, compared with exact results."""

import numpy as np
import pytest

from tests.compare import run_sql
from txnrisk.columns import MONITORED_NUMERIC_COLUMNS, SCORE
from txnrisk.plans import datasets, drift, drift_sql, monitoring, shared_sql


@pytest.fixture(params=["largest_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_values_by_batch(data_dir, column):
    """Return the non-null values of a prediction log column, grouped by batch."""
    sql = f"SELECT batch, list({column}) FILTER ({column} IS NOT NULL) FROM prediction_log GROUP BY batch"
    return {batch: np.array(values or []) for batch, values in run_sql(sql, data_dir)}


def is_approx_quantile(estimate, values, quantile, rank_error=0.001):
    if not len(values):
        return estimate is None
    n_below = (values < estimate).sum()
    n_at_or_below = (values <= estimate).sum()
    return (
        n_below <= (quantile + rank_error) * len(values) + 1
        and n_at_or_below >= (quantile - rank_error) * len(values) - 1
    )


def assert_rows_close(tolerance, actual, expected):
    assert sorted(map(tuple, actual)) == [
        pytest.approx(row, abs=tolerance) for row in sorted(expected)
    ]


def test_ks_distance(spark, data_dir):
    exact = run_sql(f"SELECT * EXCLUDE (p_value) FROM ({drift_sql.KS_TESTS})", data_dir)
    assert_rows_close(0.002, drift.approx_ks(spark, data_dir).collect(), exact)


def test_psi_is_exact_given_approximate_bin_edges(spark, data_dir):
    values = {
        name: collect_values_by_batch(data_dir, name)
        for name in MONITORED_NUMERIC_COLUMNS
    }
    rows = drift.approx_psi(spark, data_dir).collect()
    batches = sorted(values[SCORE])
    assert sorted(row[:2] for row in rows) == sorted(
        (batch, name) for batch in batches[1:] for name in values
    )
    for row in rows:
        samples = values[row.feature][batches[0]], values[row.feature][row.batch]
        assert row.n_current == len(samples[1])
        assert all(
            is_approx_quantile(row.edges and row.edges[k - 1], samples[0], k / 10)
            for k in range(1, 10)
        )
        if not all(map(len, samples)):
            assert row.psi is None
            continue
        baseline, current = (
            np.bincount(np.digitize(sample, row.edges), minlength=10) / len(sample)
            for sample in samples
        )
        baseline = np.maximum(baseline, 1e-6)
        current = np.maximum(current, 1e-6)
        assert row.psi == pytest.approx(
            (current - baseline) @ np.log(current / baseline)
        )


def test_batch_profile(spark, data_dir):
    ids, customers, scores = (
        collect_values_by_batch(data_dir, name)
        for name in ("transaction_id", "customer_id", SCORE)
    )
    rows = monitoring.approx_batch_profile(spark, data_dir).collect()
    assert {row.batch: row.n_rows for row in rows} == {
        batch: len(batch_ids) for batch, batch_ids in ids.items()
    }
    for row in rows:
        assert row.n_customers == pytest.approx(
            len(set(customers[row.batch])), rel=0.05, abs=2
        )
        assert all(
            is_approx_quantile(row[f"score_p{p}"], scores[row.batch], p / 100)
            for p in (50, 95, 99)
        )


def test_split_cutoff(spark, data_dir):
    labelled_rows = run_sql(
        f"SELECT event_ts FROM {shared_sql.HISTORY} WHERE is_fraud IS NOT NULL",
        data_dir,
    )
    timestamps = np.array([ts for (ts,) in labelled_rows])
    (row,) = datasets.approx_split_cutoff(spark, data_dir).collect()
    assert is_approx_quantile(row.cutoff_ts, timestamps, 0.8)
    assert row.cutoff_ts is None or row.cutoff_ts in timestamps
    n_train = (timestamps <= row.cutoff_ts).sum()
    assert (row.n_labelled, row.n_train, row.n_holdout) == (
        len(timestamps),
        n_train,
        len(timestamps) - n_train,
    )
