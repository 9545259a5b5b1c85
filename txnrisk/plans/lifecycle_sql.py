"""DuckDB SQL reference queries for the `lifecycle` results that do not require training."""

from txnrisk.plans.shared_sql import WEEKLY_SCORES, metrics, round_for_comparison

WEEKLY_METRICS = f"SELECT * FROM {metrics(round_for_comparison(WEEKLY_SCORES))}"
