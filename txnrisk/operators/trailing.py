"""Trailing window statistics per event, computed with one shuffle and in time linear in the number of events.

Spark re-aggregates a sliding frame for every row, which is quadratic for a high-volume customer. This module
computes a trailing window as the difference of two running totals instead. Totals are kept in integer cents,
so the subtraction is exact and a very large amount leaves no rounding error once it is outside the window.
The `outsized` module handles the few amounts that cannot be represented in cents.

A hot key that is too large for one task is salted by time within the hour (the salt column is `_lane`): with
30 salt buckets, bucket 0 holds the first two minutes of every hour. Window lengths are whole hours, so both
bounds of a row's window fall in its own bucket. Contributions from the other buckets are pre-aggregated per
time slot and added to the bucket as carry rows. No event is replicated, and skew is handled for a hot hour
as well as for a hot customer.

Salting by time cannot separate events with the same timestamp, such as those with date-only precision. If they
overload a bucket, their key is treated as bursty: its events are aggregated per timestamp first, and the
statistics for each timestamp are joined back to them.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lit, sequence, struct, when

from txnrisk.functions.clock import DAY, HOUR, floor_to, to_micros
from txnrisk.operators import outsized
from txnrisk.operators.skew import (
    HotKeys,
    get_hot_key_threshold,
    detect_hot_keys,
    null_safe_isin,
    salted_lookup_join,
)
from txnrisk.runtime import run_concurrently

# Divisors of the number of seconds in an hour. A hot key uses the first count that makes its buckets small enough.
SALT_COUNTS = (30, 60, 150, 400, 1200, 3600)

# A salt bucket is overloaded when it exceeds its target row count by this factor.
SALT_OVERLOAD_FACTOR = 2

# The remainder is 0 for whole-cent amounts. It preserves fractional cents to floating-point accuracy.
_CENTS_SQL = "coalesce(bigint(rint(_amount * 100)), 0)"
_REMAINDER_SQL = f"coalesce((_amount - {_CENTS_SQL} / 100) * 100, 0)"

# A single event's contribution to each running total.
TERM_EXPRESSIONS = {
    "events": "1L",
    "amounts": "bigint(_amount IS NOT NULL)",
    "cents": _CENTS_SQL,
    "squares": f"CAST({_CENTS_SQL} AS DECIMAL(19)) * {_CENTS_SQL}",
    "rest": _REMAINDER_SQL,
    "rest_squares": f"{_REMAINDER_SQL} * (2 * {_CENTS_SQL} + {_REMAINDER_SQL})",
}

_SUM_SQL = "(({cents} + {rest}) / 100)"
_TOTAL_AMOUNT_COUNT_SQL = "({amounts} + {n_outsized})"


@dataclass(frozen=True)
class WindowStatistic:
    """A SQL template in which each `{term}` is that term's total over the `length` microseconds before a row.

    If the window contains outsized amounts, `with_outsized` is used instead of `formula`. It may also reference
    `outsized.OUTSIZED_FIELDS`.
    """

    length: int
    formula: str
    with_outsized: str | None = None

    def __post_init__(self) -> None:
        if self.length <= 0 or self.length % HOUR:
            raise ValueError(
                "A trailing window must be a positive number of whole hours"
            )

    @property
    def terms(self) -> list[str]:
        return [term for term in TERM_EXPRESSIONS if f"{{{term}}}" in self.formula]


def row_count(length: int) -> WindowStatistic:
    """Count the events in the trailing window, including those with a null amount."""
    return WindowStatistic(length, "{events}")


def amount_count(length: int) -> WindowStatistic:
    """Count the non-null amounts in the trailing window."""
    return WindowStatistic(length, "{amounts}", _TOTAL_AMOUNT_COUNT_SQL)


def amount_sum(length: int) -> WindowStatistic:
    """Sum the amounts in the trailing window; 0 if there are none."""
    return WindowStatistic(length, _SUM_SQL, f"{_SUM_SQL} + {{outsized_sum}}")


def amount_mean(length: int) -> WindowStatistic:
    """Average the amounts in the trailing window; null if there are none."""
    with_outsized = f"({_SUM_SQL} + {{outsized_sum}}) / {_TOTAL_AMOUNT_COUNT_SQL}"
    return WindowStatistic(
        length, "try_divide({cents} + {rest}, {amounts} * 100)", with_outsized
    )


def amount_stddev(length: int) -> WindowStatistic:
    """Compute the sample standard deviation of amounts in the trailing window; null if there are fewer than two.

    To avoid catastrophic cancellation, the sum of squares is centered on a whole cent near the mean using exact
    arithmetic, before it is converted to a double.
    """
    center = "({cents} div {amounts})"
    remainder = "({cents} % {amounts})"
    exact_sum_sq = (
        f"{{squares}} - CAST({center} AS DECIMAL(19)) * ({{cents}} + {remainder})"
    )
    shifted_sum_sq = (
        f"double({exact_sum_sq}) + {{rest_squares}} - 2 * {center} * {{rest}}"
    )
    sum_sq_dev = f"{shifted_sum_sq} - pow({remainder} + {{rest}}, 2) / {{amounts}}"
    stddev = f"sqrt(greatest({sum_sq_dev}, 0) / ({{amounts}} - 1)) / 100"

    # Combine regular and outsized amounts: the total sum of squares is the within-group plus the between-group sum.
    mean_diff = f"({_SUM_SQL} / {{amounts}} - {{outsized_sum}} / {{n_outsized}})"
    between_groups = (
        f"{mean_diff} * sqrt({{amounts}} / {_TOTAL_AMOUNT_COUNT_SQL} * {{n_outsized}})"
    )
    regular_term = f"if({{amounts}} > 0, hypot(sqrt(greatest({sum_sq_dev}, 0)) / 100, {between_groups}), 0)"
    combined_stddev = f"hypot({regular_term}, {{outsized_spread}} * sqrt({{n_outsized}})) / sqrt({_TOTAL_AMOUNT_COUNT_SQL} - 1)"
    return WindowStatistic(
        length,
        f"CASE WHEN {{amounts}} > 1 THEN {stddev} END",
        f"CASE WHEN {_TOTAL_AMOUNT_COUNT_SQL} > 1 THEN {combined_stddev} END",
    )


def with_trailing(
    events: DataFrame,
    statistics: Mapping[str, WindowStatistic],
    key: str = "customer_id",
    time: str = "event_ts",
    amount: str = "amount",
    event_id: str = "transaction_id",
    within: Sequence[str] = (),
    has_copies: bool = True,
    source: DataFrame | None = None,
    busy: HotKeys | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add one column per statistic, computed over the same key's events with a time in `[time - length, time)`.

    Events with the same timestamp are excluded from each other's windows, and a null key has an empty window.
    Windows are also partitioned by the `within` columns, which must not be null. Rows that share an `event_id`
    (an integer) must be exact duplicates, and are counted and returned once; `has_copies=False` skips
    deduplication.

    Skew is detected by sampling. If `events` is expensive to compute, pass a cheaper, slightly larger superset
    as `source`, and any known hot keys as `busy`. `n_tasks` overrides the session's shuffle partition count.
    """
    source = events if source is None else source
    is_outsized = outsized.is_outsized(col(amount))
    profiling_jobs = [
        lambda: detect_hot_keys(source, key) if busy is None else busy,
        source.where(is_outsized).count,
    ]
    busy, n_outsized = run_concurrently(source.sparkSession, profiling_jobs)
    hot_keys = {value: size for value, size in busy.items() if value is not None}
    timestamps_df = (
        source.select(key, to_micros(time).alias("_at")).where(
            null_safe_isin(key, hot_keys)
        )
        if hot_keys
        else None
    )
    bursty_keys = _find_bursty_keys(timestamps_df, key, hot_keys) if hot_keys else {}
    salted_keys = {
        value: size for value, size in hot_keys.items() if value not in bursty_keys
    }

    events = events.drop(*statistics)
    owner = [key, *within]
    output_cols = [*events.columns, *statistics]
    events = events.withColumns(
        {"_at": to_micros(time), "_amount": when(~is_outsized, col(amount))}
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.distinct() if has_copies else df

    steps_df = None
    if n_outsized:
        outsized_df = events.where(is_outsized & col(key).isNotNull()).select(
            *owner, event_id, "_at", amount
        )
        steps_df = outsized.compute_window_steps(
            deduplicate(outsized_df),
            owner,
            amount,
            {stat.length for stat in statistics.values()},
        )

    # Duplicates are normally dropped within their salt bucket, where they sort next to each other. Enough of them
    # to overload a bucket make their key bursty (or hot, for the null key), so those are dropped before the shuffle.
    df = events.where(~null_safe_isin(key, bursty_keys)) if bursty_keys else events
    if None in busy and has_copies:
        df = df.where(f"{key} IS NOT NULL").union(
            events.where(f"{key} IS NULL").distinct()
        )
    # Salt null-key events by event ID, so that each gets its own window partition with no preceding rows.
    df = _with_slot_and_salt(df, key, salted_keys).withColumn(
        "_lane", expr(f"if({key} IS NULL, {event_id}, _lane)")
    )
    if salted_keys:
        amounts_df = deduplicate(
            events.where(null_safe_isin(key, salted_keys)).select(
                *owner, event_id, "_at", "_amount"
            )
        )
        carry_df = _build_carry_rows(
            _with_slot_and_salt(amounts_df, key, salted_keys), owner, statistics
        )
        df = df.unionByName(carry_df, allowMissingColumns=True)
    df = _with_outsized_steps(df, steps_df, key, salted_keys)
    result_df = _with_statistics(
        df, owner, statistics, event_id if has_copies else None, n_tasks
    ).select(*output_cols)

    if bursty_keys:
        bursty_df = deduplicate(events.where(null_safe_isin(key, bursty_keys)))
        stats_df = _compute_stats_per_timestamp(
            bursty_df, owner, statistics, bursty_keys, steps_df
        )
        joined_df = salted_lookup_join(
            bursty_df,
            stats_df,
            ["_at", *owner],
            "inner",
            detect_hot_keys(timestamps_df, "_at"),
        )
        result_df = result_df.union(joined_df.select(*output_cols))
    return result_df


def _get_term_expressions(
    statistics: Mapping[str, WindowStatistic], df: DataFrame
) -> dict[str, str]:
    """Return the SQL for a row's contribution to each required total. Rows with `_sums` are pre-aggregated."""
    required_terms = sorted(
        {term for stat in statistics.values() for term in stat.terms}
    )
    if "_sums" not in df.columns:
        return {term: TERM_EXPRESSIONS[term] for term in required_terms}
    return {
        term: f"coalesce(_sums.{term}, {TERM_EXPRESSIONS[term]})"
        for term in required_terms
    }


def _with_statistics(
    df: DataFrame,
    owner: Sequence[str],
    statistics: Mapping[str, WindowStatistic],
    dedup_col: str | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute the statistics per salt bucket, deduplicating on `dedup_col` if given, then drop the carry rows."""
    df = (
        df.repartition(n_tasks, *owner, "_lane")
        if n_tasks
        else df.repartition(*owner, "_lane")
    )
    if dedup_col:
        previous_id = lag(dedup_col).over(
            Window.partitionBy(*owner, "_lane").orderBy("_at", dedup_col)
        )
        df = df.withColumn("_is_copy", previous_id == col(dedup_col)).where(
            "_is_copy IS NOT TRUE"
        )

    term_offsets = {
        (term, offset)
        for stat in statistics.values()
        for term in stat.terms
        for offset in (0, stat.length)
    }
    bucket_window = f"PARTITION BY {', '.join(owner)}, _lane ORDER BY _at RANGE BETWEEN UNBOUNDED PRECEDING AND"
    totals = [
        f"sum(_{term}) OVER ({bucket_window} {offset + 1}L PRECEDING) AS _{term}_{offset}"
        for term, offset in sorted(term_offsets)
    ]
    term_exprs, has_steps = (
        _get_term_expressions(statistics, df),
        "_outsized" in df.columns,
    )
    if has_steps:
        term_exprs = {
            term: f"if(_outsized IS NULL, {sql}, NULL)"
            for term, sql in term_exprs.items()
        }
        totals.append(
            f"last(_outsized, true) OVER ({bucket_window} 1L PRECEDING) AS _step"
        )
    df = df.selectExpr(
        "*", *(f"{sql} AS _{term}" for term, sql in term_exprs.items())
    ).selectExpr("*", *totals)
    if "_is_carry" in df.columns:
        df = df.where("_is_carry IS NULL")
    return df.selectExpr(
        "*",
        *(
            f"{_build_window_expression(stat, has_steps)} AS {name}"
            for name, stat in statistics.items()
        ),
    )


def _build_window_expression(stat: WindowStatistic, has_steps: bool) -> str:
    """Render the formula, replacing each term with its running total at the window end minus that at the start."""
    totals = {
        term: f"(coalesce(_{term}_0, 0) - coalesce(_{term}_{stat.length}, 0))"
        for term in stat.terms
    }
    if not (has_steps and stat.with_outsized):
        return stat.formula.format(**totals)
    totals |= {
        name: f"_step.over_{stat.length}.{name}" for name in outsized.OUTSIZED_FIELDS
    }
    return f"if({{n_outsized}} > 0, {stat.with_outsized}, {stat.formula})".format(
        **totals
    )


def _slot_width(df: DataFrame, key: str, hot_keys: HotKeys) -> Column:
    """Return the width of each row's time slot, which is a full hour unless its key is in `hot_keys`."""
    rows_per_bucket = get_hot_key_threshold(df.sparkSession)
    keys_by_salt_count = defaultdict(list)
    for value, size in hot_keys.items():
        sufficient_counts = (
            count for count in SALT_COUNTS if size <= count * rows_per_bucket
        )
        keys_by_salt_count[next(sufficient_counts, SALT_COUNTS[-1])].append(value)
    width = lit(HOUR)
    for count, values in keys_by_salt_count.items():
        width = when(null_safe_isin(key, values), HOUR // count).otherwise(width)
    return width


def _with_slot_and_salt(df: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Add the start of each row's time slot (`_slot`) and its salt (`_lane`)."""
    slotted_df = df.withColumn(
        "_slot", floor_to(col("_at"), _slot_width(df, key, hot_keys))
    )
    return slotted_df.selectExpr("*", f"pmod(_slot, {HOUR}) AS _lane")


def _with_outsized_steps(
    df: DataFrame, steps_df: DataFrame | None, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Replicate the window steps of outsized amounts, if any, to every salt bucket of their key as carry rows."""
    if steps_df is None:
        return df
    salts = explode(
        sequence(lit(0), lit(HOUR - 1), _slot_width(steps_df, key, hot_keys))
    )
    replicated_df = steps_df.select(
        "*", salts.alias("_lane"), lit(True).alias("_is_carry")
    )
    return df.unionByName(replicated_df, allowMissingColumns=True)


def _find_bursty_keys(timestamps_df: DataFrame, key: str, hot_keys: HotKeys) -> HotKeys:
    """Return the hot keys whose events cluster at a few times within the hour and overload a salt bucket."""
    buckets_df = _with_slot_and_salt(timestamps_df, key, hot_keys).select(
        struct(key, "_lane").alias("lane")
    )
    max_rows = SALT_OVERLOAD_FACTOR * get_hot_key_threshold(timestamps_df.sparkSession)
    return {
        bucket[key]: hot_keys[bucket[key]]
        for bucket, size in detect_hot_keys(buckets_df, "lane").items()
        if size > max_rows
    }


def _compute_stats_per_timestamp(
    events: DataFrame,
    owner: Sequence[str],
    statistics: Mapping[str, WindowStatistic],
    hot_keys: HotKeys,
    steps_df: DataFrame | None,
) -> DataFrame:
    """Return one row of statistics per `owner` key and timestamp. `events` must already be deduplicated."""
    sums_sql = ", ".join(
        f"sum({sql}) AS {term}"
        for term, sql in _get_term_expressions(statistics, events).items()
    )
    aggregated_df = events.groupBy(*owner, "_at").agg(
        expr(f"struct({sums_sql}) AS _sums"), expr("0D AS _amount")
    )
    aggregated_df = _with_slot_and_salt(aggregated_df, owner[0], hot_keys)
    df = aggregated_df.unionByName(
        _build_carry_rows(aggregated_df, owner, statistics), allowMissingColumns=True
    )
    df = _with_outsized_steps(df, steps_df, owner[0], hot_keys)
    return _with_statistics(df, owner, statistics).select("_at", *owner, *statistics)


def _build_carry_rows(
    df: DataFrame, owner: Sequence[str], statistics: Mapping[str, WindowStatistic]
) -> DataFrame:
    """Build a carry row just before each slot in which a window starts or ends.

    It holds the totals that the key's other salt buckets have accumulated since this bucket's previous carry row.
    A key has at most one slot per second regardless of its event count, and slots are summed separately per day.
    """
    terms = _get_term_expressions(statistics, df)
    offsets = {0, *(stat.length for stat in statistics.values())}
    slots_df = (
        df.groupBy(*owner, "_slot")
        .agg(*(expr(f"sum({sql}) AS {term}") for term, sql in terms.items()))
        .withColumn("_age", explode(lit(sorted(offsets))))
        .groupBy(*owner, expr("_slot - _age AS _slot"))
        .agg(*(expr(f"sum(if(_age = 0, {term}, 0)) AS {term}") for term in terms))
        .withColumn("_day", floor_to(col("_slot"), DAY))
    )
    partition_clause = f"PARTITION BY {', '.join(owner)}"
    prior_days_window = f"{partition_clause} ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    daily_df = slots_df.groupBy(*owner, "_day").agg(
        *(F.sum(term).alias(f"{term}_of_day") for term in terms)
    )
    # Each day's opening balance row holds the total of all prior days. Its slot is null, so it sorts first.
    opening_df = daily_df.selectExpr(
        *owner,
        "_day",
        *(f"sum({t}_of_day) OVER ({prior_days_window}) AS {t}" for t in terms),
    )
    intraday_window = (
        f"{partition_clause}, _day ORDER BY _slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    running_df = slots_df.unionByName(opening_df, allowMissingColumns=True).selectExpr(
        *owner,
        "_slot - 1 AS _at",
        f"pmod(_slot, {HOUR}) AS _lane",
        *(
            f"coalesce(sum({term}) OVER ({intraday_window} 1 PRECEDING), 0) AS {term}_before"
            for term in terms
        ),
        *(
            f"sum({term}) OVER ({intraday_window} CURRENT ROW) AS {term}_after"
            for term in terms
        ),
    )
    running_df = running_df.where("_at IS NOT NULL")
    carry_exprs = [
        f"{term}_before - lag({term}_after, 1, 0) OVER ({partition_clause}, _lane ORDER BY _at) AS {term}"
        for term in terms
    ]
    return running_df.selectExpr(
        *owner,
        "_lane",
        "_at",
        f"struct({', '.join(carry_exprs)}) AS _sums",
        "true AS _is_carry",
    )
