"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone.

`timestampdiff`, `date_trunc` and Python datetime literals all convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. Interval arithmetic does not, so this module uses it instead.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    datediff,
    expr,
    lit,
    pmod,
    trunc,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

NIGHT_END_HOUR = 6
WEEKLY_BATCH_PREFIX = "week_"

EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00, without time zone conversion."""
    return call_function(
        "div", _to_column(ts) - timestamp_literal(EPOCH), expr(_MICROSECOND)
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. This is the inverse of `to_micros`."""
    return add_micros(timestamp_literal(EPOCH), micros)


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to `ts`."""
    return _to_column(ts) + expr(_MICROSECOND) * micros


def floor_to(micros: Column, interval: Column | int) -> Column:
    """Round `micros` down to a multiple of `interval`, including negative (pre-1970) values."""
    return micros - pmod(micros, lit(interval))


def truncate_timestamp(ts: Column | str, interval: int) -> Column:
    """Truncate `ts` to the start of its second, minute, hour or day, given as `interval` in microseconds."""
    return from_micros(floor_to(to_micros(ts), interval))


def epoch_seconds(ts: Column | str) -> Column:
    """Return the whole seconds since 1970-01-01 00:00, rounded down."""
    return call_function("div", floor_to(to_micros(ts), SECOND), lit(SECOND))


def timestamp_literal(value: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal, or a typed null if `value` is None."""
    return (
        lit(None).cast("timestamp_ntz")
        if value is None
        else expr(f"TIMESTAMP_NTZ '{value}'")
    )


def calendar_date(ts: Column | str) -> Column:
    """Return the date part of `ts`."""
    return _to_column(ts).cast("date")


def is_night(ts: Column | str) -> Column:
    """Return 1 if the time of day is in [00:00, 06:00), otherwise 0."""
    return (F.hour(ts) < NIGHT_END_HOUR).cast("int")


def with_hour(ts: Column | str, hour: Column | str) -> Column:
    """Replace the hour of `ts`, preserving the date, minutes, seconds and microseconds."""
    return add_micros(ts, (_to_column(hour).cast("long") - F.hour(ts)) * HOUR)


def week_start(ts: Column | str) -> Column:
    """Return the date of the Monday that starts the week containing `ts`."""
    return trunc(calendar_date(ts), "week")


def weekly_batch(ts: Column | str, first_ts: Column) -> Column:
    """Return the batch name: 'week_00' for the week of `first_ts`, then 'week_01' and so on, with no yearly reset."""
    week_index = (datediff(week_start(ts), week_start(first_ts)) / 7).cast("int")
    return concat(
        lit(WEEKLY_BATCH_PREFIX),
        when(week_index < 10, "0").otherwise(""),
        week_index.cast("string"),
    )


def weeks_between(start: datetime, end: datetime) -> list[date]:
    """Return the Monday of every week from the week of `start` to the week of `end`, inclusive."""
    first_monday = start.date() - timedelta(days=start.weekday())
    return [
        first_monday + timedelta(weeks=n)
        for n in range((end.date() - first_monday).days // 7 + 1)
    ]
