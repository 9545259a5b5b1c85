"""Feature tables with primary key validation and point-in-time lookups."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count

from txnrisk.functions.statistics import count_true
from txnrisk.operators.asof import asof_join, single_version_join
from txnrisk.operators.revisions import get_latest_per_key
from txnrisk.operators.skew import HotKeys
from txnrisk.sources.layout import FEATURES
from txnrisk.sources.tables import Namespace, Partitions, Table, TableSpec


@dataclass(frozen=True)
class FeatureLookup:
    """A feature table and the join key used to look up its features."""

    table: str
    key: str


TRANSACTION_LOOKUPS = (FeatureLookup(FEATURES.name, "transaction_id"),)


def check_primary_key(
    rows: DataFrame, primary_key: Sequence[str], unique_by: Sequence[str]
) -> None:
    """Raise ValueError with a sample key if `primary_key` contains nulls or `unique_by` contains duplicates."""
    has_null = count_true(col(name).isNull() for name in primary_key) > 0
    is_invalid = (count("*") > 1) | bool_or(has_null)
    violation = (
        rows.groupBy(*unique_by)
        .agg(is_invalid.alias("faulty"))
        .where("faulty")
        .orderBy(*unique_by)
        .first()
    )
    if violation is not None:
        raise ValueError(
            f"The primary key {tuple(primary_key)} is null or repeated, for example in {violation}"
        )


def key_properties(spec: TableSpec, time_key: str) -> dict[str, Any]:
    """Return a feature table's key metadata. The primary key is the row key plus the time key."""
    primary_key = list(dict.fromkeys([*spec.key, time_key]))
    return {
        "primary_key": primary_key,
        "unique_by": list(spec.key),
        "time_key": time_key,
    }


def publish(
    table: Table,
    rows: DataFrame,
    time_key: str,
    description: str,
    arranged: bool = False,
) -> None:
    """Overwrite a feature table and record its keys and description.

    The primary key is validated before the table is modified. The rows are staged first, so they are computed once.
    See `Table.replace` for `arranged`.
    """
    properties = key_properties(table.spec, time_key)
    validate = partial(
        check_primary_key,
        primary_key=properties["primary_key"],
        unique_by=properties["unique_by"],
    )
    table.replace(rows, validate, arranged, **properties, description=description)


def newest_rows(table: Table, partitions: Partitions | None = None) -> DataFrame:
    """Return the latest row per key, skipping deduplication if the table's key is known to be unique."""
    properties = table.current().properties
    if properties["unique_by"] == list(table.spec.key):
        return table.read(partitions)
    latest_df = get_latest_per_key(
        table.read(), table.spec.key, [properties["time_key"]]
    )
    return (
        latest_df
        if partitions is None
        else latest_df.where(table.spec.partition().isin(list(partitions)))
    )


def lookup_features(
    namespace: Namespace,
    rows: DataFrame,
    time_col: str,
    lookups: Sequence[FeatureLookup] = TRANSACTION_LOOKUPS,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Join the published features as of each row's `time_col`. Unmatched rows get null features."""
    for lookup in lookups:
        table = namespace.table(TableSpec(lookup.table))
        properties = table.current().properties
        join_fn = (
            single_version_join
            if properties["unique_by"] == [lookup.key]
            else asof_join
        )
        rows = join_fn(
            rows, table.read(), lookup.key, time_col, properties["time_key"], busy
        )
    return rows
