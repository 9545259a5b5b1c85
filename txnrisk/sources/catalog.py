"""Publish stored tables to the catalog for SQL users and dashboards, without downtime.

Each table is exposed as a view over a versioned external table (`name__v1`, `name__v2`, ...) whose partitions point
to the data directories. Every change becomes visible through a single catalog statement, so it is atomic for readers:

- Adding partitions or relocating a single one alters the external table in place, at a cost independent of its size.
- Any other change, including new columns, builds the next external table and then switches the view to it.

Finally, a fingerprint of the contents is saved as a table property. A missing or mismatched fingerprint indicates an
interrupted job, and the next `publish` repairs the table.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

CONTENTS_PROPERTY = "txnrisk.contents"
FOLDER_NUMBER = "folder_number"
# A query may have resolved the view just before a switch, so recent external table versions are retained.
RETAINED_VERSIONS = 3
# Spark sends at most this many new partitions to the catalog in one call.
PARTITIONS_PER_CALL = 100


@dataclass(frozen=True)
class TableContents:
    """The table metadata to publish: column types by name, and data directories by partition value.

    An unpartitioned table has at most one directory, keyed by the empty string. `root` is an empty directory.
    """

    columns: Mapping[str, str]
    root: str
    partition_column: str | None
    folders: Mapping[str, Sequence[str]]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def selection(self) -> str:
        """The view's select list. Restores the empty-string partition value, which the catalog stores as null."""
        coalesced_col = self.partition_column if "" in self.folders else None
        return ", ".join(
            f"nvl({name}, '') AS {name}" if name == coalesced_col else f"`{name}`"
            for name in self.columns
        )

    @property
    def partitions(self) -> dict[str, str]:
        """A mapping from each directory's `PARTITION` clause to its `LOCATION` clause."""
        return {
            f"PARTITION ({self.partition_column} = {_sql_literal(value)}, {FOLDER_NUMBER} = {index})": _location_clause(
                path
            )
            for value, paths in sorted(self.folders.items())
            for index, path in enumerate(paths)
        }

    @property
    def stamp(self) -> str:
        return hashlib.sha256(
            repr((self.schema, self.root, self.partitions)).encode()
        ).hexdigest()


class CatalogTable:
    """A catalog view backed by versioned external tables."""

    def __init__(self, spark: SparkSession, database: str, name: str):
        self._spark = spark
        self._database = database
        self._name = name
        self.sql_name = f"{database}.{name}"

    def publish(
        self, contents: TableContents, previous: TableContents | None = None
    ) -> None:
        """Publish `contents` unless the view is up to date. Passing `previous` may allow an in-place update."""
        versions = self._versions()
        table_type = self._kind(has_versions=bool(versions))
        fingerprint = self._stamp(versions[-1]) if table_type == "VIEW" else None
        if fingerprint == contents.stamp:
            return
        if (
            previous
            and fingerprint == previous.stamp
            and (alter_action := _get_alter_action(previous, contents))
        ):
            self._spark.sql(f"ALTER TABLE {self._version(versions[-1])} {alter_action}")
        else:
            versions.append(max(versions, default=0) + 1)
            self._build(self._version(versions[-1]), contents)
            self._switch(
                table_type,
                f"SELECT {contents.selection} FROM {self._version(versions[-1])}",
            )
        self._spark.sql(
            f"ALTER TABLE {self._version(versions[-1])} SET TBLPROPERTIES ('{CONTENTS_PROPERTY}' = '{contents.stamp}')"
        )
        for expired_version in versions[:-RETAINED_VERSIONS]:
            if (
                self._spark.catalog.getTable(self._version(expired_version)).tableType
                == "EXTERNAL"
            ):
                self._spark.sql(f"DROP TABLE {self._version(expired_version)}")

    def _version(self, version: int) -> str:
        return f"{self.sql_name}__v{version}"

    def _versions(self) -> list[int]:
        tables = self._spark.sql(
            f"SHOW TABLES IN {self._database} LIKE '{self._name}__v*'"
        ).collect()
        matches = (
            re.fullmatch(rf"{self._name}__v(\d+)", table.tableName, re.IGNORECASE)
            for table in tables
        )
        return sorted(int(match[1]) for match in matches if match)

    def _stamp(self, version: int) -> str | None:
        return dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self._version(version)}").collect()
        ).get(CONTENTS_PROPERTY)

    def _kind(self, has_versions: bool) -> str | None:
        """Return the table type of the existing catalog entry, or None if there is none.

        Raise ValueError unless it is safe to replace: our own view, or an external table, which owns no data.
        """
        if not self._spark.catalog.tableExists(self.sql_name):
            return None
        table_type = self._spark.catalog.getTable(self.sql_name).tableType
        if table_type != "EXTERNAL" and not (table_type == "VIEW" and has_versions):
            raise ValueError(
                f"{self.sql_name} is not an external table, so replacing it would delete what it holds"
            )
        return table_type

    def _build(self, table_name: str, contents: TableContents) -> None:
        if contents.partition_column is None:
            (path,) = contents.folders.get("", [contents.root])
            self._spark.sql(
                f"CREATE TABLE {table_name} ({contents.schema}) USING parquet {_location_clause(path)}"
            )
            return
        self._spark.sql(
            f"""CREATE TABLE {table_name} ({contents.schema}, {FOLDER_NUMBER} int) USING parquet
            PARTITIONED BY ({contents.partition_column}, {FOLDER_NUMBER}) {_location_clause(contents.root)}"""
        )
        if contents.folders:
            self._spark.sql(
                f"ALTER TABLE {table_name} {_add_partitions_clause(contents.partitions)}"
            )

    def _switch(self, table_type: str | None, query: str) -> None:
        if table_type == "EXTERNAL":
            # No statement converts a table to a view, so this is the only case where the name is briefly unavailable.
            self._spark.sql(f"DROP TABLE {self.sql_name}")
        # CREATE OR REPLACE would drop the view first.
        self._spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {self.sql_name} AS {query}"
        )


def _get_alter_action(previous: TableContents, target: TableContents) -> str | None:
    """Return a single `ALTER TABLE` action that turns `previous` into `target`, or None if there is none."""
    if not target.partition_column or (previous.schema, previous.selection) != (
        target.schema,
        target.selection,
    ):
        return None
    old, new = previous.partitions, target.partitions
    changed = {
        partition: location
        for partition, location in new.items()
        if old.get(partition) != location
    }
    if not changed or not old.keys() <= new.keys():
        return None
    if old.keys().isdisjoint(changed) and len(changed) <= PARTITIONS_PER_CALL:
        return _add_partitions_clause(changed)
    return (
        " SET ".join(*changed.items())
        if len(changed) == 1 and "" not in target.folders
        else None
    )


def _add_partitions_clause(partitions: Mapping[str, str]) -> str:
    return " ".join(["ADD", *map(" ".join, partitions.items())])


def _location_clause(path: str) -> str:
    return f"LOCATION {_sql_literal(path)}"


def _sql_literal(value: str) -> str:
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" if value else "NULL"
    )
