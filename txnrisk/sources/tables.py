"""Named Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are durable. Instead, an update writes new
directories and then swaps a single pointer file, which lists the directories of each partition. If a job fails before
committing, the previous pointer stays current. Reads are plain Parquet scans, and existing DataFrames stay valid
because nothing is deleted unless a job calls `Namespace.reclaim`. Each table supports one writer at a time.
"""

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from itertools import chain
from typing import Any, TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, collect_set, lit, struct

from txnrisk.functions.clock import week_start
from txnrisk.operators.bloom import join_with_keys
from txnrisk.operators.revisions import filter_by_keys
from txnrisk.runtime import (
    collect_small,
    create_local_df,
    materialize_with_stats,
    scratch_path,
    compute_task_count,
)
from txnrisk.sources.catalog import TableContents, CatalogTable
from txnrisk.sources.files import Folder

T = TypeVar("T")

# Week start dates (Mondays) for a weekly table, otherwise partition values. A mapping gives each a SQL predicate.
Partitions = Collection[date | str] | Mapping[date | str, str]

DEFAULT_NAMESPACE = "fraud"
WEEK_PARTITION_COLUMN = "event_week"
POINTER_FILE = "_current.json"
REVISION = "revision"
# A partition with this many directories is compacted into one the next time rows are added to it.
MAX_FOLDERS = 16
# Parquet page size in rows for sorted tables, which sets the granularity of data skipping.
PAGE_ROWS = 500
# A full-size task that writes to more partitions than this would produce small files.
MAX_PARTITIONS_PER_TASK = 60
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Job steps run concurrently, so a step opening a table must not publish a pointer that another step is replacing.
_publish_lock = threading.Lock()


@dataclass(frozen=True)
class TableSpec:
    """A table's name and layout.

    `key` is the upsert key. `weekly_by` partitions the table by the week of a time column, and `partition_by`
    by a string column whose values are valid in directory names. None of these columns may be null.
    `sorted_by` sorts each file by that column, so selective filters on it can skip most of the data.
    """

    name: str
    key: tuple[str, ...] = ()
    weekly_by: str | None = None
    partition_by: str | None = None
    sorted_by: str | None = None

    @property
    def partition_column(self) -> str | None:
        return WEEK_PARTITION_COLUMN if self.weekly_by else self.partition_by

    def partition(self) -> Column:
        """Return the expression for a row's partition value, which is the empty string if unpartitioned."""
        if self.weekly_by:
            return week_start(self.weekly_by)
        return col(self.partition_by) if self.partition_by else lit("")


@dataclass(frozen=True)
class Pointer:
    """A table snapshot: column types by name and directories by partition. `number` is the table version."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_note(cls, note: dict) -> "Pointer":
        """Build a pointer from parsed JSON, where a partition may map to a single path instead of a list."""
        folders = {
            value: [paths] if isinstance(paths, str) else paths
            for value, paths in note["folders"].items()
        }
        return cls(**note | {"folders": folders})

    def only(self, predicate: Callable[[str, str], bool]) -> "Pointer":
        """Return a pointer to the directories whose partition value and path satisfy `predicate`."""
        matched = {
            value: [path for path in paths if predicate(value, path)]
            for value, paths in self.folders.items()
        }
        return replace(
            self, folders={value: paths for value, paths in matched.items() if paths}
        )

    def within(self, partitions: Partitions | None) -> "Pointer":
        """Return a pointer pruned to the given partitions, or covering all of them if None."""
        selected = self.folders if partitions is None else set(map(str, partitions))
        return self.only(lambda value, _: value in selected)

    def crowded(self, partitions: Partitions) -> set[str]:
        """Return the given partitions that have reached `MAX_FOLDERS` and need compaction."""
        return {
            value
            for value, paths in self.within(partitions).folders.items()
            if len(paths) >= MAX_FOLDERS
        }


class Namespace:
    """A directory of tables, created if missing. If `database` is set, the tables are registered there for SQL."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.database = database
        self.folder = Folder(spark, location)
        self.folder.create()
        self._own_revisions: list[tuple[Table, str]] = []
        if database:
            _create_database(spark, database)

    @classmethod
    def named(
        cls, spark: SparkSession, database: str = DEFAULT_NAMESPACE
    ) -> "Namespace":
        """Return the namespace at a catalog database's location."""
        _create_database(spark, database)
        return cls(spark, spark.catalog.getDatabase(database).locationUri, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Create an empty namespace in the cluster's shared scratch directory."""
        return cls(spark, scratch_path(spark, "tables"))

    @classmethod
    def named_or_fresh(cls, spark: SparkSession, database: str | None) -> "Namespace":
        """Return the namespace of `database`, or a scratch namespace with its own new database if None."""
        if database is not None:
            return cls.named(spark, database)
        return cls(spark, scratch_path(spark, "tables"), f"scratch_{uuid.uuid4().hex}")

    def table(self, spec: TableSpec) -> "Table":
        """Return the table for `spec`, which may not exist yet, and sync its catalog entry if it is stale."""
        table = Table(self, spec)
        table.mend_name()
        return table

    def once(
        self,
        run_id: str,
        stage: str,
        stage_fn: Callable[[], T],
        result_type: type[T] | None = None,
    ) -> T:
        """Run a stage unless it is marked complete. If `result_type` (a dataclass) is set, persist the result too."""
        marker_path = f"_runs/{run_id}/{stage}.json"
        if not self.folder.has(marker_path):
            result = stage_fn()
            self.folder.write_note(marker_path, result_type and asdict(result))
        return result_type and result_type(**self.folder.read_note(marker_path))

    def reclaim(self) -> None:
        """Delete the revisions written through this instance that the current pointers no longer reference.

        Directories from earlier runs and other jobs are never deleted. Do not call this during a write. It
        invalidates DataFrames that were read before the last write.
        """
        for table, revision in list(self._own_revisions):
            if revision not in {
                path.split("/")[0] for path in chain(*table.current().folders.values())
            }:
                table.folder.remove(revision)
                self._own_revisions.remove((table, revision))


def can_write_without_shuffle(
    spark: SparkSession, n_rows: int, n_partitions: int
) -> bool:
    """Return whether there are enough rows, in few enough partitions, to write without rebalancing first."""
    return (
        compute_task_count(spark, n_rows) is not None
        and n_partitions <= MAX_PARTITIONS_PER_TASK
    )


def _create_database(spark: SparkSession, name: str) -> None:
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})


class Table:
    """A table in a `Namespace`. Every write is atomic."""

    def __init__(self, namespace: Namespace, spec: TableSpec):
        self.spark = namespace.spark
        self.spec = spec
        self._own_revisions = namespace._own_revisions
        self.folder = Folder(self.spark, f"{namespace.folder.path}/{spec.name}")
        self._named = (
            CatalogTable(self.spark, namespace.database, spec.name)
            if namespace.database
            else None
        )
        self.sql_name = self._named and self._named.sql_name

    def current(self) -> Pointer:
        """Return the current pointer, which has version 0 if the table has never been written."""
        return (
            Pointer.from_note(self.folder.read_note(POINTER_FILE))
            if self.exists()
            else Pointer()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.folder.has(POINTER_FILE)

    def locations(self) -> dict[str, str]:
        """Return each partition's latest Parquet directory. A partition has others only if rows were added to it."""
        return {
            value: paths[-1]
            for value, paths in self._contents(self.current()).folders.items()
        }

    def mend_name(self) -> None:
        """Sync the catalog entry with the current pointer. They can differ after a failure or in a new catalog."""
        if self._named and self.exists():
            with _publish_lock:
                self._publish(self.current())

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A partition's predicate applies only to its own files."""
        pointer = self._existing().within(partitions)
        if not isinstance(partitions, Mapping) or not pointer.folders:
            return self._scan(pointer)
        by_condition = defaultdict(list)
        for value, condition in partitions.items():
            if str(value) in pointer.folders:
                by_condition[condition].append(value)
        scans = (
            self._scan(pointer.within(values)).where(condition)
            for condition, values in by_condition.items()
        )
        return reduce(DataFrame.union, scans)

    def written_rows(self) -> DataFrame:
        """Stream every row ever written, including replaced rows. Does not support `partition_by` tables."""
        reader = self.spark.readStream.schema(self.read().schema)
        return reader.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        ).parquet(self.folder.path)

    def create(self, like: DataFrame, **properties: Any) -> None:
        """Create an empty table with the schema of `like` if the table does not exist."""
        if not self.exists():
            self._commit(Pointer(1, dict(like.dtypes), {}, properties))

    def start_from(self, path: str, schema: str) -> None:
        """Initialize an unpartitioned table from the Parquet data at `path`, without copying or modifying it."""
        if self.spec.partition_column:
            raise ValueError(
                f"{self.spec.name} is partitioned, so its rows have to be written"
            )
        if not self.exists():
            columns = dict(create_local_df(self.spark, [], schema).dtypes)
            self._commit(Pointer(1, columns, {"": [Folder(self.spark, path).path]}))

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
        **properties: Any,
    ) -> None:
        """Overwrite the table's data, schema and properties.

        `check` validates the written rows before the commit and can raise to abort it. Set `arranged` if each
        task already holds only a few table partitions, to skip the rebalance shuffle.
        """
        version = self.current().number + 1
        folders = self._write(
            df if arranged or not self.spec.partition_column else self._gathered(df)
        )
        pointer = Pointer(version, dict(df.dtypes), folders, properties)
        if check:
            check(self._scan(pointer))
        self._commit(pointer)

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        partitions: Partitions | None = None,
        **properties: Any,
    ) -> None:
        """Replace the rows matching `condition` with `df`, whose rows must all match it, and update `properties`.

        If `partitions` is given, only those are rewritten, and `condition` must not match rows in any other.
        """
        pointer = self._existing()
        to_rewrite = pointer.within(partitions)
        row_check = assert_true(
            condition, "A new row lies outside of what it replaces"
        ).isNull()
        retained_df = self._scan(to_rewrite).where(~condition.eqNullSafe(True))
        written = self._write(
            self._gathered(self._conformed(df, pointer).where(row_check)).unionByName(
                retained_df
            )
        )
        if conflicts := sorted(
            written.keys() & pointer.folders.keys() - to_rewrite.folders.keys()
        ):
            raise ValueError(
                f"New rows lie in partitions of {self.spec.name} that are not being rewritten: {conflicts}"
            )
        self._exchange(pointer, to_rewrite, written, properties)

    def upsert(self, df: DataFrame, replaced: DataFrame | None = None) -> None:
        """Upsert `df` on the table key. Both arguments should be cheap to read.

        New rows go to new directories. Only directories containing a replaced key are rewritten, without a shuffle.
        If a key can move between partitions, finding its existing row takes a full table scan. To avoid that, pass
        the keys and partitioning column of the rows to remove as `replaced`.
        """
        pointer = self._existing()
        key_cols = list(self.spec.key)
        df = self._conformed(df, pointer)
        lookup_cols = [*key_cols, self.spec.partition().alias("_partition")]
        keys_df = (
            df.select(lookup_cols)
            if replaced is None
            else df.select(lookup_cols).union(replaced.select(lookup_cols))
        )
        keys_df, stats = materialize_with_stats(
            keys_df, collect_set("_partition").alias("partitions")
        )
        if not stats.n_rows:
            return
        to_rewrite = pointer
        delete_keys_df = keys_df
        n_delete_keys = stats.n_rows
        if self.spec.partition_column:
            needs_full_scan = (
                replaced is None
                and (self.spec.weekly_by or self.spec.partition_by) not in key_cols
            )
            delete_keys_df, n_delete_keys, matched_folders = self._stored_keys(
                pointer if needs_full_scan else pointer.within(stats.partitions),
                keys_df,
            )
            to_compact = pointer.crowded(stats.partitions)
            to_rewrite = pointer.only(
                lambda value, path: value in to_compact
                or (value, path.split("/")[0]) in matched_folders
            )
        retained_df = join_with_keys(
            self._scan(to_rewrite),
            delete_keys_df.select(key_cols),
            n_delete_keys,
            "left_anti",
        )
        new_df = (
            df
            if can_write_without_shuffle(
                self.spark, stats.n_rows, len(stats.partitions)
            )
            else self._gathered(df)
        )
        self._exchange(
            pointer, to_rewrite, self._write(new_df.unionByName(retained_df)), {}
        )

    def append(
        self,
        df: DataFrame,
        condense: Callable[[DataFrame], DataFrame],
        **properties: Any,
    ) -> None:
        """Append rows to a partitioned table without scanning it, and update `properties`.

        Partitions with too many directories are compacted in the same write, applying `condense` to their stored rows.
        """
        pointer = self._existing()
        to_rewrite = pointer.within(pointer.crowded(pointer.folders))
        df = self._conformed(df, pointer).unionByName(condense(self._scan(to_rewrite)))
        self._exchange(pointer, to_rewrite, self._write(self._gathered(df)), properties)

    def _existing(self) -> Pointer:
        pointer = self.current()
        if not pointer.number:
            raise LookupError(f"There is no table at {self.folder.path}")
        return pointer

    def _conformed(self, df: DataFrame, pointer: Pointer) -> DataFrame:
        schema_diff = sorted(set(df.dtypes) ^ set(pointer.columns.items()))
        if schema_diff:
            raise ValueError(
                f"The new rows don't match the schema of {self.spec.name}: {schema_diff}"
            )
        return df.select(*pointer.columns)

    def _contents(self, pointer: Pointer) -> TableContents:
        """Resolve a pointer's paths. The table's own are stored as relative, so a namespace can be moved or copied."""
        columns = pointer.columns | (
            {WEEK_PARTITION_COLUMN: "date"} if self.spec.weekly_by else {}
        )
        folders = {
            value: [
                path if ":/" in path else f"{self.folder.path}/{path}" for path in paths
            ]
            for value, paths in sorted(pointer.folders.items())
        }
        return TableContents(
            columns, f"{self.folder.path}/empty", self.spec.partition_column, folders
        )

    def _scan(self, pointer: Pointer, *partition_cols: str) -> DataFrame:
        contents = self._contents(pointer)
        if not contents.folders:
            return create_local_df(self.spark, [], contents.schema).select(
                *pointer.columns
            )
        reader = self.spark.read.schema(contents.schema)
        if self.spec.partition_column:
            reader = reader.option("basePath", self.folder.path)
        df = reader.parquet(*chain(*contents.folders.values())).select(
            *pointer.columns, *partition_cols
        )
        # Spark reads an empty-string partition value back as null.
        return (
            df.fillna({self.spec.partition_by: ""})
            if self.spec.partition_by and "" in pointer.folders
            else df
        )

    def _stored_keys(
        self, pointer: Pointer, keys: DataFrame
    ) -> tuple[DataFrame, int, set[tuple[str, str]]]:
        """Return the keys that already exist, their count, and each matching directory's (partition, revision)."""
        if not pointer.folders:
            return keys.limit(0), 0, set()
        existing_df = self._scan(
            pointer, *{REVISION, self.spec.partition_column} - pointer.columns.keys()
        )
        folder_col = struct(self.spec.partition_column, REVISION).alias("_folder")
        matched_df = filter_by_keys(existing_df, keys, self.spec.key).select(
            *self.spec.key, folder_col
        )
        matched_df, stats = materialize_with_stats(matched_df)
        folders = collect_small(matched_df.select("_folder.*").distinct())
        return (
            matched_df,
            stats.n_rows,
            {(str(value), f"{REVISION}={revision}") for value, revision in folders},
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by table partition, splitting large ones, so that tasks do not each write to every partition."""
        if not self.spec.partition_column:
            return df.hint("rebalance")
        return (
            df.withColumn("_partition", self.spec.partition())
            .hint("rebalance", "_partition")
            .drop("_partition")
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        # Name the directory like a Hive partition so that a single scan can read multiple revisions.
        revision_dir = f"{REVISION}=r{uuid.uuid4().hex}"
        partition_col = self.spec.partition_column
        self._own_revisions.append((self, revision_dir))
        if not partition_col:
            df.write.parquet(f"{self.folder.path}/{revision_dir}")
            return {"": [revision_dir]}
        df = df.withColumn(partition_col, self.spec.partition())
        options = {"compression": "zstd"}
        if self.spec.sorted_by in df.columns:
            df = df.sortWithinPartitions(partition_col, self.spec.sorted_by)
            options |= {"parquet.page.row.count.limit": PAGE_ROWS}
        df.write.options(**options).partitionBy(partition_col).parquet(
            f"{self.folder.path}/{revision_dir}"
        )
        values = {
            subdir: unquote(subdir.partition("=")[2])
            for subdir in self.folder.subfolders(revision_dir)
        }
        return {
            "" if value == _HIVE_DEFAULT_PARTITION else value: [
                f"{revision_dir}/{subdir}"
            ]
            for subdir, value in values.items()
        }

    def _exchange(
        self,
        base: Pointer,
        removed: Pointer,
        written: dict[str, list[str]],
        properties: dict,
    ) -> None:
        """Commit a new version that replaces the `removed` directories with the `written` ones."""
        retained = base.only(
            lambda value, path: path not in removed.folders.get(value, ())
        ).folders
        folders = {
            value: retained.get(value, []) + written.get(value, [])
            for value in retained | written
        }
        self._commit(
            Pointer(
                base.number + 1, base.columns, folders, base.properties | properties
            )
        )

    def _commit(self, pointer: Pointer) -> None:
        with _publish_lock:
            if (previous := self.current()).number != pointer.number - 1:
                raise FileExistsError(
                    f"Another job has written {self.folder.path} in the meantime"
                )
            self.folder.write_note(POINTER_FILE, asdict(pointer))
            if self._named:
                self._publish(pointer, previous)

    def _publish(self, pointer: Pointer, previous: Pointer | None = None) -> None:
        contents = self._contents(pointer)
        Folder(self.spark, contents.root).create()
        self._named.publish(contents, previous and self._contents(previous))
        # If this job only opened the table, the writer may have committed a newer version in the meantime.
        if (latest := self.current()).number != pointer.number:
            self._publish(latest)
