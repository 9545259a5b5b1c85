"""A Spark data source for web archive (WARC) files, registered as `warc`.

The reader assigns whole files to partitions and parses each record's headers first. Predicates on header columns are
pushed down, and a record's content block is decoded only if the record matches them and the schema requires it.

A schema may contain any of the columns in `RECORD_SCHEMA`. Any other string or long column maps to the header of the
same name, e.g. `warc_ip_address` to `WARC-IP-Address`. Paths can be local or any URI that `pyarrow.fs` supports.
Like Spark, `read_warc` and `write_warc` resolve paths without a scheme against the cluster's default file system.
"""

import fnmatch
import io
import operator
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from txnrisk.llm.warc_format import (
    Headers,
    encode_record,
    scan_records,
    split_header_and_body,
)
from txnrisk.sources.files import Folder

RECORD_SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, content_type string, content_length long,"
    " payload_digest string, refers_to string, headers map<string, string>, http_headers string, payload binary,"
    " file string"
)
FILE_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
HEADER_ROW_BYTES = 512

_FIELD_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_BLOCK_COLUMNS = {"http_headers", "payload"}
_NON_HEADER_COLUMNS = {"headers", "file", *_BLOCK_COLUMNS}
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}


def _to_header_name(column: str) -> str:
    return _FIELD_NAMES.get(column) or column.replace("_", "-").title().replace(
        "Warc-", "WARC-"
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or ":/" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(path)


def _get_predicate_column(predicate: datasource.Filter) -> str:
    return (
        _get_predicate_column(predicate.child)
        if isinstance(predicate, datasource.Not)
        else predicate.attribute[0]
    )


def _evaluate_predicate(predicate: datasource.Filter, value: Any) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, with None for unknown."""
    match predicate:
        case datasource.Not(child=child):
            return (
                None
                if (child_result := _evaluate_predicate(child, value)) is None
                else not child_result
            )
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == predicate.value
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


class WarcReader(datasource.DataSourceReader):
    """Reads the files under `path` that match the `pattern` option, in partitions of about `partition_bytes`."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema, self._options = schema, options
        self._fields = {
            name: _to_header_name(name).lower()
            for name in schema.names
            if name not in _NON_HEADER_COLUMNS
        }
        self._numeric = {
            field.name for field in schema if isinstance(field.dataType, LongType)
        }
        self._predicates: list[tuple[str, datasource.Filter]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down the predicates on header columns and return the rest for Spark to evaluate."""
        for predicate in filters:
            if (column := _get_predicate_column(predicate)) in self._fields:
                self._predicates.append((column, predicate))
            else:
                yield predicate

    def partitions(self) -> Sequence[datasource.InputPartition]:
        """Bin-pack files, largest first. Files are not splittable because a payload can look like a record boundary."""
        filesystem, root = _resolve_filesystem(self._options["path"])
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            pattern = self._options.get("pattern", "[!._]*.warc*")
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and fnmatch.fnmatch(file.base_name, pattern)
            ]
        bytes_per_partition = sum(file.size for file in files) / int(
            self._options.get("min_partitions", 1)
        )
        target_bytes = min(
            int(self._options.get("partition_bytes", FILE_BYTES)), bytes_per_partition
        )

        file_groups, remaining_bytes = [[]], target_bytes
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = target_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [datasource.InputPartition(paths) for paths in file_groups]

    def _value(self, headers: Headers, column: str) -> str | int | None:
        raw_value = headers.get(self._fields[column])
        return (
            int(raw_value)
            if raw_value is not None and column in self._numeric
            else raw_value
        )

    def _is_wanted(self, headers: Headers) -> bool:
        return all(
            _evaluate_predicate(predicate, self._value(headers, column))
            for column, predicate in self._predicates
        )

    def _rows(self, paths: Sequence[str]) -> Iterator[dict[str, Any]]:
        filesystem, _ = _resolve_filesystem(self._options["path"])
        needs_blocks = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        for path in paths:
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 18) as stream:
                for headers, block in scan_records(
                    stream, lambda headers: needs_blocks and self._is_wanted(headers)
                ):
                    if block is None and (needs_blocks or not self._is_wanted(headers)):
                        continue
                    row = {
                        column: self._value(headers, column) for column in self._fields
                    }
                    if block and headers.get("content-type", "").lower().startswith(
                        "application/http"
                    ):
                        http_headers, block = split_header_and_body(block)
                        row["http_headers"] = http_headers.decode("latin-1")
                    yield row | {"headers": headers, "payload": block, "file": path}

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Stream a partition's matching records in batches of about `BATCH_BYTES`."""
        schema = to_arrow_schema(self._schema)
        rows = []
        n_bytes = 0
        for row in self._rows(partition.value):
            rows.append(row)
            n_bytes += HEADER_ROW_BYTES + len(row["payload"] or b"")
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Appends files of about `file_bytes` to the directory `path`, with `compression` set to gzip or none.

    Tasks write hidden staging files, and only those from successful attempts are renamed on commit, so retries after
    an executor loss do not produce duplicate records.
    """

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._compress = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self._started = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            column_to_header = {
                name: _to_header_name(name)
                for name in batch.schema.names
                if name not in _NON_HEADER_COLUMNS
            }
            for row in batch.to_pylist():
                headers = {"WARC-Type": "resource", "WARC-Date": self._started}
                headers |= {
                    header: row[name]
                    for name, header in column_to_header.items()
                    if row[name] is not None
                }
                headers.setdefault("WARC-Record-ID", f"<{uuid.uuid4().urn}>")
                headers.pop("Content-Length", None)
                reserved_names = {"content-length", *map(str.lower, headers)}
                headers |= {
                    name: value
                    for name, value in row.get("headers") or ()
                    if name.lower() not in reserved_names
                }
                http_headers = (
                    row["http_headers"].encode("latin-1") + b"\r\n\r\n"
                    if row.get("http_headers")
                    else b""
                )
                yield encode_record(
                    headers, http_headers + (row.get("payload") or b""), self._compress
                )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        """Write one task's records to staging files, rolling over to a new file at `file_bytes`."""
        filesystem, output_dir = _resolve_filesystem(self._path)
        records, file_names = self._records(iterator), []
        for first_record in records:
            filesystem.create_dir(output_dir)
            file_names.append(f"part-{uuid.uuid4().hex}.warc" + ".gz" * self._compress)
            with filesystem.open_output_stream(
                f"{output_dir}/_{file_names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _StagedFiles(file_names)

    def commit(self, messages: list[_StagedFiles | None]) -> None:
        """Rename the staged files to their final names."""
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        file_names = [name for message in messages if message for name in message.names]
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: filesystem.move(
                        f"{output_dir}/_{name}", f"{output_dir}/{name}"
                    ),
                    file_names,
                )
            )


class WarcDataSource(datasource.DataSource):
    """Data source for the `warc` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten: append, or write to a new folder"
            )
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register `format("warc")` with the session and enable filter pushdown for Python data sources.

    Spark 4.1 reuses the predicates last pushed into a loaded source for all later scans of it. Reload the source for
    each filter, or use `read_warc`, whose result is safe to reuse.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | str = "true",
) -> DataFrame:
    """Read records from a plain or gzipped WARC file, or a directory of them, pushing down the `where` filter.

    Missing headers are null. `payload` is the raw body for HTTP messages and the whole content block otherwise.
    A directory without archives yields no rows, and a corrupt file fails the job rather than silently dropping records.
    """
    register(spark)
    min_partitions = spark.sparkContext.defaultParallelism
    records_df = (
        spark.read.format("warc")
        .schema(schema)
        .option("min_partitions", min_partitions)
        .load(Folder(spark, path).path)
    )
    # This always-true, non-deterministic filter blocks pushdown of later filters, so every scan gets the same predicates.
    return records_df.where(where).where(spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, path: str, **options: str | int) -> None:
    """Append one WARC record per row to the directory `path`.

    Null headers are omitted and a null payload is written as empty. A missing type, id or date defaults to
    `resource`, a random id and the write time respectively.
    """
    register(records_df.sparkSession)
    records_df.write.format("warc").mode("append").options(**options).save(
        Folder(records_df.sparkSession, path).path
    )
