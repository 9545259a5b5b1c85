"""Tests for table write operations and the table state after a failed write."""

import os
import random
import re
import shutil
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from tests.compare import assert_same_rows
from txnrisk.runtime import create_local_df
from txnrisk.sources import tables
from txnrisk.sources.feature_store import publish
from txnrisk.sources.tables import Namespace, TableSpec

PARTITIONED_SPEC = TableSpec("things", key=("id",), weekly_by="time")
UNPARTITIONED_SPEC = TableSpec("things", key=("id",))
SCHEMA = "id long, time timestamp_ntz, note string"
MONDAY = datetime(2025, 1, 6)


def things(spark, *rows):
    """Build a DataFrame from (id, day offset from MONDAY, note) tuples."""
    records = [
        {"id": key, "time": MONDAY + timedelta(days=day), "note": note}
        for key, day, note in rows
    ]
    return create_local_df(spark, records, SCHEMA)


def collect_notes(df):
    return sorted((row.id, row.note) for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    table = Namespace(
        spark, str(tmp_path / "tables"), database=f"test_{uuid.uuid4().hex}"
    ).table(PARTITIONED_SPEC)
    table.replace(
        things(spark, (1, 0, "a"), (2, 1, None), (3, 8, "c")), owner="risk team"
    )
    return table


def test_replace_overwrites_rows_schema_and_properties_but_preserves_snapshots(
    spark, table
):
    snapshot_df = table.read()
    table.replace(things(spark, (9, 0, "z")).withColumn("extra", lit(1)))
    assert collect_notes(table.read()) == [(9, "z")]
    assert (
        table.read().columns
        == spark.table(table.sql_name).columns[:-1]
        == ["id", "time", "note", "extra"]
    )
    assert table.current().properties == {}
    assert snapshot_df.count() == 3


def test_upsert_moves_row_between_weekly_partitions(spark, table):
    table.upsert(things(spark, (1, 9, "moved"), (4, 2, "new")))
    assert collect_notes(table.read([date(2025, 1, 6)])) == [(2, None), (4, "new")]
    assert collect_notes(table.read([date(2025, 1, 13)])) == [(1, "moved"), (3, "c")]
    assert table.current().properties == {"owner": "risk team"}


def test_replace_where_is_idempotent_and_keeps_rows_with_null_predicate(spark, table):
    for _ in range(2):
        table.replace_where(col("note") == "a", things(spark, (7, 0, "a")))
    assert collect_notes(table.read()) == [(2, None), (3, "c"), (7, "a")]


def test_random_write_sequence_matches_reference_dict(spark, table):
    rng, expected = random.Random(4), {}
    table.replace(things(spark))
    for step in range(16):
        keys = rng.sample(range(12), rng.randrange(4))
        if step == 3:
            expected = {key: row for key, row in expected.items() if key >= 6}
            table.replace_where(col("id") < 6, things(spark))
        expected |= {key: (key, rng.randrange(20), str(step)) for key in keys}
        table.upsert(things(spark, *(expected[key] for key in keys)))
    expected_rows = things(spark, *expected.values()).collect()
    assert_same_rows(table.read().collect(), expected_rows)
    assert_same_rows(
        spark.table(table.sql_name).drop("event_week").collect(), expected_rows
    )


def test_upsert_rewrites_only_affected_partitions_and_read_uses_single_scan(
    spark, table, capsys
):
    locations_before = table.locations()
    table.upsert(things(spark, (3, 9, "changed")))
    assert [
        week
        for week, folder in table.locations().items()
        if folder != locations_before[week]
    ] == ["2025-01-13"]
    table.read().explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Join"), plan.count("Exchange")) == (
        1,
        0,
        0,
    )


def test_upsert_appends_new_keys_and_rewrites_only_folders_with_updated_keys(
    spark, table
):
    initial_files = set(table.read().inputFiles())
    table.upsert(things(spark, (4, 0, "new"), (5, 0, "too")))
    files_after_insert = set(table.read().inputFiles())
    table.upsert(things(spark, (4, 1, "changed")))
    assert (
        initial_files < files_after_insert
        and files_after_insert & set(table.read().inputFiles()) == initial_files
    )
    assert collect_notes(spark.table(table.sql_name)) == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "changed"),
        (5, "too"),
    ]


def test_partition_is_compacted_when_it_exceeds_max_folders(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    folder_counts = []
    for key in (4, 5):
        table.upsert(things(spark, (key, 0, "upserted")))
        folder_counts.append(len(table.current().folders["2025-01-06"]))
    for _ in range(2):
        table.append(
            things(spark, (5, 0, "upserted")), condense=lambda df: df.distinct()
        )
        folder_counts.append(len(table.current().folders["2025-01-06"]))
    assert folder_counts == [2, 1, 2, 1]
    assert [key for key, _ in collect_notes(spark.table(table.sql_name))] == [
        1,
        2,
        3,
        4,
        5,
        5,
    ]


def test_special_partition_values_round_trip_and_support_pruning(
    spark, tmp_path, capsys
):
    partition_values = ["", "a/b=c", "100%25", "it's \\ {x}", "007", "über"]
    table = Namespace(spark, str(tmp_path), f"test_{uuid.uuid4().hex}").table(
        TableSpec("named", partition_by="note")
    )
    table.replace(
        things(spark, *((key, 0, value) for key, value in enumerate(partition_values)))
    )
    assert collect_notes(table.read()) == list(enumerate(partition_values))
    assert collect_notes(spark.table(table.sql_name).fillna("")) == list(
        enumerate(partition_values)
    )
    for df in (table.read(), spark.table(table.sql_name)):
        df.where("note = '007'").explain("formatted")
        assert re.search(r"PartitionFilters: .*007", capsys.readouterr().out)


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path):
    namespace = Namespace(spark, str(tmp_path), f"test_{uuid.uuid4().hex}")
    spark.range(3).write.saveAsTable(f"{namespace.database}.things")
    with pytest.raises(ValueError, match="not an external table"):
        namespace.table(PARTITIONED_SPEC).replace(things(spark))
    assert spark.table(f"{namespace.database}.things").count() == 3


def test_metadata_file_is_overwritten_on_non_local_file_system(namespace):
    namespace.folder._is_local = False
    for value in ("first", "second"):
        namespace.folder.write_note("note.json", value)
    assert namespace.folder.read_note("note.json") == "second"


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = collect_notes(table.read())
    failing_df = table.read().withColumn(
        "note", expr("if(id = 3, raise_error('stopped'), 'half')")
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException, match="stopped"):
            write(failing_df)
    with pytest.raises(PySparkException, match="outside of"):
        table.replace_where(col("id") == 1, table.read())
    with pytest.raises(ValueError, match="not being rewritten"):
        table.replace_where(col("id") == 1, things(spark, (1, 8, "x")), [MONDAY.date()])
    with pytest.raises(ValueError, match="schema"):
        table.upsert(things(spark, (1, 0, "x")).withColumn("id", col("id").cast("int")))
    assert collect_notes(table.read()) == rows_before


def test_conflicting_concurrent_write_is_rejected(spark, table):
    def write_concurrently(_):
        table.upsert(things(spark, (4, 0, "first")))

    with pytest.raises(FileExistsError):
        table.replace(things(spark), check=write_concurrently)
    assert table.read().count() == 4


def test_table_initialized_from_external_files_does_not_modify_them(
    spark, namespace, tmp_path
):
    source_dir = tmp_path / "source"
    things(spark, (1, 0, "a"), (2, 8, "b")).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in Path(source_dir).iterdir()}
    table = namespace.table(UNPARTITIONED_SPEC)
    table.start_from(str(source_dir), SCHEMA)
    table.upsert(things(spark, (1, 0, "changed")))
    assert collect_notes(table.read()) == [(1, "changed"), (2, "b")]
    assert {
        path: path.read_bytes() for path in Path(source_dir).iterdir()
    } == original_contents


def test_copied_namespace_reads_its_own_files(spark, table, tmp_path):
    table.upsert(things(spark, (4, 2, "new")))
    shutil.copytree(tmp_path / "tables", tmp_path / "copy")
    copied_df = Namespace(spark, str(tmp_path / "copy")).table(PARTITIONED_SPEC).read()
    assert collect_notes(copied_df) == collect_notes(table.read())
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_relative_paths_resolve_to_absolute_locations(spark, tmp_path):
    table = Namespace(spark, os.path.relpath(tmp_path / "my tables")).table(
        UNPARTITIONED_SPEC
    )
    table.start_from(os.path.relpath(tmp_path / "source"), SCHEMA)
    assert table.locations()[""] == f"file:{tmp_path}/source"
    table.replace(things(spark, (1, 0, "a")))
    assert table.locations()[""].startswith(f"file:{tmp_path}/my tables/things/")
    assert collect_notes(table.read()) == [(1, "a")]


def test_reading_missing_table_raises(namespace):
    with pytest.raises(LookupError):
        namespace.table(PARTITIONED_SPEC).read()


@pytest.mark.parametrize("second_id", [1, None], ids=["repeated", "null"])
def test_publish_rejects_duplicate_or_null_primary_key(spark, table, second_id):
    with pytest.raises(ValueError, match="primary key"):
        publish(
            table, things(spark, (1, 0, "a"), (second_id, 0, "b")), "time", "Things."
        )
    assert table.read().count() == 3
