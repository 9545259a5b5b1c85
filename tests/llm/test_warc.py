import base64
import gzip
import hashlib
import io
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from tests.llm.corpus import to_multiset, table, with_conflicting_columns
from txnrisk.llm.archiving import read_archive_inventory, write_warc_archive
from txnrisk.llm.queries import archived_pages, read_table
from txnrisk.llm.warc import (
    RECORD_SCHEMA,
    WarcReader,
    WarcWriter,
    read_warc,
    write_warc,
)
from txnrisk.llm.warc_format import CorruptArchiveError, encode_record, scan_records

PAGES_SCHEMA = "page_id long, url string, html string"


def get_payload_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(
    serial: int, record_type: str, block: bytes, compress: bool = False
) -> bytes:
    headers = {"WARC-Type": record_type, "WARC-Serial": serial} | (
        {"WARC-Target-URI": f"u{serial}"} if serial % 2 else {}
    )
    return encode_record(headers, block, compress)


def test_sample_pages_round_trip(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (page.page_id, *get_payload_size_and_digest(page.html), "response", None)
        for page in pages
    ]
    assert to_multiset(archived_pages(spark, sample_dir).collect()) == to_multiset(
        expected
    )


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, nothing_broadcast
):
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40_000
    rows = [
        (1, "a", "same"),
        (9, None, "same"),
        (None, "c", "same"),
        (2, "line\r\nbreak", None),
        (3, "e", ""),
    ]
    rows += [
        (4, "f", nested_warc),
        (5, "g", "twice"),
        (5, "g", "twice"),
        (0, "h", "twice"),
    ]
    refers_to = [9, None, 9, 3, None, None, None, None, 5]
    write_warc_archive(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "key", "payload"),
        str(tmp_path),
    )
    assert to_multiset(
        read_archive_inventory(spark, str(tmp_path)).collect()
    ) == to_multiset(
        (
            page_id,
            *get_payload_size_and_digest(html),
            "response" if target is None else "revisit",
            target,
        )
        for (page_id, _, html), target in zip(rows, refers_to)
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.iterdir()
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")]
    write_warc_archive(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=4
    )
    actual = (
        read_warc(spark, str(tmp_path))
        .select("target_uri", "record_type", "payload")
        .collect()
    )
    expected = [
        ("a", "response", b"abc"),
        ("b", "response", b"abc"),
        ("c", "revisit", b""),
        ("d", "response", b"abcd"),
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert read_archive_inventory(spark, str(tmp_path / "new")).count() == 0


def test_predicate_pushdown_matches_spark_filter_for_all_compression_layouts(
    spark, tmp_path
):
    record_types = ["response", "request", "metadata"] * 4
    uncompressed = [
        make_warc_record(serial, record_type, b"x" * serial)
        for serial, record_type in enumerate(record_types)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(uncompressed[:3]))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(uncompressed[3:6])))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, uncompressed[6:9]))
    )
    (tmp_path / "sized.warc.gz").write_bytes(
        b"".join(
            make_warc_record(n, record_types[n], b"x" * n, True) for n in (9, 10, 11)
        )
    )
    schema = "record_type string, warc_serial long, target_uri string, payload binary"
    expected_df = table(
        spark,
        [
            (record_type, n, f"u{n}" if n % 2 else None, b"x" * n)
            for n, record_type in enumerate(record_types)
        ],
        schema,
    )

    for condition in (
        "record_type IN ('response', 'request') AND warc_serial >= 2",
        "NOT startswith(target_uri, 'u1') AND length(payload) > 3",
        "NOT target_uri <=> 'u3'",
    ):
        actual_df = read_warc(spark, str(tmp_path), schema, condition)
        assert to_multiset(actual_df.collect()) == to_multiset(
            expected_df.where(condition).collect()
        )

    records_df = read_warc(spark, str(tmp_path), schema)
    union_df = records_df.where("record_type = 'request'").union(
        records_df.where("record_type != 'request'")
    )
    assert to_multiset(union_df.collect()) == to_multiset(expected_df.collect())


def test_copying_records_preserves_headers(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(make_warc_record(1, "metadata", b"note"))
    write_warc(
        read_warc(spark, str(tmp_path / "one.warc")),
        str(tmp_path / "copy"),
        compression="none",
    )
    (copied_file,) = (tmp_path / "copy").iterdir()
    ((headers, block),) = scan_records(io.BytesIO(copied_file.read_bytes()), bool)
    assert (headers["warc-type"], headers["warc-serial"], block) == (
        "metadata",
        "1",
        b"note",
    )


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    # Corrupt the first record's payload so that decompressing it would fail.
    corrupt_record = bytearray(
        make_warc_record(
            0, "request", random.Random(0).randbytes(50_000), compress=True
        )
    )
    corrupt_record[-5_000:] = bytes(5_000)
    with pytest.raises(zlib.error):
        list(scan_records(io.BytesIO(corrupt_record), bool))
    (tmp_path / "damaged.warc.gz").write_bytes(
        corrupt_record + make_warc_record(1, "response", b"wanted", compress=True)
    )
    responses_df = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert [row.payload for row in responses_df.collect()] == [b"wanted"]


@pytest.mark.parametrize("compress", [False, True])
def test_truncated_file_raises_corrupt_archive_error(compress):
    with pytest.raises(CorruptArchiveError):
        list(
            scan_records(
                io.BytesIO(make_warc_record(0, "response", b"x" * 100, compress)[:-20]),
                lambda headers: False,
            )
        )


def test_reader_skips_uncommitted_attempts_and_packs_files_into_partitions(
    spark, tmp_path
):
    writer = WarcWriter(
        {"path": str(tmp_path), "file_bytes": "1", "compression": "none"}
    )
    batch = pa.record_batch({"payload": [bytes([n]) for n in range(6)]})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])

    reader = WarcReader(
        StructType.fromDDL(RECORD_SCHEMA),
        {"path": str(tmp_path), "min_partitions": "3"},
    )
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2]
    actual = pa.Table.from_batches(
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    assert sorted(actual["payload"].to_pylist()) == batch["payload"].to_pylist()
