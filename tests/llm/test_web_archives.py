"""Tests for web archive I/O. All pages and packages are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from grantmill.llm.queries import archived_pages
from grantmill.llm.warc_records import format_record, parse_record
from grantmill.llm.web_archives import read_packages, resolve_revisits, write_packages
from grantmill.llm.zip_directory import ArchiveError, read_directory, read_member
from tests.support import create_df, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def read_archive_members(data: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(data)
    return {
        name: b"".join(read_member(file, member))
        for name, member in read_directory(file).items()
    }


def build_warc_record(url: str, body: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri: {url}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def build_index_line(filename: str, offset: int, length: int) -> bytes:
    return f"key 20240101 {json.dumps({'filename': filename, 'offset': str(offset), 'length': str(length)})}\n".encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_every_member_from_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "empty": b"",
        "stored/é": b"PK\x01\x02" * 50,
        "deflated": bytes(3_000_000),
        "short": b"x",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 in it, and enough bytes after that"
        )
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    data = bytearray(buffer.getvalue())
    if zip64:
        # Simulate a file over 4 GiB, where only the ZIP64 record holds the central directory's location.
        end = len(data) - len(package.comment)
        data[end - 10 : end - 2] = b"\xff" * 8
    assert read_archive_members(bytes(data)) == contents
    for corrupt_data in (b"", data[:-1], data[100:]):
        with pytest.raises(ArchiveError):
            read_archive_members(bytes(corrupt_data))


def test_record_round_trips_with_nested_warc_payload():
    payload = b"\r\n\r\n" + build_warc_record("inner", b"\r\n\r\n")
    record = format_record(
        {"Content-Type": "application/http", "Absent": None},
        b"HTTP/1.1 200 OK\r\n\r\n" + payload,
    )
    headers, parsed_payload = parse_record(record)
    assert parsed_payload == payload and list(headers) == [
        "content-type",
        "content-length",
    ]
    with pytest.raises(ArchiveError):
        parse_record(gzip.decompress(record)[:-10])


def test_reads_package_from_third_party_writer(spark, tmp_path):
    first_record = build_warc_record("one", b"1" * 2_000_000)
    second_record = build_warc_record("two", b"2")
    gzipped_record = gzip.compress(build_warc_record("three", b""))
    with zipfile.ZipFile(tmp_path / "other 100%.wacz", "w") as package:
        package.writestr("archive/a.warc", first_record + second_record)
        package.writestr("archive/b.warc.gz", gzipped_record)
        index_lines = [
            build_index_line("a.warc", 0, len(first_record)),
            build_index_line("a.warc", len(first_record), len(second_record)),
        ]
        package.writestr(
            "indexes/a.cdx",
            b"!meta 0 {}\n" + b"".join(index_lines),
            zipfile.ZIP_DEFLATED,
        )
        extra_index_lines = index_lines[1], build_index_line(
            "b.warc.gz", 0, len(gzipped_record)
        )
        package.writestr(
            "indexes/b.cdx.gz", b"".join(map(gzip.compress, extra_index_lines))
        )
    records_df = read_packages(spark, str(tmp_path)).selectExpr(
        "url", "record_type", "length(payload)"
    )
    assert to_sorted_tuples(records_df) == [
        ("one", "resource", 2_000_000),
        ("three", "resource", 0),
        ("two", "resource", 1),
    ]


def test_deflated_warc_member_fails_the_job(spark, tmp_path):
    with zipfile.ZipFile(
        tmp_path / "squeezed.wacz", "w", zipfile.ZIP_DEFLATED
    ) as package:
        package.writestr("archive/a.warc", build_warc_record("one", b"1"))
        package.writestr("indexes/index.cdxj", build_index_line("a.warc", 0, 10))
    with pytest.raises(
        PythonException,
        match="squeezed.wacz cannot be read: a.warc is missing or not stored",
    ):
        read_packages(spark, str(tmp_path)).collect()


def test_pages_round_trip_through_valid_packages(spark, tmp_path, many_partitions):
    rows = [
        (
            n,
            f"http://www.example.org/{n}",
            "é" * 500 if n % 3 else f"<p>{n}\r\n\r\n</p>",
        )
        for n in range(60)
    ]
    rows.append((60, "http://example.org/a b\r\nWARC-Type: x", "long " * 1_000_000))
    pages_df = (
        create_df(spark, PAGES_SCHEMA, rows)
        .selectExpr("*", "1 AS payload", "2 AS original")
        .repartition(3)
    )
    assert sum(
        n_records for _, n_records in write_packages(pages_df, str(tmp_path)).collect()
    ) == len(rows)

    records_df = resolve_revisits(read_packages(spark, str(tmp_path)), "payload")
    actual = to_sorted_tuples(
        records_df.selectExpr(
            "bigint(headers['warc-page-id'])", "url", "string(original.payload)"
        )
    )
    assert actual == [
        *rows[:-1],
        (60, "http://example.org/a%20b%0D%0AWARC-Type:%20x", rows[-1][2]),
    ]
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    with pytest.raises(FileExistsError):
        write_packages(pages_df, str(tmp_path))


def test_only_large_duplicate_payloads_become_revisits_of_last_page(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (None, large_html),
        (1, large_html),
        (2, small_html),
        (3, small_html),
        (4, large_html),
        (5, None),
        (6, ""),
        (7, large_html),
        (7, large_html),
    ]
    create_df(
        spark, PAGES_SCHEMA, [(page_id, None, html) for page_id, html in pages]
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, html in pages:
        payload = (html or "").encode()
        type_and_original_id = (
            ("revisit", 7)
            if html == large_html and page_id != 7
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_original_id,
            )
        )
    assert to_sorted_tuples(archived_pages(spark, str(tmp_path))) == expected


def test_records_are_read_in_multiple_partitions_even_with_small_indexes(
    spark, tmp_path
):
    for i in range(12):
        record = gzip.compress(build_warc_record("http://example.org/", b"x" * 100_000))
        index_entry = {"filename": "data.warc.gz", "offset": 0, "length": len(record)}
        with zipfile.ZipFile(tmp_path / f"{i}.wacz", "w") as package:
            package.writestr("archive/data.warc.gz", record)
            package.writestr(
                "indexes/index.cdxj",
                f"org,example)/ 20200101000000 {json.dumps(index_entry)}\n",
            )
    partition_ids = to_sorted_tuples(
        read_packages(spark, str(tmp_path)).selectExpr("spark_partition_id()")
    )
    assert len(partition_ids) == 12 and len(set(partition_ids)) >= min(
        3, spark.sparkContext.defaultParallelism
    )
