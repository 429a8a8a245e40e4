"""Read and write WACZ packages: ZIP files with WARC files under ``archive/`` and CDXJ indexes under ``indexes/``.

The WARC files are stored without ZIP compression, so any record can be fetched with a single range read. Packages
are never extracted, and large ones are read in parallel by many tasks. Executors open packages through Arrow's
file systems: shared local paths, HDFS, S3, GCS and Azure.
"""

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from grantmill.llm.corpus import resolve_file_system, store, workspace
from grantmill.llm.warc_records import format_record, parse_record
from grantmill.llm.zip_directory import (
    STORED,
    ArchiveError,
    ZipMember,
    data_offset,
    inflate,
    read_directory,
    read_member,
    read_range,
)
from grantmill.operators.joins import left_join
from grantmill.sources.locations import Location

_RANGE_BYTES = 1 << 20
_TASK_BYTES = 16 << 20
_INDEX_BATCH_ROWS = 10_000
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_URL_PATTERN = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LOCATIONS_SCHEMA = pa.schema(
    {"package": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Read every indexed record from the ``.wacz`` files in a folder.

    Returns ``package``, ``offset`` (within the package), ``record_type``, ``record_id``, ``refers_to``, ``url``, all
    ``headers`` keyed by lowercase name, and ``payload``. Missing headers are null. Revisit records have an empty
    payload; see ``resolve_revisits``. A record listed in several indexes is read once, and a folder with no packages
    returns no rows. A corrupt package fails the job with an error naming the package.
    """
    packages = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.wacz")
        .load(folder)
        .select("path")
    )
    locations = store(
        packages.mapInArrow(_read_indexes, from_arrow_schema(_LOCATIONS_SCHEMA))
    )
    # Size partitions by total record bytes; by default Spark would size them by these small index rows.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        (locations.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES,
    )
    with_range_id = locations.withColumn("stretch", expr(f"offset DIV {_RANGE_BYTES}"))
    sorted_locations = with_range_id.repartition(
        n_partitions, "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return sorted_locations.mapInArrow(
        _read_records, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct containing ``columns`` from the record that each revisit refers to.

    Non-revisit records use their own values. The struct is null if the referenced record is not in ``records``.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    original = struct(*columns)
    non_revisits = records.where(~is_revisit)
    targets = non_revisits.groupBy(col("record_id").alias("refers_to")).agg(
        first(original).alias("original")
    )
    revisits = left_join(
        records.where(is_revisit).drop("original"), targets, ["refers_to"]
    )
    return non_revisits.withColumn("original", original).unionByName(revisits)


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to packages in a new or empty folder.

    The payload is the UTF-8 encoded ``html``, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id`` is written as a response and the
    others as revisits of it. Duplicate rows each get a record. A non-null ``page_id`` is written to the
    ``WARC-Page-ID`` header. Spaces and control characters in ``url`` are percent-encoded, and a null or empty URL
    becomes ``about:blank``.

    Returns each ``package`` with its ``n_records``. Packages are written under a temporary name and renamed once
    complete, so task retries never expose partial or duplicate packages to readers.
    """
    target = Location(pages.sparkSession, folder)
    if any(target.entries()):
        raise FileExistsError(f"{folder} is not empty")
    fs, path = target.hadoop()
    fs.mkdirs(path)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(
        _write_package, folder=fs.makeQualified(path).toString(), moment=capture_time
    )

    rows = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    rows = rows.withColumn("content", sha2("payload", 256))
    duplicates = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(struct("page_id", "url")).alias("original"), count("*").alias("n"))
        .where("n > 1 AND original.page_id IS NOT NULL")
    )
    with workspace(pages.sparkSession) as store_result:
        # Materialize the originals so Spark knows their size and, if small, broadcasts them instead of shuffling pages.
        originals = store(duplicates.drop("n"))
        return store_result(
            left_join(rows, originals, ["content"]).mapInArrow(
                write_partition, "package string, n_records long"
            )
        )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_file_system(package)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ArchiveError(f"{package} cannot be read: {error}") from error


def _read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with _open_package(package) as file:
            for locations in batched(_read_record_locations(file), _INDEX_BATCH_ROWS):
                yield pa.record_batch(
                    [[package] * len(locations), *zip(*locations)],
                    schema=_LOCATIONS_SCHEMA,
                )


def _read_record_locations(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield the offset within the package and the length of each indexed record."""
    members = read_directory(file)
    archives = {
        name.removeprefix("archive/"): (data_offset(file, member), member.size)
        for name, member in members.items()
        if name.startswith("archive/") and member.method == STORED
    }
    indexes = [
        member
        for name, member in members.items()
        if _INDEX_NAME_PATTERN.fullmatch(name)
    ]
    if not indexes:
        raise ArchiveError("it has no index")
    for line in chain.from_iterable(_lines(file, index) for index in indexes):
        if line.strip() and not line.startswith(b"!"):
            _, _, fields = line.split(b" ", 2)
            entry = json.loads(fields)
            if entry["filename"] not in archives:
                raise ArchiveError(
                    f"{entry['filename']} is missing or not stored uncompressed"
                )
            (start, size), offset, length = (
                archives[entry["filename"]],
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset < offset + length <= size:
                raise ArchiveError(f"the index points outside {entry['filename']}")
            yield start + offset, length


def _lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    chunks, remainder = read_member(file, member), b""
    for chunk in (
        inflate(chunks, 16 + zlib.MAX_WBITS) if member.name.endswith(".gz") else chunks
    ):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch records, coalescing those that start in the same byte range of a package into one range read."""
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for package, package_locations in groupby(locations, itemgetter("package")):
        with _open_package(package) as file:
            for _, range_locations in groupby(package_locations, itemgetter("stretch")):
                ends = {
                    location["offset"]: location["offset"] + location["length"]
                    for location in range_locations
                }
                base = min(ends)
                data = read_range(file, base, max(ends.values()) - base)
                rows = [
                    _parse_record_row(package, start, data[start - base : end - base])
                    for start, end in ends.items()
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _parse_record_row(package: str, offset: int, data: bytes) -> dict:
    headers, payload = parse_record(data)
    return {
        "package": package,
        "offset": offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
    }


def _write_package(
    batches: Iterable[pa.RecordBatch], folder: str, moment: datetime
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    if (first_page := next(pages, None)) is None:
        return
    index_lines: list[bytes] = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in chain([first_page], pages):
            record, entry = _build_page_record(page, moment)
            entry |= {
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_surt_key(entry['url'])} {moment:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()
            )
            offset += len(record)
            yield record

    fs, path = resolve_file_system(folder)
    filename = f"part-{TaskContext.get().partitionId():05d}.wacz"
    temp_path = f"{path}/_pending-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, buffer_size=_RANGE_BYTES
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        resources = [_add_member(package, "archive/data.warc.gz", generate_records())]
        resources.append(
            _add_member(package, "indexes/index.cdxj", sorted(index_lines))
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"package": [f"{folder}/{filename}"], "n_records": [len(index_lines)]}
    )


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Stream an uncompressed ZIP member into the package and return its manifest entry."""
    digest, n_bytes = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            n_bytes += member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": n_bytes,
    }


def _build_page_record(page: dict, moment: datetime) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and the fields of its CDXJ index entry."""
    payload = page["payload"]
    original = page["original"]
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    url = _escape_uri(page["url"])
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], page["content"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    entry = {
        "url": url,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "status": 200,
        "digest": digest,
    }
    return (
        format_record(
            headers, http_headers.encode() + (b"" if is_revisit else payload)
        ),
        entry,
    )


def _record_id(page_id: int | None, content_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash}').urn}>"


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, which reverses the host labels so that pages of one site sort together."""
    if match := _URL_PATTERN.match(url.lower()):
        return quote(",".join(reversed(match[1].split("."))), ",:") + ")/" + match[2]
    return quote(url.lower(), "/:")
