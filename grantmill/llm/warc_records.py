"""Serialize and parse individual WARC 1.1 (web archive) records."""

import gzip
import re
from collections.abc import Mapping

from grantmill.llm.zip_directory import ArchiveError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Headers set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=1, mtime=0
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers (keyed by lowercase name) and payload.

    For an HTTP message, the payload is the body as recorded; transfer and content encodings are not decoded.
    """
    if data.startswith(_GZIP_MAGIC):
        data = gzip.decompress(data)
    raw_header, _, rest = data.partition(_BLANK_LINE)
    version, *lines = _FOLDED_LINE.sub(" ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise ArchiveError("the index does not point to a whole WARC record")
    block = rest[: int(length)]
    if headers.get("content-type", "").lower().startswith("application/http"):
        return headers, block[_END_OF_HTTP_HEADERS.search(block).end() :]
    return headers, block
