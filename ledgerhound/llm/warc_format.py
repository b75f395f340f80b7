"""Streaming reader and writer for WARC 1.1 records (ISO 28500)."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_LINE_BYTES = 2**24
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A slice of a record's payload, with the running length and digest including this slice."""

    headers: Mapping[str, str]
    number: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, the format used in WARC headers."""
    return b32encode(digest).decode()


def write_record(
    sink: BinaryIO, headers: Mapping[str, object], block: Iterable[bytes]
) -> None:
    """Append one record as a separate gzip member. Headers whose value is None are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    compressor = zlib.compressobj(level=3, wbits=_GZIP_WBITS)
    sink.write(compressor.compress(f"WARC/1.1\r\n{header_lines}\r\n".encode()))
    for data in block:
        sink.write(compressor.compress(data))
    sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_headers(source: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, keyed by lower-case name. Return None at end of file."""
    while (line := source.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record, but found {line[:40]!r}")
    headers, name = {}, ""
    while (
        line := source.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    if "content-length" not in headers:
        raise ValueError("A WARC record has no Content-Length")
    return headers


def _skip_http_headers(source: BinaryIO, remaining: int) -> int:
    """Skip the HTTP status line and headers, and return the number of bytes left in the block."""
    while remaining:
        line = source.readline(min(remaining, _MAX_LINE_BYTES))
        remaining -= len(line)
        if not line.strip(b"\r\n"):
            break
    return remaining


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Stream the payloads of an uncompressed archive. An empty payload yields one empty chunk."""
    while headers := _read_headers(source):
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            remaining = _skip_http_headers(source, remaining)
        hasher = hashlib.sha1(usedforsecurity=False)
        payload_length = remaining
        for chunk_no, start in enumerate(range(0, max(payload_length, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_length)
            data = source.read(end - start)
            if len(data) < end - start:
                raise ValueError(
                    f"The record {headers.get('warc-record-id')} is cut off"
                )
            hasher.update(data)
            yield Chunk(
                headers,
                chunk_no,
                end == payload_length,
                data,
                end,
                encode_base32(hasher.digest()),
            )
