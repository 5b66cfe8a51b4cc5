"""Encode and decode individual WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping

HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")


class _ChunkReader(io.RawIOBase):
    """A readable binary stream backed by an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    computed_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    all_fields = {**fields, **computed_fields}.items()
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", level, mtime=0
    )


def decode_records(
    archive: bytes | Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive.

    Field names are lowercased. Chunked input is consumed lazily, one record at a time. Raises
    ValueError or EOFError if the archive is corrupt or truncated.
    """
    stream = io.BufferedReader(
        _ChunkReader([archive] if isinstance(archive, bytes) else archive)
    )
    if stream.peek().startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t\r\n")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t\r\n")
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the trailing blank line) and payload."""
    header_end = (
        _HTTP_HEADER_END.search(block).end() if block.startswith(b"HTTP/") else 0
    )
    return block[:header_end], block[header_end:]


def sanitize_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters. A null or empty URL becomes about:blank."""
    return _UNSAFE_IN_URI.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )
