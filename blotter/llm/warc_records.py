"""Streaming reader and writer for WARC 1.1 files (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha1
from itertools import chain, repeat
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyarrow.fs import FileSystem

GZIP_LEVEL = 3
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES, _LARGEST_MEMBER = 32 << 10, 8 << 20


@dataclass
class WarcRecord:
    """A WARC record's header fields and content block.

    A parsed record retains its raw header in ``head`` and, if it was compressed on its own, its
    gzip ``member``. This allows it to be copied byte for byte without recompression.
    """

    fields: dict[str, str | None]
    block: bytes
    head: bytes | None = None
    member: bytes | None = None

    def field(self, name: str) -> str | None:
        """Return a header field's value, matching its name case-insensitively."""
        if name in self.fields:
            return self.fields[name]
        return next(
            (v for k, v in self.fields.items() if k.lower() == name.lower()), None
        )

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. A non-HTTP block is treated as payload."""
        if not self.block.startswith(b"HTTP/"):
            return b"", self.block
        header, blank_line, payload = self.block.partition(_BLANK_LINE)
        return header + blank_line, payload

    def encode(self) -> bytes:
        lines = (
            f"{name}: {value}"
            for name, value in self.fields.items()
            if value is not None
        )
        header = self.head or "\r\n".join(("WARC/1.1", *lines)).encode()
        return b"".join((header, _BLANK_LINE, self.block, _BLANK_LINE))


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC files."""
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def build_record(
    kind: str, location: str, date: str, block: bytes, fields: dict
) -> WarcRecord:
    """Build a record with an id derived from ``location``, so that task retries are idempotent."""
    common_fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid5(NAMESPACE_URL, location)}>",
        "WARC-Date": date,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    return WarcRecord(common_fields | fields, block)


def write_archive(uri: str, records: Iterable[WarcRecord], date: str) -> None:
    """Write a ``warcinfo`` record and ``records`` to a temporary file, then move it to ``uri``."""
    fs, path = FileSystem.from_uri(uri)
    folder, _, name = path.rpartition("/")
    warcinfo_fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
    warcinfo = build_record(
        "warcinfo", uri, date, b"format: WARC File Format 1.1\r\n", warcinfo_fields
    )
    temp_path = f"{folder}/_{uuid4().hex}.pending"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for record in chain([warcinfo], records):
            archive.write(
                record.member or gzip.compress(record.encode(), GZIP_LEVEL, mtime=0)
            )
    fs.move(temp_path, path)


def read_archive(uri: str) -> Iterator[WarcRecord]:
    """Yield records from a ``.warc`` or ``.warc.gz`` file. Raise if it is corrupt or truncated."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as archive:
        chunks, buffer = iter(partial(archive.read, _CHUNK_BYTES), b""), bytearray()
        segments = (
            _decompress_chunks(chunks, uri)
            if path.endswith(".gz")
            else zip(chunks, repeat(None))
        )
        for content, member in segments:
            at_segment_start = not buffer
            buffer += content
            while record := _pop_record(buffer, uri):
                record.member, at_segment_start = (
                    member if at_segment_start and not buffer else None
                ), False
                yield record
    if buffer:
        raise ValueError(f"{uri} is cut off in a record")


def _decompress_chunks(
    chunks: Iterable[bytes], uri: str
) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield decompressed segments, each with its compressed bytes if it is a full gzip member."""
    decompressor = zlib.decompressobj(31)
    content = bytearray()
    compressed = bytearray()
    is_full_member = True
    for chunk in chunks:
        while chunk:
            content += decompressor.decompress(chunk)
            compressed += chunk[: len(chunk) - len(decompressor.unused_data)]
            chunk = decompressor.unused_data
            if decompressor.eof or len(content) > _LARGEST_MEMBER:
                yield content, (
                    compressed if is_full_member and decompressor.eof else None
                )
                content = bytearray()
                compressed = bytearray()
                is_full_member = decompressor.eof
            if decompressor.eof:
                decompressor = zlib.decompressobj(31)
    if compressed or not is_full_member:
        raise ValueError(f"{uri} is cut off in a gzip member")


def _pop_record(buffer: bytearray, uri: str) -> WarcRecord | None:
    """Remove and return the first record in the buffer, or return None if it is incomplete."""
    if not buffer.startswith(b"WARC/"[: len(buffer)]):
        raise ValueError(
            f"{uri} has {bytes(buffer[:40])!r} where a record should start"
        )
    header_end = buffer.find(_BLANK_LINE)
    if header_end < 0:
        return None
    header = bytes(buffer[:header_end])
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    record = WarcRecord({name: value.strip() for name, _, value in lines}, b"", header)
    start = header_end + len(_BLANK_LINE)
    end = start + int(record.field("Content-Length") or 0)
    if len(buffer) < end + len(_BLANK_LINE):
        return None
    if not buffer.startswith(_BLANK_LINE, end):
        raise ValueError(f"{uri} has a record that is longer than it says")
    record.block = bytes(buffer[start:end])
    del buffer[: end + len(_BLANK_LINE)]
    return record
