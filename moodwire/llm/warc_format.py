"""Read and write WARC records (ISO 28500) as a stream of bounded-size chunks.

Each chunk has a ``record_id``, a zero-based ``chunk_no``, an ``is_last`` flag and a slice of the
payload in ``data``. The first chunk also has the WARC ``headers`` and the raw ``http_head``. The
reader adds the cumulative payload length and SHA-1. Records are never buffered in full.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "digest_ok": pa.bool_(),
    }
)

_MAX_HEAD_BYTES = 1 << 24
_GZIP_WBITS = 31


class MalformedRecordError(ValueError):
    """Raised when a record in an archive or chunk table is invalid or contradicts its headers."""


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in an uncompressed stream.

    An empty payload yields one empty chunk. ``digest_ok`` is set only on the last chunk of a
    non-revisit record that declares a SHA-1 payload digest.
    """
    while version := stream.readline(_MAX_HEAD_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedRecordError(f"expected a record, found {version[:40]!r}")
        headers = _parse_headers(_read_header_block(stream, _MAX_HEAD_BYTES))
        fields = _headers_to_dict(headers)
        if (
            not fields.get("content-length", "").isdecimal()
            or "warc-record-id" not in fields
        ):
            raise MalformedRecordError("a record lacks its length or its id")
        record_id = fields["warc-record-id"]
        remaining = int(fields["content-length"])
        http_head = b""
        if fields.get("content-type", "").startswith("application/http"):
            http_head = _read_header_block(stream, min(remaining, _MAX_HEAD_BYTES))
        payload_size = remaining = remaining - len(http_head)
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_no in count():
            data = stream.read(read_size := min(remaining, chunk_bytes))
            if len(data) < read_size:
                raise MalformedRecordError(f"the archive ends inside {record_id}")
            digest.update(data)
            remaining -= read_size
            yield {
                "record_id": record_id,
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "headers": None if chunk_no else headers,
                "http_head": None if chunk_no else http_head,
                "data": data,
                "bytes_so_far": payload_size - remaining,
                "sha1_so_far": digest.hexdigest(),
                "digest_ok": (
                    None if remaining else _digest_matches(fields, digest.digest())
                ),
            }
            if not remaining:
                break


def write_chunks(
    chunks: Iterable[dict], stream: BinaryIO, level: int
) -> Iterator[dict]:
    """Write ordered chunks as one gzip member per record, yielding its id, offset and length."""
    chunks = iter(chunks)
    for chunk in chunks:
        record_id = chunk["record_id"]
        offset = stream.tell()
        headers, http_head = chunk["headers"] or [], chunk["http_head"] or b""
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        header_lines = "".join(
            f"{header['name']}: {header['value']}\r\n" for header in headers
        )
        stream.write(
            compressor.compress(f"WARC/1.1\r\n{header_lines}\r\n".encode() + http_head)
        )
        length = len(http_head)
        for chunk_no in count():
            if not chunk or (chunk["record_id"], chunk["chunk_no"]) != (
                record_id,
                chunk_no,
            ):
                raise MalformedRecordError(
                    f"chunk {chunk_no} of {record_id} is missing or repeated"
                )
            stream.write(compressor.compress(chunk["data"]))
            length += len(chunk["data"])
            if chunk["is_last"]:
                break
            chunk = next(chunks, None)
        if length != int(_headers_to_dict(headers).get("content-length", -1)):
            raise MalformedRecordError(
                f"{record_id} has {length} bytes, which is not its declared length"
            )
        stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        yield {
            "record_id": record_id,
            "offset": offset,
            "length": stream.tell() - offset,
        }


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping after ``max_bytes`` at most."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> list[dict]:
    headers = []
    for line in header_block.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")) and headers:
            headers[-1]["value"] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append({"name": name, "value": value.strip()})
    return headers


def _headers_to_dict(headers: list[dict]) -> dict[str, str]:
    return {header["name"].lower(): header["value"] for header in headers}


def _digest_matches(fields: dict[str, str], sha1: bytes) -> bool | None:
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm != "SHA1" or fields.get("warc-type") == "revisit":
        return None
    return expected_digest in (sha1.hex().upper(), base64.b32encode(sha1).decode())
