"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

CRLF = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_GZIP_MAGIC = b"\x1f\x8b"
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class FormatError(ValueError):
    """Raised for malformed WARC records or invalid chunked transfer encoding."""


def sha1_base32(payload: bytes) -> str:
    """Return the SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record_uri(name: str) -> str:
    """Build a deterministic record ID, so that a retried task writes the same one."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def encode_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap a payload in an HTTP response with chunked transfer encoding."""
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(
        [RESPONSE_HEAD, *(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])]
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return the HTTP response body, stripping any chunk sizes, extensions and trailers."""
    if not (header_end := _HEAD_END.search(block)):
        raise FormatError("no end of HTTP headers")
    pos, chunks = header_end.end(), []
    if not _CHUNKED.search(block, 0, header_end.start()):
        return block[pos:]
    while size_line := _CHUNK_SIZE.match(block, pos):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        pos = size_line.end() + size + len(CRLF)
        if block[pos - len(CRLF) : pos] != CRLF:
            break
        chunks.append(block[size_line.end() : size_line.end() + size])
    raise FormatError("bad chunk framing")


def serialize_segments(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, splitting it into segments if its block exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield serialize_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, pos in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_uri(f"{origin_id}#{number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if pos + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(continuation, block[pos : pos + segment_bytes])


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * CRLF
    )


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` per record of a plain or gzipped file, lowercasing field names."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise FormatError("no version line")
            fields = _fields(stream)
            length = int(fields["content-length"])
            if (
                len(block := stream.read(length)) != length
                or stream.read(4) != 2 * CRLF
            ):
                raise FormatError("wrong content length")
            yield fields, block
    except (
        EOFError,
        KeyError,
        OSError,
        OverflowError,
        ValueError,
        zlib.error,
    ) as error:
        raise FormatError(f"unreadable archive: {error}") from error


def _fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
