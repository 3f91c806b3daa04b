"""WARC 1.1 records in Zstandard archives: a dictionary in a skippable frame, followed by one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain
from typing import NamedTuple

import zstandard

MAX_RECORD_BYTES = 1 << 30

# Magic numbers for a Zstandard frame, any skippable frame, and the dictionary frame.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC_RE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_READ_BYTES = 4 << 10
_DOUBLE_CRLF = b"\r\n\r\n"
_HEADER_FIELD_RE = re.compile(r"([!#$%&'*+.^_`|~\w-]+):[ \t]*([^\r\n]*)", re.ASCII)
# Headers required on every record, and the patterns their values must match.
_REQUIRED_HEADERS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_TYPES_WITH_TARGET = {
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
}
# Parse HTTP leniently, since some servers send bare LF instead of CRLF.
_HTTP_HEADER_END_RE = re.compile(rb"\n\r?\n")
_CHUNKED_ENCODING_RE = re.compile(rb"(?im)^transfer-encoding:.*\bchunked")
_CHUNK_SIZE_RE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r?\n")


class Record(NamedTuple):
    """The result of parsing `n_bytes` at `offset`: headers keyed by lowercase name and a payload, or an `error`."""

    offset: int
    n_bytes: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a byte range in an archive is not a valid record."""


def serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize headers and a content block as a WARC record, adding `Content-Length`."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def labelled_digest(data: bytes) -> str:
    """Return a WARC digest header value in the form `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """Compress records into archive frames, using a dictionary trained on the first megabyte."""
    samples, n_bytes = [], 0
    while n_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        n_bytes += len(record)
    if not samples:
        return
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        # Too few records to train a dictionary or to benefit from one.
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield _DICTIONARY_MAGIC + struct.pack(
            "<I", len(compressed_dict)
        ) + compressed_dict
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(samples, records))


def load_dictionary_decompressor(
    chunks: Iterable[bytes], max_bytes: int
) -> zstandard.ZstdDecompressor | None:
    """Return a decompressor using the archive's leading dictionary, or None if it is missing or corrupt."""
    stream = _PeekableStream(chunks)
    if stream.peek(0, 4) == _DICTIONARY_MAGIC:
        with suppress(_CorruptRecordError, zstandard.ZstdError):
            return _build_decompressor(
                _read_skippable_frame(stream, max_bytes), max_bytes
            )
    return None


def read_records(
    chunks: Iterable[bytes],
    max_record_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    decompressor: zstandard.ZstdDecompressor | None = None,
) -> Iterator[Record]:
    """Stream the records of an archive.

    If `chunks` begins mid-archive, pass its offset as `start` and the `decompressor` from
    `load_dictionary_decompressor`. After a corrupt frame, reading resumes at the next frame's magic number.
    """
    stream = _PeekableStream(chunks, start)
    decompressor = decompressor or zstandard.ZstdDecompressor()
    while magic := stream.peek(0, 4):
        offset = stream.offset
        try:
            if _SKIPPABLE_MAGIC_RE.match(magic):
                content = _read_skippable_frame(stream, max_record_bytes)
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(content, max_record_bytes)
                continue
            content = _read_frame(stream, decompressor, max_record_bytes)
            yield Record(offset, stream.offset - offset, *_parse_record(content))
        except (_CorruptRecordError, zstandard.ZstdError) as exc:
            if stream.offset == offset:
                stream.skip_to(_FRAME_MAGIC)
            yield Record(offset, stream.offset - offset, error=str(exc))


class _PeekableStream:
    """A buffered byte stream that supports lookahead from the current `offset`."""

    def __init__(self, chunks: Iterable[bytes], offset: int = 0):
        self.offset = offset
        self._ahead = bytearray()
        self._chunks = filter(None, chunks)

    def peek(self, start: int, end: int) -> bytes:
        while len(self._ahead) < end and (chunk := next(self._chunks, None)):
            self._ahead += chunk
        return bytes(self._ahead[start:end])

    def skip(self, n_bytes: int) -> None:
        del self._ahead[:n_bytes]
        self.offset += n_bytes

    def skip_to(self, marker: bytes) -> None:
        """Advance at least one byte, stopping at the next `marker` or the end of the stream."""
        self.skip(1)
        while (
            index := (window := self.peek(0, _READ_BYTES + len(marker))).find(marker)
        ) < 0 and window:
            self.skip(min(len(window), _READ_BYTES))
        self.skip(max(index, 0))


def _read_skippable_frame(stream: _PeekableStream, max_bytes: int) -> bytes:
    end = 8 + int.from_bytes(stream.peek(4, 8), "little")
    if end > max_bytes or not stream.peek(end - 1, end):
        raise _CorruptRecordError("a skippable frame is cut short or too long")
    content = stream.peek(8, end)
    stream.skip(end)
    return content


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a raw or Zstandard-compressed dictionary."""
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = _read_frame(
            _PeekableStream([dictionary]), zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame(
    stream: _PeekableStream, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the next frame, advancing the stream only if the frame is valid."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    n_read = 0
    while not decoder.eof:
        if not (chunk := stream.peek(n_read, n_read + _READ_BYTES)):
            raise _CorruptRecordError("the archive ends inside a frame")
        content += decoder.decompress(chunk)
        n_read += len(chunk)
        if len(content) > max_bytes:
            raise _CorruptRecordError(f"the frame holds more than {max_bytes} bytes")
    stream.skip(n_read - len(decoder.unused_data))
    return bytes(content)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Check that a frame contains exactly one valid record, and return its headers and payload."""
    raw_headers, separator, rest = record.partition(_DOUBLE_CRLF)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise _CorruptRecordError("the record does not begin with a known WARC version")
    fields = list(map(_HEADER_FIELD_RE.fullmatch, lines))
    if not separator or not all(fields):
        raise _CorruptRecordError("the header is malformed")
    headers = {field[1].lower(): field[2].rstrip() for field in fields}
    names = [field[1].lower() for field in fields]
    for name, pattern in _REQUIRED_HEADERS.items():
        if names.count(name) != 1 or not pattern.fullmatch(headers[name]):
            raise _CorruptRecordError(f"{name} is missing, repeated or malformed")
    if headers["warc-type"] in _TYPES_WITH_TARGET and not headers.get(
        "warc-target-uri"
    ):
        raise _CorruptRecordError("warc-target-uri is missing")
    length = int(headers["content-length"])
    if rest[length:] != _DOUBLE_CRLF:
        raise _CorruptRecordError("content-length is not the length of the block")
    block = rest[:length]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    body, payload = _extract_http_body(block) if is_http else (block, block)
    _check_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so its digest cannot be verified.
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        # The spec defines the digest over the decoded payload, but many crawlers hash the raw chunked body.
        _check_digest(headers, "warc-payload-digest", payload, body)
    return headers, payload


def _extract_http_body(message: bytes) -> tuple[bytes, bytes]:
    """Return an HTTP message's body, both raw and with chunked transfer encoding removed."""
    if not (header_end := _HTTP_HEADER_END_RE.search(message)):
        return b"", b""
    body = message[header_end.end() :]
    return body, (
        _decode_chunked(body)
        if _CHUNKED_ENCODING_RE.search(message, 0, header_end.start())
        else body
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it is not a complete sequence of chunks.

    Some crawlers decode the body but keep the `Transfer-Encoding` header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_RE.match(body, position):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return body


def _check_digest(headers: dict[str, str], name: str, *candidates: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")

    def matches(data: bytes) -> bool:
        digest = hashlib.new(algorithm, data).digest()
        return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
            digest
        ).decode().lower().rstrip("=")

    if algorithm in ("md5", "sha1", "sha256", "sha512") and not any(
        map(matches, candidates)
    ):
        raise _CorruptRecordError(f"{name} does not match")
