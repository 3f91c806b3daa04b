"""Gzip and SHA-1 helpers for chunked streams, and their Arrow UDF equivalents."""

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from snapfleet.functions.batches import python_values
from snapfleet.functions.text import byte_length

CHUNK_BYTES = 4 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Digest:
    """Running byte count and SHA-1 of a stream of chunks."""

    def __init__(self) -> None:
        self.n_bytes = 0
        self._hash = hashlib.sha1(usedforsecurity=False)

    @classmethod
    def of(cls, chunks: Iterable[bytes]) -> "Digest":
        """Consume a stream and return its digest."""
        digest = cls()
        for _ in digest.watch(chunks):
            pass
        return digest

    @property
    def sha1(self) -> str:
        """The SHA-1 of the bytes read so far, in lowercase hex."""
        return self._hash.hexdigest()

    def watch(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        """Yield each chunk while updating the digest, so data can be copied and checksummed in one pass."""
        for chunk in chunks:
            self.n_bytes += len(chunk)
            self._hash.update(chunk)
            yield chunk


def gzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Compress chunks into one gzip member. It has no timestamp, so task retries write identical bytes."""
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    for chunk in chunks:
        yield compressor.compress(chunk)
    yield compressor.flush()


def gunzip_chunks(chunks: Iterable[bytes | None]) -> Iterator[bytes]:
    """Decompress a gzip stream in bounded memory.

    Raises `zlib.error` unless the input consists solely of one or more complete gzip members,
    each with a valid checksum and length. This is stricter than the `gzip` module.
    """
    decompressor = None
    for pending in chunks:
        while pending:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(pending, CHUNK_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is None or not decompressor.eof:
        raise zlib.error("the archive is empty or cut short")


def gzip_bytes(content: bytes) -> bytes:
    """Compress in-memory bytes with gzip."""
    return zlib.compress(content, wbits=_GZIP_WBITS)


def gunzip_bytes(archive: bytes | None) -> bytes | None:
    """Decompress an archive, or return None if it is missing or corrupt."""
    try:
        return b"".join(gunzip_chunks([archive]))
    except zlib.error:
        return None


def gunzip_text(archive: bytes | None) -> str | None:
    """Decompress an archive to text, or return None if it is missing or corrupt."""
    content = gunzip_bytes(archive)
    return None if content is None else content.decode(errors="replace")


def digest_archive(chunks: Iterable[bytes | None]) -> tuple[int | None, str | None]:
    """Return the size and SHA-1 of the decompressed content, or `(None, None)` for an invalid archive."""
    try:
        digest = Digest.of(gunzip_chunks(chunks))
    except zlib.error:
        return None, None
    return digest.n_bytes, digest.sha1


def digest_bytes(archive: bytes | None) -> tuple[int | None, str | None]:
    """Compute `digest_archive` for in-memory bytes, with a fast path for the common case of one small member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        content = decompressor.decompress(archive or b"", CHUNK_BYTES)
    except zlib.error:
        return None, None
    if decompressor.eof and not decompressor.unused_data:
        return len(content), hashlib.sha1(content, usedforsecurity=False).hexdigest()
    return digest_archive([archive])


@F.arrow_udf(BinaryType())
def gzipped(contents: pa.Array) -> pa.Array:
    """Compress each value with gzip, preserving nulls."""
    archives = [
        None if content is None else gzip_bytes(content)
        for content in python_values(contents)
    ]
    return pa.array(archives, pa.binary())


@F.arrow_udf(StructType().add("raw_size", LongType()).add("sha1", StringType()))
def content_digest(archives: pa.Array) -> pa.Array:
    """Return the size and SHA-1 of each archive's content; both are null if it is missing or corrupt."""
    digests = [digest_bytes(archive) for archive in python_values(archives)]
    return pa.array(
        digests, pa.struct([("raw_size", pa.int64()), ("sha1", pa.string())])
    )


@F.arrow_udf(StringType())
def content_text(archives: pa.Array) -> pa.Array:
    """Decompress each archive to text, returning null if it is missing or corrupt."""
    return pa.array(map(gunzip_text, python_values(archives)), pa.string())


def payload_digest_columns() -> list[Column]:
    """Return the `raw_size` and `sha1` columns for `payload`; both are null if it could not be read."""
    return [byte_length("payload").alias("raw_size"), F.sha1("payload").alias("sha1")]


def compressed_payload_columns() -> list[Column]:
    """Return `payload_digest_columns` and the gzipped `payload`, computed from a single read of each row."""
    return [*payload_digest_columns(), gzipped("payload").alias("payload")]
