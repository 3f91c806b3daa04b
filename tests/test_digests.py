"""Tests for hashing in-memory archives. All data and corruption are synthetic."""

from unittest.mock import patch

import pytest

from snapfleet.functions import compression
from snapfleet.functions.compression import (
    CHUNK_BYTES,
    digest_archive,
    digest_bytes,
    gzip_bytes,
)
from tests.fleets import sha1

SMALL_GZIP = gzip_bytes(b"rows")
GZIP_CASES = {
    "null": None,
    "no bytes": b"",
    "no content": gzip_bytes(b""),
    "cut short": SMALL_GZIP[:-1],
    "wrong checksum": SMALL_GZIP[:-8] + bytes(4) + SMALL_GZIP[-4:],
    "trailing bytes": SMALL_GZIP + b"\0",
    "two members": SMALL_GZIP * 2,
    "one chunk": gzip_bytes(bytes(CHUNK_BYTES)),
    "over a chunk": gzip_bytes(bytes(CHUNK_BYTES + 1)),
}


@pytest.mark.parametrize("kind", GZIP_CASES)
def test_in_memory_digest_matches_streaming_digest(kind):
    assert digest_bytes(GZIP_CASES[kind]) == digest_archive([GZIP_CASES[kind]])


def test_small_archive_skips_streaming_decompression():
    with patch.object(compression, "gunzip_chunks", side_effect=AssertionError):
        assert digest_bytes(SMALL_GZIP) == (4, sha1(b"rows"))
