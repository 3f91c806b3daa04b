"""What tasks do with one file. Hashing, archiving and extracting stream it, whatever its size."""

import zlib
from collections.abc import Callable, Iterable, Iterator

from snapfleet.functions.compression import (
    Digest,
    digest_archive,
    gunzip_chunks,
    gzip_chunks,
)
from snapfleet.sources.storage import Storage
from snapfleet.uris import safe_join

# The columns that the functions below return, for `map_rows`.
HASH_RESULT_SCHEMA = "found_size bigint, found_sha1 string"
WRITE_RESULT_SCHEMA = "gz_size bigint, error string"
ARCHIVE_RESULT_SCHEMA = "raw_size bigint, gz_size bigint, sha1 string, error string"
EXTRACT_RESULT_SCHEMA = "verdict string, n_bytes bigint, actual_sha1 string"
# The columns that tell `extract_archive` where to write and what to expect.
DESTINATION_COLUMNS = ["root", "path", "sha1"]


class _FileChangedError(Exception):
    """A file is no longer what it was when it was listed."""


class _ChecksumMismatchError(Exception):
    """An archive holds other bytes than its manifest records."""


def read_file(storage: Storage, root: str, path: str) -> tuple[bytes | None]:
    """A whole file as one value, or null if it cannot be read."""
    try:
        return (storage.read(safe_join(root, path)),)
    except OSError:
        return (None,)


def hash_file(storage: Storage, root: str, path: str) -> tuple[int | None, str | None]:
    """The size and SHA-1 of a file, or nulls if there is none to read."""
    try:
        digest = storage.retrying(
            lambda: Digest.of(storage.chunks(safe_join(root, path)))
        )
    except OSError:
        return None, None
    return digest.n_bytes, digest.sha1


def read_archive_chunks(storage: Storage, root: str, path: str) -> Iterator[bytes]:
    """An object's bytes. Old folders keep some definitions as plain text, which is gzipped on the way."""
    chunks = storage.chunks(safe_join(root, path))
    return gzip_chunks(chunks) if path.endswith(".sql") else chunks


def write_file(
    storage: Storage, root: str, path: str, content: Callable[[], Iterable[bytes]]
) -> tuple:
    """Write the chunks that `content` opens, anew for each attempt; give the size or the error."""
    try:
        return (
            storage.retrying(lambda: storage.write(safe_join(root, path), content())),
            None,
        )
    except OSError as error:
        return None, str(error)


def archive_file(
    storage: Storage,
    source: str,
    listed: tuple[int, int],
    archives: Storage,
    root: str,
    path: str,
) -> tuple:
    """Gzip and hash a file in one pass, provided it keeps its `listed` size and modification time.

    An archive of the same content that an earlier attempt left at `path` is kept instead.
    """

    def unchanged_content() -> Iterator[bytes]:
        yield from storage.chunks(source)
        after = storage.stat(source)
        if (after.size, after.mtime_ns) != listed:
            raise _FileChangedError

    def transfer() -> tuple:
        archive = safe_join(root, path)
        if (earlier := archives.stat(archive)).is_file:
            digest = Digest.of(unchanged_content())
            if digest_archive(archives.chunks(archive)) == (
                digest.n_bytes,
                digest.sha1,
            ):
                return digest.n_bytes, earlier.size, digest.sha1, None
        digest = Digest()
        gz_size = archives.write(
            archive, gzip_chunks(digest.watch(unchanged_content()))
        )
        return digest.n_bytes, gz_size, digest.sha1, None

    try:
        return archives.retrying(transfer)
    except (_FileChangedError, FileNotFoundError):
        return None, None, None, "changed or removed since it was listed"
    except OSError as error:
        return None, None, None, str(error)


def extract_archive(
    storage: Storage,
    archive: Callable[[], Iterable[bytes]],
    root: str,
    path: str,
    sha1: str | None,
) -> tuple:
    """Gunzip an archive to a file, which appears only once its content has the given `sha1`.

    `archive` opens the archive's chunks, anew for each attempt. The verdict is one of those of
    `snapfleet.operators.verification`, or `failed` with the error if the transfer itself did.
    """

    def verified_content(digest: Digest) -> Iterator[bytes]:
        yield from digest.watch(gunzip_chunks(archive()))
        if sha1 is not None and digest.sha1 != sha1:
            raise _ChecksumMismatchError

    def transfer() -> tuple:
        digest = Digest()
        return (
            "ok",
            storage.write(safe_join(root, path), verified_content(digest)),
            digest.sha1,
        )

    try:
        return storage.retrying(transfer)
    except zlib.error:
        return "corrupt", None, None
    except _ChecksumMismatchError:
        return "mismatch", None, None
    except FileNotFoundError:
        return "missing", None, None
    except OSError as error:
        return f"failed: {error}", None, None
