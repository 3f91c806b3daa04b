"""Byte-level access to local and remote file systems, with atomic writes and bounded retries."""

import errno
import logging
import posixpath
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from typing import TypeVar

from pyarrow import ArrowException, NativeFile, fs

from snapfleet.functions.compression import CHUNK_BYTES
from snapfleet.uris import split_uri

_log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Matches the temporary file name used while a write is in progress.
TEMP_FILE_PATTERN = r"\.[0-9a-f]{32}\.tmp"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Non-retryable error codes.
_PERMANENT_ERRORS = {
    errno.EACCES,
    errno.EEXIST,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOENT,
    errno.ENOTDIR,
    errno.EPERM,
    errno.EROFS,
}


@dataclass(frozen=True)
class Storage:
    """File system client for Spark tasks.

    By default the URI scheme selects an Arrow file system (local, HDFS, S3, GCS, Azure).
    Pass `filesystem` for anything else, such as an fsspec SFTP or WebDAV client wrapped in
    `pyarrow.fs.PyFileSystem`. A transfer is tried up to `attempts` times in total, with exponential
    backoff. Each task keeps `transfers` remote transfers in flight to hide their latency.
    """

    filesystem: fs.FileSystem | None = None
    attempts: int = 5
    pause_seconds: float = 1.0
    transfers: int = 8
    _mounts: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def reaches(self, uri: str) -> bool:
        """Return whether a file system is available for `uri`. Spark supports some that Arrow does not."""
        try:
            self._locate(uri)
        except (OSError, ArrowException):
            return False
        return True

    def threads_for(self, uri: str) -> int:
        """Return the number of concurrent transfers a task should run for `uri`."""
        return (
            1
            if isinstance(self._locate(uri)[0], fs.LocalFileSystem)
            else self.transfers
        )

    def retrying(self, transfer: Callable[[], Result]) -> Result:
        """Run a transfer, retrying from the start on transient errors."""
        for attempt in range(self.attempts - 1):
            try:
                return transfer()
            except OSError as error:
                if (
                    isinstance(error, FileNotFoundError)
                    or error.errno in _PERMANENT_ERRORS
                ):
                    raise
                _log.info("attempt %d of a transfer failed: %s", attempt + 1, error)
                time.sleep(self.pause_seconds * 2**attempt)
        return transfer()

    def stat(self, uri: str) -> fs.FileInfo:
        """Return the type, size and modification time of the entry at `uri`."""
        filesystem, path = self._locate(uri)
        return filesystem.get_file_info(path)

    def exists(self, uri: str) -> bool:
        """Return whether a file or directory exists at `uri`."""
        return self.stat(uri).type != fs.FileType.NotFound

    def children(
        self, uri: str, recursive: bool = False
    ) -> list[tuple[str, fs.FileInfo]]:
        """List entries by relative path, including empty and hidden files. A missing directory has no entries."""
        filesystem, path = self._locate(uri)
        selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        entries = self.retrying(lambda: filesystem.get_file_info(selector))
        return [(info.path.removeprefix(path).lstrip("/"), info) for info in entries]

    def chunks(self, uri: str) -> Iterator[bytes]:
        """Stream a file's raw bytes, disabling Arrow's automatic decompression of `.gz` files."""
        filesystem, path = self._locate(uri)
        with filesystem.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk

    def steady_chunks(self, uri: str) -> Iterator[bytes]:
        """Stream `chunks`, resuming at the current offset after a transient error, for readers that cannot restart."""
        offset, stream = 0, None

        def read_next_chunk() -> bytes | None:
            nonlocal stream
            # `stream` stays None if the read raises, so the next attempt opens a new one.
            current, stream = stream or _skip_bytes(offset, self.chunks(uri)), None
            chunk, stream = next(current, None), current
            return chunk

        while (chunk := self.retrying(read_next_chunk)) is not None:
            offset += len(chunk)
            yield chunk

    def open(self, uri: str) -> NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self._locate(uri)
        return filesystem.open_input_file(path)

    def read(self, uri: str) -> bytes:
        """Read an entire file into memory."""
        return self.retrying(lambda: b"".join(self.chunks(uri)))

    def write(self, uri: str, chunks: Iterable[bytes]) -> int:
        """Write a file atomically and return its stored size.

        If `chunks` raises, even after its last chunk, any existing file at `uri` is left unchanged.
        """
        filesystem, path = self._locate(uri)
        parent_dir = posixpath.dirname(path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
        try:
            with _create_with_parent_dir(
                filesystem, parent_dir, filesystem.open_output_stream, temp_path, None
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            filesystem.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise
        return filesystem.get_file_info(path).size

    @contextmanager
    def provisional(self, uri: str, content: bytes) -> Iterator[None]:
        """Write a new file, and delete it if the `with` block raises."""
        if self.exists(uri):
            raise FileExistsError(
                errno.EEXIST, "only a new file can be provisional", uri
            )
        self.retrying(lambda: self.write(uri, [content]))
        try:
            yield
        except BaseException:
            filesystem, path = self._locate(uri)
            filesystem.delete_file(path)
            raise

    def move(self, source: str, destination: str) -> None:
        """Rename a file within one file system."""
        filesystem, path = self._locate(destination)
        _create_with_parent_dir(
            filesystem,
            posixpath.dirname(path),
            filesystem.move,
            self._locate(source)[1],
            path,
        )

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory that Spark readers ignore, and delete it on exit."""
        uri = f"{parent}/.staging-{uuid.uuid4().hex}"
        filesystem, path = self._locate(uri)
        filesystem.create_dir(path)
        try:
            yield uri
        finally:
            filesystem.delete_dir(path)

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = split_uri(uri)
        if self.filesystem is not None:
            return self.filesystem, authority + path
        root = f"{_ARROW_SCHEMES.get(scheme, scheme or 'file')}://{authority}/"
        if root not in self._mounts:
            self._mounts[root] = fs.FileSystem.from_uri(root)
        filesystem, base = self._mounts[root]
        return filesystem, base.rstrip("/") + path


def _create_with_parent_dir(
    filesystem: fs.FileSystem,
    parent_dir: str,
    create: Callable[..., Result],
    *args: object,
) -> Result:
    """Create a file, creating `parent_dir` only if the first attempt fails, since it usually exists.

    Backends report a missing directory in different ways. Connection errors are left to `Storage.retrying` for backoff.
    """
    try:
        return create(*args)
    except OSError as error:
        if isinstance(error, (ConnectionError, TimeoutError)):
            raise
    filesystem.create_dir(parent_dir)
    return create(*args)


def _skip_bytes(n_bytes: int, chunks: Iterable[bytes]) -> Iterator[bytes]:
    for chunk in chunks:
        if len(chunk) > n_bytes:
            yield chunk[n_bytes:]
        n_bytes = max(n_bytes - len(chunk), 0)
