"""Tests for interrupted remote storage transfers and repositories with one file per archive."""

import gzip
import json
import uuid
from dataclasses import dataclass, field

import pytest
from pyspark import TaskContext

from snapfleet import Storage
from snapfleet.jobs.backup import take_backups, uniform_requests
from snapfleet.operators.retention import retention_plan
from snapfleet.operators.verification import verify_checksums, verify_definitions
from snapfleet.uris import safe_join, uri_path
from tests.fleets import gz, sha1
from tests.helpers import read_folder_files

FILES = {
    "p/data.bin": b"rows" * 99,
    "p/.sealed": b"",
    "_q/a b%20#?.gz": gz(b"already packed"),
}


@dataclass(frozen=True)
class FlakyStorage(Storage):
    """Fake storage that interrupts each transfer's first attempt, and every attempt for URIs containing `cursed`."""

    tried: set = field(default_factory=set)

    def chunks(self, uri):
        return self._dropping(("get", uri), super().chunks(uri))

    def write(self, uri, chunks):
        return super().write(uri, self._dropping(("put", uri), chunks))

    def _dropping(self, transfer, chunks):
        for chunk in chunks:
            if transfer not in self.tried or "cursed" in transfer[1]:
                self.tried.add(transfer)
                yield chunk[:3]
                raise ConnectionResetError("dropped")
            yield chunk


@dataclass(frozen=True)
class CrashAfterWriteStorage(Storage):
    """Fake storage that simulates executor loss by failing each task's first attempt right after it writes a file."""

    def write(self, uri, chunks):
        size = super().write(uri, chunks)
        if TaskContext.get().attemptNumber() == 0:
            raise MemoryError("made-up loss of an executor")
        return size


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    def failing_chunks():
        yield b"new"
        raise TimeoutError

    storage = Storage()
    storage.write(f"file://{tmp_path}/a.gz", [b"old"])
    with pytest.raises(TimeoutError):
        storage.write(f"file:{tmp_path}/a.gz", failing_chunks())
    assert read_folder_files(tmp_path) == {"a.gz": b"old"}
    assert storage.read(f"{tmp_path}/a.gz") == b"old"


@pytest.mark.parametrize(
    ("error", "n_attempts"), [(ConnectionError(), 3), (FileNotFoundError(), 1)]
)
def test_retries_are_bounded_and_only_for_transient_errors(error, n_attempts):
    attempts = []

    def transfer():
        attempts.append(error)
        raise error

    with pytest.raises(type(error)):
        Storage(attempts=3, pause_seconds=0).retrying(transfer)
    assert len(attempts) == n_attempts


def test_paths_are_literal_and_path_traversal_is_rejected():
    assert (
        uri_path("hdfs://host:8020/a%20b//c#d")
        == uri_path("file:/a%20b/c#d")
        == "/a%20b/c#d"
    )
    assert safe_join("/root", "/a/..b") == "/root/a/..b"
    with pytest.raises(PermissionError):
        safe_join("/root", "a/../../b")
