"""Tests for streaming JSON manifest parsing, with the standard library as reference. All corruption is synthetic."""

import json
import tracemalloc
from collections import deque
from dataclasses import dataclass, field

import pytest
from hypothesis import strategies as st

from snapfleet import Storage
from snapfleet.functions.compression import gzip_chunks
from snapfleet.plans.tasks import create_local_df
from snapfleet.sources.manifest_json import (
    MANIFEST_FILE,
    UNCOMPRESSED_MANIFEST_FILE,
    FALLBACK_MANIFEST_FILE,
    manifest_nodes,
    read_manifests,
)
from tests.fleets import gz
from tests.helpers import collect_tuples

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=12,
)


def get_result_or_error(read_fn) -> object:
    try:
        return read_fn()
    except ValueError:
        return ValueError


@dataclass(frozen=True)
class SyntheticManifestStorage(Storage):
    """Storage stub that generates manifests lazily. The first read fails midstream with a connection reset."""

    opening: bytes = b""
    opened: list = field(default_factory=list)

    def chunks(self, uri):
        self.opened.append(uri)
        for index, chunk in enumerate(filter(None, gzip_chunks(self._text(int(uri))))):
            if index == 2 and len(self.opened) == 1:
                raise ConnectionResetError("dropped")
            yield chunk

    def _text(self, n_files):
        yield b'{"dbs": {"d": {"tables": {"t": {"files": {' + self.opening
        for n in range(n_files):
            yield b'"part_%d/data.bin": {"size": %d, "sha1": "%040x"}, ' % (
                n,
                n,
                pow(3, n + 100, 2**160),
            )
        yield b'"last": null}}}}}, "version": 1}'


@pytest.mark.parametrize(
    ("opening", "state"), [(b"", "ok"), (b'"first": {"size": 1,, ', "unreadable")]
)
def test_memory_usage_is_bounded_for_large_manifests(opening, state):
    storage = SyntheticManifestStorage(pause_seconds=0, opening=opening)
    n_files = 30_000
    tracemalloc.start()
    nodes = manifest_nodes(
        storage, [{"file_name": MANIFEST_FILE, "content": str(n_files)}]
    )
    ((n_preceding_nodes, root_node),) = deque(enumerate(nodes), maxlen=1)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert json.loads(root_node[-2])["state"] == state and n_preceding_nodes == (
        n_files + 3 if state == "ok" else 0
    )
    assert peak_bytes < 1 << 20, "the text alone has nearly 3 MiB"


def test_ignores_malformed_documents_and_keeps_last_duplicate_key(spark):
    def build_manifest(tables: str, suffix: str = '"version": 1}') -> bytes:
        return (
            '{"dbs": {"d": {"tables": {%s}}, "bare": null}, %s' % (tables, suffix)
        ).encode()

    stale = '"t": {"files": {"stale": {"size": 1}}}'
    fresh = '"t": {"files": {"fresh": {"size": 2}}}'
    duplicate_keys = f'{stale}, "t": {{"files": {{"gone": {{}}}}, "files": {{"a": {{"size": 3}}, "a": {{"size": 4}}}}}}'
    files = [
        (1, MANIFEST_FILE, gz(build_manifest(stale, '"version": 1, "type": 7}'))),
        (1, FALLBACK_MANIFEST_FILE, gz(build_manifest(fresh))),
        (2, MANIFEST_FILE, gz(build_manifest(stale))[:-1]),
        (3, UNCOMPRESSED_MANIFEST_FILE, build_manifest(stale, '"version": 2}')),
        (3, FALLBACK_MANIFEST_FILE, gz(build_manifest(fresh))),
        (4, UNCOMPRESSED_MANIFEST_FILE, build_manifest(duplicate_keys)),
        (
            5,
            UNCOMPRESSED_MANIFEST_FILE,
            build_manifest(
                r'"t": {"files": {"\ud800": {"sha1": "\udfff"}}}, "u": null'
            ),
        ),
        (6, UNCOMPRESSED_MANIFEST_FILE, build_manifest(stale) + b"{}"),
        (7, UNCOMPRESSED_MANIFEST_FILE, b"null"),
    ]
    files_df = create_local_df(
        spark, files, "server_id bigint, file_name string, payload binary"
    )
    manifests = read_manifests(
        files_df.selectExpr("*", "'20240101_000000F' AS snapshot_name")
    )

    assert collect_tuples(manifests.heads(), "server_id", "state", "source_file") == [
        (1, "ok", FALLBACK_MANIFEST_FILE),
        (2, "unreadable", None),
        (3, "unsupported", UNCOMPRESSED_MANIFEST_FILE),
        (4, "ok", UNCOMPRESSED_MANIFEST_FILE),
        (5, "ok", UNCOMPRESSED_MANIFEST_FILE),
        (6, "unreadable", None),
        (7, "unreadable", None),
    ]
    assert collect_tuples(manifests.files(), "server_id", "file_name", "size") == [
        (1, "fresh", 2),
        (4, "a", 4),
        (5, "?", None),
    ]
    file_counts = collect_tuples(
        manifests.with_file_counts(manifests.tables()),
        "server_id",
        "table_name",
        "n_files",
    )
    assert file_counts == [(1, "t", 1), (4, "t", 1), (5, "t", 1), (5, "u", 0)]
