"""Tests that writing and moving files makes no redundant storage requests."""

from pyarrow import fs

from snapfleet import Storage
from tests.helpers import read_folder_files


def test_directory_is_created_only_for_first_file(tmp_path):
    created_dirs = []

    class RecordingFileSystem(fs.LocalFileSystem):
        def create_dir(self, path):
            created_dirs.append(path)
            super().create_dir(path)

    storage = Storage(RecordingFileSystem())
    for name in "xyz":
        assert storage.write(f"{tmp_path}/a/b/{name}", [name.encode()]) == 1
        storage.move(f"{tmp_path}/a/b/{name}", f"{tmp_path}/c/d/{name}")
    assert read_folder_files(tmp_path) == {"c/d/x": b"x", "c/d/y": b"y", "c/d/z": b"z"}
    assert created_dirs == [f"{tmp_path}/a/b", f"{tmp_path}/c/d"]
