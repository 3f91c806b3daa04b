"""Tests for the CLI, scratch directories, and running every query on an empty fleet."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from snapfleet import Fleet, cli
from snapfleet.functions import times
from snapfleet.plans import scratch
from snapfleet.session import temporary_results
from tests.helpers import read_folder_files


@pytest.mark.parametrize("query", list(cli.get_all_queries().values()))
def test_empty_fleet_returns_no_rows(result_of, empty_folder, query):
    assert result_of(query, empty_folder) == []


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert scratch.pin(session.range(3)).count() == 3
    assert any(path.endswith(".parquet") for path in read_folder_files(tmp_path))


def test_temporary_results_cleans_up_only_files_created_in_scope(spark):
    existing_df = scratch.pin(spark.range(2))
    with temporary_results(spark):
        files = [
            Path(uri.removeprefix("file://"))
            for uri in scratch.pin(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and existing_df.count() == 2


def test_now_defaults_to_system_time_when_clock_is_not_frozen(
    spark, empty_folder, monkeypatch
):
    monkeypatch.setattr(times, "_fixed_present", None)
    assert (
        abs(
            (
                Fleet.read(spark, empty_folder).now.replace(tzinfo=UTC)
                - datetime.now(UTC)
            ).total_seconds()
        )
        < 60
    )
    assert not any(
        any(query.__defaults__ or ()) for query in cli.get_all_queries().values()
    )


def test_unqualified_path_resolves_to_default_filesystem(spark, monkeypatch):
    assert scratch.qualify_path(spark, "/a/b/") == "/a/b"
    monkeypatch.setitem(
        scratch._default_filesystems,
        spark.sparkContext.applicationId,
        "hdfs://names:8020",
    )
    assert scratch.qualify_path(spark, "/a/b") == "hdfs://names:8020/a/b"
    assert scratch.qualify_path(spark, "s3a://bucket/a/") == "s3a://bucket/a"


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.get_all_queries() if f"`{name}`" not in readme] == []
