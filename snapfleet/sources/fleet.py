"""The tables that describe a fleet of database servers and their backups."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapfleet.functions.times import truncate_to_utc_second
from snapfleet.plans.scratch import pin
from snapfleet.sources.objects import Objects, TableObjects

_FILTER_TYPE = "array<struct<db_name: string, table_names: array<string>>>"

SCHEMAS = {
    "server_configs": f"""
        server_id bigint, host_name string, backend string, num_workers int, keep_fulls int,
        backup_filter {_FILTER_TYPE}, restore_filter {_FILTER_TYPE}, cut_replicated boolean,
        disk_fallback boolean, disk_strict boolean, job_modes array<string>, backup_type string,
        partition_arg string, restore_name string""",
    "server_disks": """
        server_id bigint, origin string, disk_name string, root_path string, free_bytes bigint""",
    "live_tables": """
        server_id bigint, db_name string, table_name string, db_engine string, table_uuid string,
        table_engine string, ddl string""",
    "live_dirs": """
        server_id bigint, db_name string, table_name string, dir_name string,
        partition_label string, disk_name string, is_active boolean, n_rows bigint,
        modified_at timestamp_ntz""",
    "frozen_files": """
        server_id bigint, db_name string, table_name string, disk_name string, file_path string,
        payload binary, modified_at timestamp_ntz""",
    "repo_entries": """
        server_id bigint, entry_name string, is_dir boolean, modified_at timestamp_ntz""",
    "repo_objects": """
        server_id bigint, object_path string, payload binary, modified_at timestamp_ntz""",
    "manifest_heads": """
        server_id bigint, snapshot_name string, backup_type string, format_version int,
        start_date string, stop_date string, ref_names array<string>, read_error string""",
    "manifest_tables": """
        server_id bigint, snapshot_name string, db_name string, table_name string, db_dir string,
        table_dir string, backup_status string, partition_labels array<string>,
        dir_names array<string>, ddl_size bigint, ddl_sha1 string""",
    "manifest_files": """
        server_id bigint, snapshot_name string, db_name string, table_name string,
        file_name string, raw_size bigint, gz_size bigint, sha1 string, ref_name string,
        disk_name string""",
    "legacy_manifests": """
        server_id bigint, snapshot_name string, file_name string, payload binary,
        modified_at timestamp_ntz""",
    "legacy_objects": """
        server_id bigint, object_path string, payload binary, modified_at timestamp_ntz""",
    "run_log": """
        log_id bigint, run_id bigint, server_id bigint, job_mode string, snapshot_name string,
        logged_at timestamp_ntz, received_at timestamp_ntz, event_kind string, db_name string,
        table_name string, fail_kind string, n_bytes bigint, message string""",
}


def table_location(folder: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory within a fleet's folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class Fleet:
    """Exposes the tables in `SCHEMAS` as lazily loaded DataFrame attributes.

    `now` is the as-of time of the data, in UTC. It is used to name new snapshots and determine
    what is overdue or stale, which makes reruns deterministic.
    """

    server_configs: DataFrame
    server_disks: DataFrame
    live_tables: DataFrame
    live_dirs: DataFrame
    frozen_files: DataFrame
    repo_entries: DataFrame
    repo_objects: DataFrame
    manifest_heads: DataFrame
    manifest_tables: DataFrame
    manifest_files: DataFrame
    legacy_manifests: DataFrame
    legacy_objects: DataFrame
    run_log: DataFrame

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame],
        now: datetime | None = None,
        objects: Callable[[], Objects] | None = None,
    ) -> None:
        self.spark = spark
        self.now = truncate_to_utc_second(now)
        self._load, self._objects = load, objects

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, now: datetime | None = None
    ) -> "Fleet":
        """Create a fleet backed by the Parquet tables in `folder`."""

        def load(name: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[name]).parquet(
                table_location(folder, name)
            )

        return cls(spark, load, now)

    def objects(self) -> Objects:
        """Return an accessor for filtering and reading `repo_objects` without shuffling their payloads."""
        return self._objects() if self._objects else TableObjects(self.repo_objects)

    def replace(self, **tables: DataFrame) -> "Fleet":
        """Return a copy of this fleet with the given tables replaced.

        A replacement with a `payload` column is materialized on first use, since jobs read payloads in place.
        """
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown)}")

        def load(name: str) -> DataFrame:
            if name not in tables:
                return getattr(self, name)
            df = tables[name]
            return pin(df.drop("address", "gz_size")) if "payload" in df.columns else df

        return Fleet(
            self.spark,
            load,
            self.now,
            None if "repo_objects" in tables else self._objects,
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = self._load(name)
        setattr(self, name, table)
        return table
