"""Read and modify file-based tables through the Spark catalog.

A partition is identified by its path relative to the table, such as `day=2024-01-05`. Partition lists
stay in DataFrames; only the batch needed for a SQL statement is collected to the driver.
"""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfleet.functions.paths import extract_uri_path, percent_decode
from snapfleet.functions.text import matches_pattern
from snapfleet.plans.joins import lookup_join, union
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import run_concurrently, create_local_df
from snapfleet.uris import uri_path

# Columns that identify a partition: the quoted table name and the partition path.
PARTITION_KEY = ["table", "partition"]
# Maximum number of tables per query plan.
TABLES_PER_BATCH = 100
PARTITIONS_PER_STATEMENT = 500

_LOOKUPS_PER_BATCH = 10_000
_PARTITION_LOCATION_SCHEMA = "table string, partition string, folder string"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_IDENTIFIER_PATTERN = r"(?:`(?:[^`]|``)*`|\w+)"


@dataclass(frozen=True)
class CatalogTable:
    """A reference to a table in the session's catalog. The table may not exist yet."""

    spark: SparkSession
    db_name: str
    table_name: str

    @property
    def name(self) -> str:
        """The quoted name, for use in SQL."""
        return f"{_quote_identifier(self.db_name)}.{_quote_identifier(self.table_name)}"

    def definition(self) -> str:
        """Return the table's `CREATE TABLE` statement."""
        return self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()[0]

    def partition_columns(self) -> list[str]:
        """Return the partition column names, if any."""
        return self._describe().get("partition_columns", [])

    def location(self, partition: str | None = None) -> str:
        """Return the location of the table, or of a partition, which may be outside the table directory."""
        return self._describe(partition)["location"].rstrip("/")

    def partitions(self, like: str | None = None) -> DataFrame:
        """List a partitioned table's partitions as `PARTITION_KEY` rows, optionally filtered by a `LIKE` pattern."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}").select(
            F.lit(self.name).alias("table"), "partition"
        )
        return partitions_df.where(
            matches_pattern("partition", F.lit(like).cast("string"))
        )

    def usual_folders(self, min_path: str, max_path: str) -> DataFrame:
        """Return the partitions that Spark reads from the default `<location>/<partition>`, with that `folder`.

        Checking that the directory exists is not enough, since a partition may have a custom location.
        Instead, this scans the partitions with unescaped paths from `min_path` to `max_path`, without
        reading any data columns. That is only cheap for Parquet, so other formats return no rows.
        """
        description = self._describe()
        if description.get("provider", "").lower() != "parquet":
            return create_local_df(self.spark, [], _PARTITION_LOCATION_SCHEMA)
        columns = description["partition_columns"]
        location = description["location"].rstrip("/")
        df = self.spark.read.options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        ).table(self.name)
        metadata = df.metadataColumn("_metadata")
        path_from_values = F.concat_ws("/", *map(_partition_path_segment, columns))
        df = df.where(
            path_from_values.between(min_path, max_path) & (metadata["row_index"] == 0)
        )
        parent_dir = F.regexp_replace(
            extract_uri_path(percent_decode(metadata["file_path"])), r"/[^/]*\z", ""
        )
        scanned_df = (
            df.select(path_from_values, parent_dir)
            .toDF("by_values", "folder")
            .distinct()
        )

        partition = F.substring_index("folder", "/", -len(columns))
        is_default_location = F.col("folder") == F.concat(
            F.lit(f"{uri_path(location)}/"), partition
        )
        default_dirs_df = scanned_df.where(
            is_default_location & (percent_decode(partition) == F.col("by_values"))
        )
        locations_df = default_dirs_df.select(
            F.lit(self.name), partition, F.concat(F.lit(f"{location}/"), partition)
        )
        return locations_df.toDF(*PARTITION_KEY, "folder")

    def create_if_absent(self, ddl: str, database_location: str | None = None) -> None:
        """Create the database and this table if they do not exist, using the DDL of any table.

        The DDL's `LOCATION` clause is removed so that the new table never points at the source table's files.
        """
        location_clause = (
            f" LOCATION {_quote_literal(database_location)}"
            if database_location
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.db_name)}{location_clause}"
        )
        header_match = re.match(
            rf"CREATE TABLE {_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})*", ddl
        )
        if not header_match:
            raise ValueError(
                f"the stored definition of {self.name} is no CREATE TABLE statement"
            )
        body = re.sub(r"(?m)^LOCATION '.*'$", "", ddl[header_match.end() :])
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name}{body}")

    def add_partitions(self, locations: Iterable[tuple[str, str]]) -> None:
        """Register new partitions from (partition, location) pairs, using batched `ALTER TABLE` statements.

        `IF NOT EXISTS` is deliberately omitted: with it, the built-in catalog points an existing partition
        at the new location, hiding its rows.
        """
        for batch in batched(locations, PARTITIONS_PER_STATEMENT):
            clauses = (
                f"{_partition_spec(partition)} LOCATION {_quote_literal(location)}"
                for partition, location in batch
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(clauses)}")

    def _describe(self, partition: str | None = None) -> dict:
        spec = _partition_spec(partition) if partition else ""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} {spec} AS JSON").collect()[
                0
            ][0]
        )


def list_tables(spark: SparkSession, *databases: str) -> list[CatalogTable]:
    """List the tables in the given databases, excluding views."""
    return [
        CatalogTable(spark, database, table.name)
        for database in databases
        for table in spark.catalog.listTables(_quote_identifier(database))
        if table.tableType in ("MANAGED", "EXTERNAL")
    ]


def list_partitions(
    spark: SparkSession, tables: Sequence[CatalogTable], like: str | None = None
) -> DataFrame:
    """Return the `partitions` of a batch of partitioned tables as one materialised DataFrame."""
    if not tables:
        return create_local_df(spark, [], _PARTITION_LOCATION_SCHEMA).select(
            *PARTITION_KEY
        )
    return pin(
        union(
            *run_concurrently(
                spark,
                *(partial(table.partitions, like) for table in dict.fromkeys(tables)),
            )
        )
    )


def locate_partitions(
    tables: Sequence[CatalogTable], partitions_df: DataFrame
) -> DataFrame:
    """Resolve the location (`folder`) of the given distinct, existing partitions of a batch of tables.

    The catalog returns only one location per statement, so it is queried only for partitions that
    `usual_folders` does not find, such as relocated or empty ones.
    """
    spark = partitions_df.sparkSession
    tables_by_name = {table.name: table for table in tables}
    path = percent_decode("partition")
    if not (
        ranges := partitions_df.groupBy("table").agg(F.min(path), F.max(path)).collect()
    ):
        return create_local_df(spark, [], _PARTITION_LOCATION_SCHEMA)
    default_location_dfs = run_concurrently(
        spark,
        *(
            partial(tables_by_name[name].usual_folders, *bounds)
            for name, *bounds in ranges
        ),
    )
    locations_df = pin(
        lookup_join(
            partitions_df.select(*PARTITION_KEY),
            union(*default_location_dfs),
            PARTITION_KEY,
            "left",
        )
    )

    def fetch_location(name: str, partition: str, _: None) -> tuple[str, str, str]:
        return name, partition, tables_by_name[name].location(partition)

    fallback_dfs = [
        pin(
            create_local_df(
                spark,
                run_concurrently(
                    spark, *(partial(fetch_location, *row) for row in batch)
                ),
                _PARTITION_LOCATION_SCHEMA,
            )
        )
        for batch in batched(
            locations_df.where(F.col("folder").isNull()).toLocalIterator(),
            _LOOKUPS_PER_BATCH,
        )
    ]
    return union(locations_df.dropna(subset="folder"), *fallback_dfs)


def matches_partition_columns(partition: str, columns: Sequence[str]) -> bool:
    """Return whether a stored partition path has exactly these columns, in order (none if unpartitioned)."""
    path_columns = [
        unquote(segment.partition("=")[0])
        for segment in partition.split("/")
        if "=" in segment
    ]
    return [name.lower() for name in path_columns] == [
        column.lower() for column in columns
    ]


def _partition_path_segment(column: str) -> Column:
    """Build the unescaped `column=value` segment of a row's partition path."""
    value = F.coalesce(
        F.col(_quote_identifier(column)).cast("string"), F.lit(_NULL_PARTITION)
    )
    return F.concat(F.lit(f"{column}="), value)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(partition: str) -> str:
    pairs = (map(unquote, segment.split("=", 1)) for segment in partition.split("/"))
    assignments = (
        f"{_quote_identifier(column)} = {'NULL' if value == _NULL_PARTITION else _quote_literal(value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
